"""Data-quality reports over labelled feedback.

Each report is one aggregation pass over the table (conditional counts with
map-side partial aggregation), turned into rows afterwards, so the cost is a
scan plus a shuffle of a few partial counts, whatever the size or skew of the
data.  Only `duplicate_texts` groups by text; its partial counts are combined
map-side too, so a text repeated on a third of all rows costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.functions import jsondecode, text
from aspectra.operators.common import pct
from aspectra.sources.labelled import decoded_labels, feedback_is_valid
from aspectra.taxonomy import TELECOM, Taxonomy

LABEL_COLUMNS = ("feedback", "aspects", "aspect_sentiments", "source_channel")


def _non_empty_list(c: str) -> Column:
    return F.coalesce(F.size(jsondecode.json_list(c)) > 0, F.lit(False))


def _non_empty_object(c: str) -> Column:
    return F.coalesce(F.size(jsondecode.json_object(c)) > 0, F.lit(False))


def _empty(c: str) -> Column:
    """Null, blank after stripping, or (label columns) not a non-empty JSON list / object."""
    if c == "aspects":
        return ~_non_empty_list(c)
    if c == "aspect_sentiments":
        return ~_non_empty_object(c)
    return text.is_blank(c)


def missing_value_report(labelled: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Per column: rows, nulls, empties (nulls, blanks and malformed or empty
    JSON labels) and status 'ok' / 'missing'.  Every row counts, repeats too."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(_empty(c)).alias(f"_e{i}"))
    a = labelled.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                                 F.col(f"_e{i}").alias("empties")) for i, c in enumerate(columns)])
    out = a.select(F.col("_rows").alias("rows"), F.inline(entries))
    return out.select("column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
                      F.col("empties").cast("long"),
                      F.when(F.col("empties") == 0, F.lit("ok")).otherwise(F.lit("missing")).alias("status"))


CLEANING_RULES = ("feedback", "aspects", "aspect_sentiments")


def first_failed_rule(df: DataFrame) -> Column:
    """Name of the first cleaning rule a labelled row fails, null when it passes."""
    return (F.when(~feedback_is_valid(F.col("feedback")), F.lit("feedback"))
            .when(~_non_empty_list("aspects"), F.lit("aspects"))
            .when(~_non_empty_object("aspect_sentiments"), F.lit("aspect_sentiments")))


def cleaning_audit(labelled: DataFrame) -> DataFrame:
    """Rows dropped by each cleaning rule in order, with before, after and the
    percentage dropped, plus a `total` row.  Repeats of an id count once."""
    once = labelled.dropDuplicates(["feedback_id"])
    failed = first_failed_rule(once)
    aggs = [F.count(F.lit(1)).alias("_all")] + [
        F.count_if(failed == F.lit(r)).alias(f"_d{i}") for i, r in enumerate(CLEANING_RULES)]
    a = once.agg(*aggs)
    entries, before = [], F.col("_all")
    for i, r in enumerate(CLEANING_RULES):
        entries.append(F.struct(F.lit(r).alias("rule"), before.alias("before"), F.col(f"_d{i}").alias("dropped")))
        before = before - F.col(f"_d{i}")
    entries.append(F.struct(F.lit("total").alias("rule"), F.col("_all").alias("before"),
                            (F.col("_all") - before).alias("dropped")))
    out = a.select(F.inline(F.array(*entries)))
    return out.select("rule", F.col("before").cast("long"), F.col("dropped").cast("long"),
                      (F.col("before") - F.col("dropped")).cast("long").alias("after"),
                      pct(F.col("dropped"), F.col("before")).alias("pct_dropped"))


# Documented targets of a labelled dataset: (check, target, tolerance) for
# shares checked within a band, and the thresholds of the other checks.
SENTIMENT_TARGETS = (("positive", 40.0), ("negative", 40.0), ("neutral", 20.0))
NOISE_TARGET = 30.0
SHARE_TOLERANCE = 5.0
MIN_ROWS = 100
MIN_MULTI_2 = 40.0
MIN_MULTI_3 = 15.0


def validate_dataset(labelled: DataFrame, gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """One row per documented check over the gold rows: check, value, passed.

    `gold` is `gold_rows(labelled)`; `labelled` supplies the raw label lists,
    whose unknown aspects and bad sentiment values make a row invalid.
    """
    names = taxonomy.aspects_col()
    sents = taxonomy.sentiments_col()
    raw = decoded_labels(gold.select("feedback_id").join(
        labelled.dropDuplicates(["feedback_id"]).select("feedback_id", "aspects", "aspect_sentiments"),
        "feedback_id"))
    invalid = (F.exists("_aspect_list", lambda a: ~F.coalesce(F.array_contains(names, a), F.lit(False)))
               | F.exists("_sentiment_entries",
                          lambda e: ~F.coalesce(F.array_contains(sents, e["value"]), F.lit(False))))
    inv = raw.agg(F.count_if(invalid).alias("invalid_labels"))

    dup = (gold.groupBy("feedback").agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.count_if(F.col("_n") >= 2).alias("duplicate_texts")))

    k = F.size("aspects")

    def count_of(value: str) -> Column:
        return F.size(F.filter("sentiments", lambda s: s == F.lit(value)))

    mention_counts = [F.sum(count_of(v)).alias(f"_s_{v}") for v, _ in SENTIMENT_TARGETS]
    main = gold.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k >= 2).alias("_m2"), F.count_if(k >= 3).alias("_m3"),
        F.sum(k).alias("_mentions"), *mention_counts,
        F.count_if(text.detect_noise("feedback")).alias("_noisy"),
        F.count_distinct(F.when(F.col("source_channel").isin(*taxonomy.channels), F.col("source_channel")))
        .alias("channels"))
    a = main.crossJoin(inv).crossJoin(dup)

    def band(v: Column, target: float) -> Column:
        return F.abs(v - F.lit(target)) <= F.lit(SHARE_TOLERANCE)

    checks = [
        ("rows", F.col("rows"), F.col("rows") >= MIN_ROWS),
        ("invalid_labels", F.col("invalid_labels"), F.col("invalid_labels") == 0),
        ("duplicate_texts", F.col("duplicate_texts"), F.col("duplicate_texts") == 0),
        ("multi_aspect_2", pct(F.col("_m2"), F.col("rows")), pct(F.col("_m2"), F.col("rows")) >= MIN_MULTI_2),
        ("multi_aspect_3", pct(F.col("_m3"), F.col("rows")), pct(F.col("_m3"), F.col("rows")) >= MIN_MULTI_3),
    ]
    for v, target in SENTIMENT_TARGETS:
        share = pct(F.col(f"_s_{v}"), F.col("_mentions"))
        checks.append((v, share, band(share, target)))
    noisy = pct(F.col("_noisy"), F.col("rows"))
    checks.append(("noisy", noisy, band(noisy, NOISE_TARGET)))
    checks.append(("channels", F.col("channels"), F.col("channels") == len(taxonomy.channels)))
    entries = F.array(*[F.struct(F.lit(n).alias("check"), v.cast("double").alias("value"),
                                 F.coalesce(p, F.lit(False)).alias("passed")) for n, v, p in checks])
    return a.select(F.inline(entries))
