"""Profiles of labelled feedback: sizes, label balance, co-occurrence, lengths.

Every operator takes gold rows (`sources.labelled.gold_rows`) and returns a
small table.  Per-aspect counts are computed as one wide aggregation with
map-side partial aggregation and then turned into rows, so the data is read
once and the shuffle carries only partial counts, whatever the skew of the
labels.  Exact quantiles of word counts use Spark's `percentile`, whose
buffer is a value -> count map: word counts have few distinct values, so it
stays small on any data size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.functions import lexicon, text
from aspectra.operators.common import explode_taxonomy, long_counts, pct, total_over
from aspectra.taxonomy import TELECOM, Taxonomy


# ---------------------------------------------------------------- row features
def _words(gold: DataFrame) -> Column:
    """Words per text: counted with the gold rows, or here for frames that come without the count."""
    return F.col("word_count") if "word_count" in gold.columns else text.word_count("feedback")


def aspect_group(k: Column) -> Column:
    return (F.when(k == 0, "0 aspects").when(k == 1, "1 aspect")
            .when(k == 2, "2 aspects").otherwise("3+ aspects"))


def majority_of(values: Column, default: str = "neutral") -> Column:
    """Most frequent value of an array; ties go to the value seen first."""
    firsts = F.array_distinct(values)
    ranked = F.transform(firsts, lambda v, i: F.struct(
        (-F.size(F.filter(values, lambda x: x == v))).alias("c"), i.alias("p"), v.alias("v")))
    return F.coalesce(F.array_min(ranked)["v"], F.lit(default))


def row_features(gold: DataFrame) -> DataFrame:
    """Word count, gold aspect count and aspect-count group per gold row."""
    k = F.size("aspects")
    return gold.select(
        "feedback_id",
        _words(gold).alias("word_count"),
        k.cast("int").alias("aspect_count"),
        aspect_group(k).alias("aspect_group"))


def majority_sentiment(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Dominant gold sentiment per row (ties to the first mentioned)."""
    return gold.select("feedback_id",
                       majority_of(F.col("sentiments"), taxonomy.default_sentiment).alias("dominant_sentiment"))


# ---------------------------------------------------------------- overview
def dataset_overview(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """One-row profile: size, distinct aspects, word counts, multi-aspect shares."""
    rows = gold.select(_words(gold).alias("wc"), F.size("aspects").alias("k"), "aspects")
    seen = [F.coalesce(F.bool_or(F.array_contains("aspects", name)), F.lit(False)).cast("long") for name in taxonomy.aspects]
    a = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        reduce(add, seen).alias("distinct_aspects"),
        F.avg("wc").alias("words_mean"),
        F.min("wc").cast("long").alias("words_min"),
        F.max("wc").cast("long").alias("words_max"),
        F.median("wc").cast("double").alias("words_median"),
        F.stddev_samp("wc").alias("words_std"),
        F.count_if(F.col("k") == 1).alias("rows_1"),
        F.count_if(F.col("k") >= 2).alias("rows_2plus"),
        F.count_if(F.col("k") >= 3).alias("rows_3plus"),
        F.avg("k").alias("aspects_mean"),
        F.max("k").cast("long").alias("aspects_max"),
    )
    return a.select(
        "rows", "distinct_aspects",
        "words_mean", "words_min", "words_max", "words_median", "words_std",
        "rows_1", "rows_2plus", "rows_3plus",
        pct(F.col("rows_1"), F.col("rows")).alias("pct_1"),
        pct(F.col("rows_2plus"), F.col("rows")).alias("pct_2plus"),
        pct(F.col("rows_3plus"), F.col("rows")).alias("pct_3plus"),
        "aspects_mean", "aspects_max")


def channel_distribution(gold: DataFrame) -> DataFrame:
    """Rows and percent per source channel value as stored (null is a group)."""
    c = gold.groupBy("source_channel").agg(F.count(F.lit(1)).alias("rows"))
    return c.select("source_channel", "rows", pct(F.col("rows"), total_over("rows")).alias("pct"))


def _equals(value: str):
    return lambda x: x == F.lit(value)


def sentiment_distribution(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Gold mentions and percent per sentiment, every sentiment present."""
    counts = [F.sum(F.size(F.filter("sentiments", _equals(s)))) for s in taxonomy.sentiments]
    long = long_counts(gold, [], list(taxonomy.sentiments), counts, "sentiment")
    long = long.withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return long.select("sentiment", F.col("n").alias("mentions"),
                       pct(F.col("n"), total_over("n")).alias("pct"))


def _aspect_mentions(gold: DataFrame, taxonomy: Taxonomy, extra: dict[str, Column] | None = None) -> DataFrame:
    """Wide one-pass count of rows mentioning each aspect, as rows (aspect, aspect_idx, n, rows)."""
    counts = [F.count_if(F.array_contains("aspects", a)) for a in taxonomy.aspects]
    agg = gold.agg(F.count(F.lit(1)).alias("rows"), *[c.alias(f"_c{i}") for i, c in enumerate(counts)])
    entries = F.array(*[F.struct(F.lit(a).alias("aspect"), F.lit(i).alias("aspect_idx"), F.col(f"_c{i}").alias("n"))
                        for i, a in enumerate(taxonomy.aspects)])
    return agg.select("rows", F.inline(entries))


def aspect_frequency(gold: DataFrame, taxonomy: Taxonomy = TELECOM, min_count: int = 50) -> DataFrame:
    """Mentions per taxonomy aspect as a percent of rows, with a rare flag."""
    m = _aspect_mentions(gold, taxonomy)
    return m.select("aspect", F.col("n").alias("mentions"),
                    pct(F.col("n"), F.col("rows")).alias("pct_rows"),
                    (F.col("n") < min_count).alias("rare"))


def aspect_sentiment_matrix(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Zero-filled count of gold mentions by aspect and sentiment."""
    aggs = []
    for i, a in enumerate(taxonomy.aspects):
        for j, s in enumerate(taxonomy.sentiments):
            aggs.append(F.count_if(F.try_element_at("aspect_sentiments", F.lit(a)) == s).alias(f"_c{i}_{j}"))
    agg = gold.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.lit(i).alias("aspect_idx"),
                 *[F.col(f"_c{i}_{j}").alias(s) for j, s in enumerate(taxonomy.sentiments)])
        for i, a in enumerate(taxonomy.aspects)])
    return agg.select(F.inline(entries))


def imbalance_summary(matrix: DataFrame, taxonomy: Taxonomy = TELECOM, min_class: int = 20) -> DataFrame:
    """Total, dominant class, max/min ratio and low-class flag per aspect."""
    s = [F.col(x) for x in taxonomy.sentiments]
    total = sum(s[1:], s[0])
    mx, mn = F.greatest(*s), F.least(*s)
    dominant = F.lit(None).cast("string")
    for name in reversed(taxonomy.sentiments):
        dominant = F.when(F.col(name) == mx, F.lit(name)).otherwise(dominant)
    ratio = (F.when(total == 0, F.lit(None).cast("double"))
             .when(mn == 0, F.lit(float("inf")))
             .otherwise(mx.cast("double") / mn.cast("double")))
    low = F.lit(False)
    for c in s:
        low = low | (c < min_class)
    return matrix.select("aspect", total.cast("long").alias("total"), dominant.alias("dominant"),
                         ratio.alias("ratio"), low.alias("low_class"))


def aspect_count_histogram(gold: DataFrame) -> DataFrame:
    """Gold rows per number of gold mentions, from 1 to the largest count."""
    hist = gold.groupBy(F.size("aspects").cast("int").alias("aspect_count")).agg(F.count(F.lit(1)).alias("rows"))
    top = hist.agg(F.max("aspect_count").alias("mx"))
    grid = top.where(F.col("mx") >= 1).select(F.explode(F.sequence(F.lit(1), F.col("mx"))).alias("aspect_count"))
    return (grid.join(hist, "aspect_count", "left")
            .select("aspect_count", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def aspect_cooccurrence(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Rows mentioning both aspects of each ordered pair (225 rows for 15 aspects).

    Pairs are formed inside each row (at most aspects^2 per row) and counted
    with partial aggregation; the zero-filled grid is generated, not joined.
    """
    pairs = gold.select(F.explode(F.flatten(F.transform(
        "aspects", lambda a: F.transform("aspects", lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("aspect_a"), F.col("p.b").alias("aspect_b")).agg(
        F.count(F.lit(1)).alias("rows"))
    spark = gold.sparkSession
    grid = explode_taxonomy(spark.range(1), taxonomy, "aspect_a", "idx_a")
    grid = explode_taxonomy(grid, taxonomy, "aspect_b", "idx_b").drop("id")
    return (grid.join(counts, ["aspect_a", "aspect_b"], "left")
            .select("aspect_a", "aspect_b", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "idx_a", "idx_b"))


def top_aspect_pairs(cooccurrence: DataFrame, k: int = 10) -> DataFrame:
    """The k most co-mentioned pairs (a before b in taxonomy order)."""
    up = cooccurrence.where((F.col("idx_a") < F.col("idx_b")) & (F.col("rows") > 0))
    w = Window.orderBy(F.desc("rows"), "idx_a", "idx_b")
    ranked = up.select("*", F.row_number().over(w).alias("rank"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("nonzero_pairs"))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "aspect_a", "aspect_b", "rows", F.col("nonzero_pairs").cast("long"))


# ---------------------------------------------------------------- lengths
def _length_rows(gold: DataFrame) -> DataFrame:
    return gold.select("source_channel", _words(gold).alias("wc"),
                       aspect_group(F.size("aspects")).alias("aspect_group"))


def length_by_group(gold: DataFrame) -> DataFrame:
    """Word-count n, mean, median and sample std by channel, aspect group and overall.

    One pass with grouping sets; each set is a separate row group.
    """
    g = _length_rows(gold).groupingSets(
        [["source_channel"], ["aspect_group"], []], "source_channel", "aspect_group").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"), F.avg("wc").alias("mean"),
        F.median("wc").cast("double").alias("median"), F.stddev_samp("wc").alias("std"))
    grouping = (F.when(F.col("gid") == 1, "channel").when(F.col("gid") == 2, "aspect_group").otherwise("overall"))
    value = (F.when(F.col("gid") == 1, F.col("source_channel"))
             .when(F.col("gid") == 2, F.col("aspect_group")).otherwise(F.lit("all")))
    return g.select(grouping.alias("grouping"), value.alias("group_value"), "n", "mean", "median", "std")


def _word_count_hist(gold: DataFrame, *keys: str) -> DataFrame:
    return _length_rows(gold).groupBy(*keys, "wc").agg(F.count(F.lit(1)).alias("cnt"))


def length_histogram(gold: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of word count with a Gaussian KDE at bin centres.

    Works on the histogram of distinct word counts, so the density is a sum
    over (distinct counts x bins) rather than over rows.  Bin edges follow the
    usual left-closed rule with the last bin also closed on the right; the
    kernel bandwidth is Scott's rule, n^(-1/5) times the sample deviation.
    """
    h = _word_count_hist(gold)
    w = Window.partitionBy()
    n = F.sum("cnt").over(w)
    s1 = F.sum(F.col("cnt") * F.col("wc")).over(w)
    s2 = F.sum(F.col("cnt") * F.col("wc") * F.col("wc")).over(w)
    stats = h.select(
        "wc", "cnt", n.alias("n"), (s1 / n).alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.coalesce(F.try_divide(s2 - s1 * s1 / n, n - 1), F.lit(0.0)))).alias("std"),
        F.min("wc").over(w).alias("mn"), F.max("wc").over(w).alias("mx"))
    lo = F.when(F.col("mx") == F.col("mn"), F.col("mn") - 0.5).otherwise(F.col("mn").cast("double"))
    hi = F.when(F.col("mx") == F.col("mn"), F.col("mx") + 0.5).otherwise(F.col("mx").cast("double"))
    stats = stats.withColumn("lo", lo).withColumn("hi", hi).withColumn("step", (F.col("hi") - F.col("lo")) / bins)

    def edge(i: Column) -> Column:
        return F.when(i == bins, F.col("hi")).otherwise(i * F.col("step") + F.col("lo"))

    guess = F.least(F.floor((F.col("wc") - F.col("lo")) / F.col("step")).cast("int"), F.lit(bins - 1))
    stats = stats.withColumn("_g", guess)
    stats = stats.withColumn("_g", F.when(F.col("wc") < edge(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g")))
    stats = stats.withColumn("_g", F.when((F.col("wc") >= edge(F.col("_g") + 1)) & (F.col("_g") != bins - 1),
                                          F.col("_g") + 1).otherwise(F.col("_g")))
    bw = F.pow(F.col("n").cast("double"), -0.2) * F.col("std")
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("b"))
    centre = (edge(F.col("b")) + edge(F.col("b") + 1)) / 2
    contrib = F.col("cnt") * F.exp(-0.5 * F.pow(F.try_divide(centre - F.col("wc"), bw), 2))
    per_bin = grid.groupBy("b").agg(
        F.first(edge(F.col("b"))).alias("lower"), F.first(edge(F.col("b") + 1)).alias("upper"),
        F.sum(F.when(F.col("_g") == F.col("b"), F.col("cnt")).otherwise(0)).alias("rows"),
        F.sum(contrib).alias("k"), F.first("n").alias("n"), F.first(bw).alias("bw"))
    density = F.when(F.col("bw") > 0, F.try_divide(F.col("k"), F.col("n") * F.col("bw") * math.sqrt(2 * math.pi)))
    return per_bin.select((F.col("b") + 1).cast("int").alias("bin"), "lower", "upper",
                          F.col("rows").cast("long").alias("rows"), density.alias("density"))


def length_box_stats(gold: DataFrame) -> DataFrame:
    """Box-plot numbers of word count per channel and per aspect group.

    Quartiles interpolate linearly between order statistics; whiskers are
    the most extreme values within 1.5 IQR of the quartiles.  All work is on
    the (group, word count) histogram.
    """
    rows = _length_rows(gold)
    keyed = rows.select(F.lit("channel").alias("grouping"), F.col("source_channel").alias("group_value"), "wc").unionByName(
        rows.select(F.lit("aspect_group").alias("grouping"), F.col("aspect_group").alias("group_value"), "wc"))
    hist = keyed.groupBy("grouping", "group_value", "wc").agg(F.count(F.lit(1)).alias("cnt"))
    q = hist.groupBy("grouping", "group_value").agg(
        F.percentile("wc", [0.25, 0.5, 0.75], F.col("cnt")).alias("q"))
    q = q.select("grouping", "group_value", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = hist.join(q, (hist.grouping == q.grouping) & hist.group_value.eqNullSafe(q.group_value),
                       "inner").drop(q.grouping).drop(q.group_value)
    inside = (F.col("wc") >= F.col("_lo")) & (F.col("wc") <= F.col("_hi"))
    box = joined.groupBy("grouping", "group_value").agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("wc"))).cast("double").alias("whisker_low"),
        F.max(F.when(inside, F.col("wc"))).cast("double").alias("whisker_high"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(0)).cast("long").alias("outliers"))
    order = F.when(F.col("grouping") == "channel", F.row_number().over(
        Window.partitionBy("grouping").orderBy("median", F.col("group_value").asc_nulls_last())))
    return box.select("grouping", "group_value", "q1", "median", "q3", "whisker_low", "whisker_high",
                      "outliers", order.cast("int").alias("order"))


def length_aspect_grid(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Gold rows by dominant sentiment, aspect count and word count."""
    return gold.groupBy(
        majority_of(F.col("sentiments"), taxonomy.default_sentiment).alias("dominant_sentiment"),
        F.size("aspects").cast("int").alias("aspect_count"),
        _words(gold).alias("word_count")).agg(F.count(F.lit(1)).alias("rows"))


def sentiment_top_words(gold: DataFrame, k: int = 100, extra_stopwords: Iterable[str] = (),
                        stopwords: Iterable[str] = lexicon.ENGLISH_STOPWORDS) -> DataFrame:
    """The k most frequent words of texts holding each gold sentiment.

    A text counts once for each distinct sentiment among its mentions.  Words
    are counted with partial aggregation and the top k per sentiment keep a
    per-partition limit before the final ranking.
    """
    stop = sorted(set(stopwords) | set(extra_stopwords))
    words = F.filter(text.top_word_tokens("feedback"), lambda w: (F.length(w) > 2) & ~w.isin(*stop))
    # Words are found once per text, before the text is repeated per sentiment.
    tokens = gold.select(F.array_distinct("sentiments").alias("_s"), words.alias("words"))
    per = tokens.select(F.explode("_s").alias("sentiment"), "words")
    counts = per.select("sentiment", F.explode("words").alias("word")).groupBy("sentiment", "word").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("sentiment").orderBy(F.desc("n"), "word")
    return counts.select("sentiment", F.row_number().over(w).cast("int").alias("rank"), "word", "n").where(
        F.col("rank") <= k)
