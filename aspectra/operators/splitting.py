"""Stratified splitting, split diagnostics and minority oversampling.

Strata are sorted aspect combinations; rare combinations are pooled.  Each
stratum is ranked by a seeded hash of the row key and cut at the cumulative
shares, so every stratum's split sizes are within one row of n x share, the
result does not depend on partitioning, and a rerun with the same seed is
identical.  Ranking uses `rank_within_groups`, which stays balanced when one
stratum holds most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectra.operators.common import explode_taxonomy, explode_values, pct, round_half_up
from aspectra.operators.ranking import rank_within_groups
from aspectra.sources.labelled import explode_mentions
from aspectra.taxonomy import TELECOM, Taxonomy

RARE = "__rare__"
SPLITS = ("train", "val", "test")


def stratification_keys(gold: DataFrame, min_count: int = 3, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Add `combo` (gold aspects sorted and joined by '|') and `stratum`
    (combo, or '__rare__' for combos on fewer than `min_count` rows)."""
    keyed = gold.withColumn("combo", F.array_join(F.array_sort("aspects"), "|"))
    counts = keyed.groupBy("combo").agg(F.count(F.lit(1)).alias("_combo_n"))
    # At most 2^aspects - 1 combos exist, so the count table has a fixed bound.
    if taxonomy.n_aspects <= 20:
        counts = F.broadcast(counts)
    out = keyed.join(counts, "combo")
    return out.withColumn("stratum", F.when(F.col("_combo_n") >= min_count, F.col("combo")).otherwise(F.lit(RARE))).drop(
        "_combo_n")


def _cut(rank: F.Column, n: F.Column, shares: Sequence[float]) -> F.Column:
    pos = rank.cast("double") - 0.5
    out, cum = None, 0.0
    for name, share in zip(SPLITS[:-1], shares[:-1]):
        cum += share
        cond = pos < F.lit(cum) * n
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(SPLITS[-1]))


def stratified_split(gold: DataFrame, seed: int = 42, shares: Sequence[float] = (0.70, 0.15, 0.15),
                     by: str = "id", min_count: int = 3, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Gold rows with `combo`, `stratum` and `split` (train, val, test).

    by='id' ranks rows; by='text' ranks distinct raw texts (a text's stratum
    is the least of its rows' strata) so that copies of a text share a split.
    """
    if len(shares) != 3 or abs(sum(shares) - 1.0) > 1e-9:
        raise ValueError("shares must be three fractions summing to 1")
    keyed = stratification_keys(gold, min_count, taxonomy)
    if by == "id":
        units = keyed.withColumn("_h", F.xxhash64(F.lit(seed), F.col("feedback_id")))
        ranked = rank_within_groups(units, ["stratum"], ["_h", "feedback_id"], "_rank", "_n")
        return ranked.withColumn("split", _cut(F.col("_rank"), F.col("_n"), shares)).drop("_h", "_rank", "_n")
    if by == "text":
        texts = keyed.groupBy("feedback").agg(F.min("stratum").alias("_unit_stratum"))
        texts = texts.withColumn("_h", F.xxhash64(F.lit(seed), F.col("feedback")))
        ranked = rank_within_groups(texts, ["_unit_stratum"], ["_h", "feedback"], "_rank", "_n")
        cut = ranked.select("feedback", _cut(F.col("_rank"), F.col("_n"), shares).alias("split"))
        return keyed.join(cut, "feedback")
    raise ValueError("by must be 'id' or 'text'")


def split_balance(split_rows: DataFrame, taxonomy: Taxonomy = TELECOM, drift_points: float = 5.0) -> DataFrame:
    """Per split: rows, and aspect and sentiment shares of mentions, with a
    drift flag for aspects whose rounded shares differ by more than
    `drift_points` between splits."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(F.size("aspects")).alias("all_mentions")]
    aggs += [F.count_if(F.array_contains("aspects", a)).alias(f"a{i}") for i, a in enumerate(taxonomy.aspects)]
    aggs += [F.sum(F.size(F.filter("sentiments", _eq(s)))).alias(f"s{j}") for j, s in enumerate(taxonomy.sentiments)]
    wide = split_rows.groupBy("split").agg(*aggs)
    entries = [F.struct(F.lit(a).alias("aspect"), F.lit(None).cast("string").alias("sentiment"),
                        F.col(f"a{i}").cast("long").alias("mentions"), F.lit(i).alias("o"))
               for i, a in enumerate(taxonomy.aspects)]
    entries += [F.struct(F.lit(None).cast("string").alias("aspect"), F.lit(s).alias("sentiment"),
                         F.col(f"s{j}").cast("long").alias("mentions"), F.lit(100 + j).alias("o"))
                for j, s in enumerate(taxonomy.sentiments)]
    long = wide.select("split", "rows", "all_mentions", F.inline(F.array(*entries)))
    long = long.withColumn("pct", pct(F.col("mentions"), F.col("all_mentions")))
    r = round_half_up(F.col("pct"), 1)
    w = Window.partitionBy("o")
    drift = F.when(F.col("aspect").isNotNull(), (F.max(r).over(w) - F.min(r).over(w)) > drift_points)
    return long.select("split", "aspect", "sentiment", F.col("rows").cast("long").alias("rows"), "mentions", "pct",
                       drift.alias("drift"))


def _eq(value: str):
    return lambda x: x == F.lit(value)


def split_leakage(split_rows: DataFrame) -> DataFrame:
    """Distinct raw texts present in both splits of each pair; each must be 0."""
    t = split_rows.groupBy("feedback").agg(*[F.max((F.col("split") == s).cast("int")).alias(s) for s in SPLITS])
    pairs = [("train", "val"), ("train", "test"), ("val", "test")]
    a = t.agg(*[F.count_if((F.col(x) == 1) & (F.col(y) == 1)).alias(f"{x}-{y}") for x, y in pairs])
    long = a.select(F.inline(F.array(*[F.struct(F.lit(f"{x}-{y}").alias("pair"), F.col(f"`{x}-{y}`").alias("shared"))
                                       for x, y in pairs])))
    return long.select("pair", F.col("shared").cast("long").alias("shared"), (F.col("shared") == 0).alias("passed"))


# ---------------------------------------------------------------- oversampling
def _class_counts(mentions: DataFrame, min_class: int, taxonomy: Taxonomy) -> DataFrame:
    """Zero-filled (aspect, sentiment) counts with the rows each class gains."""
    counts = mentions.groupBy("aspect", "sentiment").agg(F.count(F.lit(1)).alias("before"))
    grid = explode_taxonomy(mentions.sparkSession.range(1), taxonomy)
    grid = explode_values(grid, taxonomy.sentiments, "sentiment", "sentiment_idx").drop("id")
    c = grid.join(counts, ["aspect", "sentiment"], "left").withColumn("before", F.coalesce("before", F.lit(0)).cast("long"))
    w = Window.partitionBy("aspect")
    mx = F.max("before").over(w)
    min_present = F.min(F.when(F.col("before") > 0, F.col("before"))).over(w)
    eligible = min_present < min_class
    added = F.when(eligible & (F.col("before") > 0), mx - F.col("before")).otherwise(F.lit(0)).cast("long")
    return c.withColumn("added", added).withColumn("_min3", F.min("before").over(w)).withColumn("_max3", mx)


def oversample_minority(gold: DataFrame, min_class: int = 15, seed: int = 42, taxonomy: Taxonomy = TELECOM,
                        chunk: int = 1_000_000) -> DataFrame:
    """Mentions plus seeded draws with replacement that bring every present class
    of an imbalanced aspect up to its largest class.

    Draws are generated in chunks of at most `chunk` per row and spread over
    tasks; each draw picks a rank in its class by a seeded hash, and ranks
    come from `rank_within_groups`, so no class is gathered in one task.
    """
    mentions = explode_mentions(gold, taxonomy).select("feedback_id", "aspect", "sentiment")
    counts = _class_counts(mentions, min_class, taxonomy)
    need = counts.where(F.col("added") > 0).select("aspect", "sentiment", "before", "added")
    chunks = need.select("*", F.explode(F.sequence(F.lit(0), ((F.col("added") - 1) / chunk).cast("long"))).alias("_c"))
    chunks = chunks.repartition(int(gold.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    draws = chunks.select("aspect", "sentiment", "before", F.explode(F.sequence(
        F.col("_c") * chunk + 1, F.least((F.col("_c") + 1) * chunk, F.col("added")))).alias("_k"))
    draws = draws.select("aspect", "sentiment", (F.pmod(F.xxhash64(F.lit(seed), "aspect", "sentiment", "_k"),
                                                        F.col("before")) + 1).alias("_rank"))
    eligible = F.broadcast(need.select("aspect", "sentiment"))
    pool = mentions.join(eligible, ["aspect", "sentiment"])
    ranked = rank_within_groups(pool.withColumn("_h", F.xxhash64(F.lit(seed), "feedback_id")),
                                ["aspect", "sentiment"], ["_h", "feedback_id"], "_rank", "_n")
    drawn = draws.join(ranked, ["aspect", "sentiment", "_rank"]).select(
        "feedback_id", "aspect", "sentiment", F.lit(True).alias("drawn"))
    return mentions.withColumn("drawn", F.lit(False)).unionByName(drawn)


def oversampling_report(gold: DataFrame, min_class: int = 15, top: int = 3, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Before, after and added counts per aspect and sentiment, with each aspect's
    imbalance (max / max(min, 1)) and the `top` most imbalanced aspects."""
    mentions = explode_mentions(gold, taxonomy).select("feedback_id", "aspect", "sentiment")
    c = _class_counts(mentions, min_class, taxonomy)
    c = c.withColumn("imbalance", F.col("_max3") / F.greatest(F.col("_min3"), F.lit(1)))
    per_aspect = c.select("aspect", "aspect_idx", "imbalance").distinct()
    per_aspect = per_aspect.withColumn("top3", F.row_number().over(
        Window.orderBy(F.desc("imbalance"), "aspect_idx")) <= top).drop("imbalance")
    return c.join(per_aspect, ["aspect", "aspect_idx"]).select(
        "aspect", "sentiment", "before", (F.col("before") + F.col("added")).alias("after"), "added",
        F.col("imbalance").cast("double").alias("imbalance"), "top3", "aspect_idx", "sentiment_idx")
