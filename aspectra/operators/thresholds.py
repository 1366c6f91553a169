"""Detection thresholds chosen per model and aspect on validation rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.operators.common import explode_taxonomy, safe_ratio
from aspectra.taxonomy import TELECOM, Taxonomy

DEFAULT = 0.5
# Equal F1 goes to the first of these.
CANDIDATES = (0.5, 0.4, 0.6, 0.3)


def threshold_counts(gold: DataFrame, predictions: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Per model, aspect, split (val or test) and threshold: positives, found, tp.

    `gold` has feedback_id, split and aspects; `predictions` has one row per model
    and feedback_id.  A missing, null or NaN score never reaches a threshold.
    """
    rows = predictions.select("model", "feedback_id", "aspect_detection_scores").join(gold.select("feedback_id", "split", "aspects"), "feedback_id")
    cells = explode_taxonomy(rows, taxonomy)
    score = F.try_element_at("aspect_detection_scores", F.col("aspect"))
    cells = cells.select("model", "aspect", "split", F.array_contains("aspects", F.col("aspect")).alias("gold"), F.when(~F.isnan(score), score).alias("score"))

    def counts(split: str, threshold: float) -> Column:
        here, found = F.col("split") == split, F.col("score") >= threshold
        return F.struct(F.lit(split).alias("split"), F.lit(threshold).alias("threshold"), F.count_if(here & F.col("gold")).alias("positives"),
                        F.count_if(here & found).alias("found"), F.count_if(here & found & F.col("gold")).alias("tp"))

    every = F.array(*[counts(split, t) for split in ("val", "test") for t in CANDIDATES])
    return cells.groupBy("model", "aspect").agg(every.alias("c")).select("model", "aspect", F.inline("c"))


def _f1() -> Column:
    return safe_ratio(2 * F.col("tp"), F.col("positives") + F.col("found"))


def choose_thresholds(counts: DataFrame) -> DataFrame:
    """The threshold with the best F1 on validation rows: model, aspect, threshold."""
    order = F.array_position(F.array(*[F.lit(t) for t in CANDIDATES]), F.col("threshold"))
    best = F.max_by("threshold", F.struct(_f1(), -order))
    return counts.where(F.col("split") == "val").groupBy("model", "aspect").agg(best.alias("threshold"))


def threshold_report(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """F1 per model and aspect, and pooled as _micro, with each aspect's chosen threshold and with the default."""
    chosen = counts.join(thresholds.withColumnRenamed("threshold", "chosen"), ["model", "aspect"])
    at = {"val_f1": ("val", F.col("chosen")), "default_f1": ("test", F.lit(DEFAULT)), "tuned_f1": ("test", F.col("chosen"))}
    sums = [F.sum(F.when((F.col("split") == split) & (F.col("threshold") == threshold), F.col(name)).otherwise(0)).alias(f"{metric}_{name}")
            for metric, (split, threshold) in at.items() for name in ("positives", "found", "tp")]
    each = chosen.groupBy("model", "aspect", F.col("chosen").alias("threshold")).agg(*sums)
    pooled = each.groupBy("model").agg(*[F.sum(c).alias(c) for c in each.columns[3:]])
    every = each.unionByName(pooled.withColumns({"aspect": F.lit("_micro"), "threshold": F.lit(None).cast("double")}))
    f1 = {m: safe_ratio(2 * F.col(f"{m}_tp"), F.col(f"{m}_positives") + F.col(f"{m}_found")).alias(m) for m in at}
    return every.select("model", "aspect", "threshold", f1["val_f1"], F.col("tuned_f1_positives").alias("positives"), f1["default_f1"], f1["tuned_f1"])
