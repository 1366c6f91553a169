"""Model comparison over evaluation metrics.

All inputs are small metric tables (a row per model, task and metric, or
per model and aspect), so these operators are pivots and ranking windows on
already aggregated data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.operators import evaluation as ev
from aspectra.taxonomy import TELECOM, Taxonomy

DETECTION_METRICS = ("hamming_loss", "micro_precision", "micro_recall", "micro_f1",
                     "macro_precision", "macro_recall", "macro_f1", "exact_match")
SENTIMENT_METRICS = ("accuracy", "macro_f1", "weighted_f1", "n")
LOWER_IS_BETTER = ("hamming_loss",)
NOT_COMPARED = ("n",)


def evaluation_report(detection: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Long metrics table (model, task, aspect, metric, value) of finished models:
    pooled detection metrics with a null aspect, and gold-mode sentiment
    metrics per aspect and '_overall'."""
    d = detection.where(F.col("checkpoint").isNull()).select(
        "model", F.lit("detection").alias("task"), F.lit(None).cast("string").alias("aspect"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in DETECTION_METRICS])))
    s = sentiment.where(F.col("checkpoint").isNull() & (F.col("mode") == "gold")).select(
        "model", F.lit("sentiment").alias("task"), "aspect",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in SENTIMENT_METRICS])))
    return d.unionByName(s)


def _winner(v1: Column, v2: Column, lower_better: Column, compared: Column, m1: str, m2: str) -> Column:
    better2 = F.when(lower_better, v2 < v1).otherwise(v2 > v1)
    better1 = F.when(lower_better, v1 < v2).otherwise(v1 > v2)
    return (F.when(~compared, F.lit(None).cast("string"))
            .when(better2, F.lit(m2)).when(better1, F.lit(m1)).otherwise(F.lit("tie")))


def compare_models(report: DataFrame, m1: str = "m1", m2: str = "m2") -> DataFrame:
    """Both models' pooled metrics side by side, m2 - m1 and the winner."""
    pooled = report.where(F.col("aspect").isNull() | (F.col("aspect") == ev.OVERALL))
    p = pooled.where(F.col("model").isin(m1, m2)).groupBy("task", "metric").agg(
        F.max(F.when(F.col("model") == m1, F.col("value"))).alias("v1"),
        F.max(F.when(F.col("model") == m2, F.col("value"))).alias("v2"))
    v1, v2 = F.coalesce("v1", F.lit(0.0)), F.coalesce("v2", F.lit(0.0))
    lower = F.col("metric").isin(*LOWER_IS_BETTER)
    compared = ~F.col("metric").isin(*NOT_COMPARED)
    return p.select("task", "metric", v1.alias("value_m1"), v2.alias("value_m2"), (v2 - v1).alias("delta"),
                    _winner(v1, v2, lower, compared, "m1", "m2").alias("winner"))


def compare_per_aspect(per_aspect: DataFrame, m1: str = "m1", m2: str = "m2",
                       taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Per-aspect detection F1 of two finished models with an AVERAGE row."""
    f = per_aspect.where(F.col("checkpoint").isNull() & F.col("model").isin(m1, m2))
    p = f.groupBy("aspect", "aspect_idx").agg(
        F.max(F.when(F.col("model") == m1, F.col("f1"))).alias("f1_m1"),
        F.max(F.when(F.col("model") == m2, F.col("f1"))).alias("f1_m2"))
    p = p.select("aspect", "aspect_idx", F.coalesce("f1_m1", F.lit(0.0)).alias("f1_m1"),
                 F.coalesce("f1_m2", F.lit(0.0)).alias("f1_m2"))
    avg = p.agg(F.lit("AVERAGE").alias("aspect"), F.lit(taxonomy.n_aspects).alias("aspect_idx"),
                F.avg("f1_m1").alias("f1_m1"), F.avg("f1_m2").alias("f1_m2"))
    both = p.unionByName(avg)
    d = F.col("f1_m2") - F.col("f1_m1")
    return both.select("aspect", "f1_m1", "f1_m2", d.alias("delta"),
                       F.when(d > 0, "m2").when(d < 0, "m1").otherwise("tie").alias("winner"), "aspect_idx")


def weak_aspects(compared: DataFrame, gain: float = 0.1, low: float = 0.7, lowest: int = 3) -> DataFrame:
    """Flags for large gains, losses and low F1, with best, worst and lowest three."""
    c = compared.where(F.col("aspect") != "AVERAGE")
    hi, lo = F.greatest("f1_m1", "f1_m2"), F.least("f1_m1", "f1_m2")
    c = c.withColumn("_hi", hi).withColumn("_lo", lo)
    best = F.row_number().over(Window.orderBy(F.desc("_hi"), "aspect_idx")) == 1
    worst = F.row_number().over(Window.orderBy("_hi", "aspect_idx")) == 1
    low3 = F.row_number().over(Window.orderBy("_lo", "aspect_idx")) <= lowest
    return c.select("aspect", (F.col("delta") > gain).alias("big_gain"), (F.col("delta") < 0).alias("loss"),
                    ((F.col("f1_m1") < low) & (F.col("f1_m2") < low)).alias("both_low"),
                    ((F.col("f1_m1") < low) | (F.col("f1_m2") < low)).alias("either_low"),
                    best.alias("best"), worst.alias("worst"), low3.alias("low3"))


def generalization_gap(detection: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Train, val and test values of detection micro-F1 and sentiment macro-F1 per
    model, with gap = train - test.  Inputs carry a `split` column."""
    d = detection.select("model", "split", F.lit("detection_micro_f1").alias("metric"), F.col("micro_f1").alias("v"))
    s = sentiment.where((F.col("mode") == "gold") & (F.col("aspect") == ev.OVERALL)).select(
        "model", "split", F.lit("sentiment_macro_f1").alias("metric"), F.col("macro_f1").alias("v"))
    p = d.unionByName(s).groupBy("model", "metric").agg(
        *[F.max(F.when(F.col("split") == x, F.col("v"))).alias(x) for x in ("train", "val", "test")])
    return p.select("model", "metric", "train", "val", "test", (F.col("train") - F.col("test")).alias("gap"))


def recommend_model(gap: DataFrame, m1: str = "m1", m2: str = "m2", margin: float = 0.05,
                    min_detection: float = 0.85, min_sentiment: float = 0.75) -> DataFrame:
    """Recommend a model from test detection micro-F1 and sentiment macro-F1."""
    def val(model: str, metric: str) -> Column:
        return F.max(F.when((F.col("model") == model) & (F.col("metric") == metric), F.col("test")))

    v = gap.agg(val(m1, "detection_micro_f1").alias("d1"), val(m2, "detection_micro_f1").alias("d2"),
                val(m1, "sentiment_macro_f1").alias("s1"), val(m2, "sentiment_macro_f1").alias("s2"))
    gd, gs = F.col("d2") - F.col("d1"), F.col("s2") - F.col("s1")
    choose2 = (gd > margin) & (gs > margin)
    keep1 = (F.col("d1") >= min_detection) & (F.col("s1") >= min_sentiment)
    rec = F.when(choose2, F.lit(m2)).when(keep1, F.lit(m1)).otherwise(F.lit(m2))
    fallback = ~choose2 & ~keep1
    return v.select(rec.alias("recommended"), F.coalesce(fallback, F.lit(True)).alias("fallback"),
                    gd.alias("gain_detection"), gs.alias("gain_sentiment"))
