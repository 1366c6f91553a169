"""Class weights for training and loss: balanced sentiment weights per aspect
and positive-class weights for multi-label detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectra.taxonomy import TELECOM, Taxonomy


def class_weights(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Balanced weights n / (k * count) per aspect and sentiment (k = number of
    sentiments, an absent class counting as 1), for aspects with mentions."""
    k = len(taxonomy.sentiments)
    aggs = []
    for i, a in enumerate(taxonomy.aspects):
        for j, s in enumerate(taxonomy.sentiments):
            aggs.append(F.count_if(F.try_element_at("aspect_sentiments", F.lit(a)) == s).alias(f"_c{i}_{j}"))
    agg = gold.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.lit(i).alias("aspect_idx"), F.lit(s).alias("sentiment"),
                 F.lit(j).alias("label"), F.col(f"_c{i}_{j}").cast("long").alias("count"))
        for i, a in enumerate(taxonomy.aspects) for j, s in enumerate(taxonomy.sentiments)])
    rows = agg.select(F.inline(entries))
    n = F.sum("count").over(Window.partitionBy("aspect"))
    rows = rows.withColumn("_n", n).where(F.col("_n") > 0)
    weight = F.col("_n").cast("double") / (k * F.greatest(F.col("count"), F.lit(1)).cast("double"))
    return rows.select("aspect", "aspect_idx", "sentiment", "label", "count", weight.alias("weight"))


def positive_weights(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Per aspect: rows mentioning it, rows not, and negatives / max(positives, 1)."""
    agg = gold.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_if(F.array_contains("aspects", a)).alias(f"_c{i}") for i, a in enumerate(taxonomy.aspects)])
    entries = F.array(*[F.struct(F.lit(a).alias("aspect"), F.lit(i).alias("aspect_idx"),
                                 F.col(f"_c{i}").cast("long").alias("positives"))
                        for i, a in enumerate(taxonomy.aspects)])
    rows = agg.select("rows", F.inline(entries))
    neg = F.col("rows") - F.col("positives")
    return rows.select("aspect", "aspect_idx", "positives", neg.alias("negatives"),
                       (neg.cast("double") / F.greatest(F.col("positives"), F.lit(1))).alias("pos_weight"))
