"""Training targets derived from gold rows: multi-hot aspect vectors,
sentiment class ids and the constant sentiment of aspects too small to model.

All are row-local expressions or one aggregation over the mention table with
map-side partial counts, so they scale with the data and are immune to label
skew (there are only as many groups as aspects).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.operators.common import explode_taxonomy
from aspectra.sources.labelled import explode_mentions
from aspectra.taxonomy import TELECOM, Taxonomy


def multi_hot(aspects: Column, taxonomy: Taxonomy = TELECOM) -> Column:
    """0.0/1.0 vector in taxonomy order; unknown aspects are ignored."""
    return F.transform(taxonomy.aspects_col(),
                       lambda a: F.when(F.array_contains(aspects, a), F.lit(1.0)).otherwise(F.lit(0.0)))


def multi_hot_labels(gold: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    return gold.select("feedback_id", multi_hot(F.col("aspects"), taxonomy).alias("labels"))


def sentiment_class(sentiment: Column, taxonomy: Taxonomy = TELECOM) -> Column:
    """Class id of a sentiment (positive 0, negative 1, neutral 2); missing or
    unknown values take the default sentiment's id."""
    default = taxonomy.sentiments.index(taxonomy.default_sentiment)
    return F.coalesce(taxonomy.sentiment_index(sentiment), F.lit(default)).cast("long")


def majority_fallback(gold: DataFrame, min_rows: int = 20, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Per taxonomy aspect: mention count n, whether a constant prediction
    replaces a model (n < min_rows or a single class), and the constant:
    the commonest sentiment, ties in sentiment order, default when n = 0."""
    m = explode_mentions(gold, taxonomy)
    counts = m.groupBy("aspect").agg(*[F.count_if(F.col("sentiment") == F.lit(s)).alias(f"_c{i}")
                                       for i, s in enumerate(taxonomy.sentiments)])
    grid = explode_taxonomy(counts.sparkSession.range(1).select(), taxonomy, index_name="aspect_idx")
    j = grid.join(F.broadcast(counts), "aspect", "left")
    cs = [F.coalesce(F.col(f"_c{i}"), F.lit(0)) for i in range(len(taxonomy.sentiments))]
    n = sum(cs[1:], cs[0])
    classes = sum([F.when(c > 0, 1).otherwise(0) for c in cs[1:]], F.when(cs[0] > 0, 1).otherwise(0))
    best = F.array_min(F.array(*[F.struct((-c).alias("c"), F.lit(i).alias("i"), F.lit(s).alias("s"))
                                 for i, (c, s) in enumerate(zip(cs, taxonomy.sentiments))]))["s"]
    label = F.when(n == 0, F.lit(taxonomy.default_sentiment)).otherwise(best)
    return j.select("aspect", n.cast("long").alias("n"), ((n < min_rows) | (classes <= 1)).alias("fallback"),
                    label.alias("label"), "aspect_idx").orderBy("aspect_idx").drop("aspect_idx")
