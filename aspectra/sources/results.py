"""Flat result files: prediction rows as a downloadable CSV and back.

The flat form joins the detected aspects with ', ', writes the sentiment and
confidence maps as JSON objects with keys in detected order and adds the
aspect count.  Reading it back splits the list, trims and drops empty parts,
and decodes the JSON, leaving malformed documents null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectra.functions import jsondecode
from aspectra.session import shared_dir

EXPORT_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.LongType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("detected_aspects", T.StringType()),
    T.StructField("aspect_sentiments", T.StringType()),
    T.StructField("confidence_scores", T.StringType()),
    T.StructField("overall_sentiment", T.StringType()),
    T.StructField("inference_time_ms", T.DoubleType()),
    T.StructField("aspect_count", T.IntegerType()),
])


def _ordered_map(m: str, order: str) -> Column:
    """The map `m` with keys in the order of the array `order`, then any other keys."""
    first = F.filter(order, lambda k: F.array_contains(F.map_keys(m), k))
    keys = F.concat(first, F.filter(F.map_keys(m), lambda k: ~F.array_contains(first, k)))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.try_element_at(m, k)))


def flatten(pred: DataFrame, texts: DataFrame, key: str = "feedback_id") -> DataFrame:
    """Flat result rows from prediction rows and (key, feedback) raw texts."""
    aspects = F.coalesce(F.col("detected_aspects"), F.array().cast("array<string>"))
    flat = pred.join(texts, key, "left").select(
        key, "feedback", F.array_join(aspects, ", ").alias("_aspects"),
        F.to_json(_ordered_map("aspect_sentiments", "detected_aspects")).alias("_sentiments"),
        F.to_json(_ordered_map("confidence_scores", "detected_aspects")).alias("_confidence"),
        "overall_sentiment", F.col("inference_time_ms").cast("double"), F.size(aspects).cast("int").alias("aspect_count"))
    return flat.select(key, "feedback", F.col("_aspects").alias("detected_aspects"),
                       F.col("_sentiments").alias("aspect_sentiments"), F.col("_confidence").alias("confidence_scores"),
                       "overall_sentiment", "inference_time_ms", "aspect_count")


def write_csv(flat: DataFrame, path: str, key: str = "feedback_id", single_file: bool = True) -> None:
    """Write UTF-8 CSV with a header, ordered by `key`.

    The sort is a range-partitioned parallel sort; `single_file` then
    concatenates its ordered partitions into one file in one task, which a
    download needs.  For very large exports pass single_file=False to keep one
    ordered file per range."""
    out = flat.orderBy(key)
    if single_file:
        # Stored once sorted; without that, the one writing task would sort every range itself.
        shared_dir(flat.sparkSession)
        out = out.checkpoint().coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# A null marker no real field equals: only unquoted empty fields read as null,
# and a quoted empty field ("") stays an empty string.
NO_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("encoding", "UTF-8").option("nullValue", NO_NULL_MARKER).csv(path))


def parse(flat: DataFrame, key: str = "feedback_id") -> DataFrame:
    """Lists and maps back from flat result rows; malformed JSON gives null."""
    parts = F.transform(F.split(F.coalesce(F.col("detected_aspects"), F.lit("")), ","), lambda p: F.trim(p))
    return flat.select(
        key, F.filter(parts, lambda p: p != "").alias("detected_aspects"),
        jsondecode.json_object("aspect_sentiments").alias("aspect_sentiments"),
        jsondecode.json_object("confidence_scores", "double").alias("confidence_scores"))
