"""Encoded datasets for transformer-style models: the multi-label detection
dataset and per-aspect sentiment datasets, token ids from a WordPiece
vocabulary table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators import encoding, targets
from aspectra.plans import inputs
from aspectra.session import new_output_dir
from aspectra.sources.labelled import explode_mentions
from aspectra.sources.tables import read_table


def _encoded_gold(spark: SparkSession, data_dir: str, max_length: int = encoding.MAX_LENGTH) -> DataFrame:
    table = encoding.load_vocabulary(read_table(spark, data_dir, "wordpiece_vocab"))
    gold = inputs.gold(spark, data_dir)
    return encoding.encode(gold, "feedback", table, max_length)


def detection_dataset(spark: SparkSession, data_dir: str, max_length: int = encoding.MAX_LENGTH) -> DataFrame:
    enc = _encoded_gold(spark, data_dir, max_length)
    return enc.select("feedback_id", F.col("feedback").alias("text"),
                      targets.multi_hot(F.col("aspects")).alias("labels"), "input_ids", "attention_mask")


def sentiment_datasets(spark: SparkSession, data_dir: str, max_length: int = encoding.MAX_LENGTH,
                       out_dir: str | None = None) -> DataFrame:
    """Write one dataset per aspect (partitioned by aspect) and read it back."""
    enc = _encoded_gold(spark, data_dir, max_length)
    mentions = explode_mentions(enc, keep=("feedback", "input_ids", "attention_mask"))
    rows = mentions.select("aspect", "feedback_id", F.col("feedback").alias("text"),
                           targets.sentiment_class(F.col("sentiment")).alias("label"), "input_ids", "attention_mask")
    path = os.path.join(out_dir or new_output_dir(spark, "sentiment-datasets"), "sentiment")
    rows.write.mode("overwrite").partitionBy("aspect").parquet(path)
    back = spark.read.parquet(path)
    return back.select("aspect", "feedback_id", "text", "label", "input_ids", "attention_mask")
