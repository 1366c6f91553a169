"""Preparation of labelled feedback for training: clean, audit, split,
normalise and write one table partitioned by split, with its balance and
leakage reports beside it."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators import normalize, quality, splitting
from aspectra.plans import inputs
from aspectra.plans.text import lemma_entries
from aspectra.session import new_output_dir, shared_dir
from aspectra.sources import labelled as labelled_files

PREPARED_COLUMNS = ("feedback_id", "feedback", "processed_text", "aspects", "aspect_sentiments", "source_channel",
                    "split")


def prepare(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Write audit, splits, balance and leakage under `out_dir` (replacing
    earlier output) and return the prepared table as written."""
    labelled = inputs.labelled(spark, data_dir)
    quality.cleaning_audit(labelled).write.mode("overwrite").parquet(os.path.join(out_dir, "cleaning_audit"))
    split = splitting.stratified_split(inputs.gold(spark, data_dir), seed=seed)
    prepared = normalize.preprocess(split, lemma_entries(spark, data_dir)).select(*PREPARED_COLUMNS)
    prepared.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, "labelled"))
    written = spark.read.parquet(os.path.join(out_dir, "labelled"))
    gold_cols = written.withColumn("sentiments", F.transform("aspects", lambda a: F.col("aspect_sentiments")[a]))
    splitting.split_balance(gold_cols).write.mode("overwrite").parquet(os.path.join(out_dir, "split_balance"))
    splitting.split_leakage(gold_cols).write.mode("overwrite").parquet(os.path.join(out_dir, "split_leakage"))
    return written.select(*PREPARED_COLUMNS)


def labelled_data_preparation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    out_dir = os.path.join(shared_dir(spark), "aspectra-prepared", "labelled")
    return prepare(spark, data_dir, out_dir, seed)


def _json_strings(items: Column, item: Callable[[Column], Column], brackets: str) -> Column:
    """JSON text with one space after commas; taxonomy names need no escaping."""
    return F.concat(F.lit(brackets[0]), F.array_join(F.transform(items, item), ", "), F.lit(brackets[1]))


def write_labelled_csv(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Write the train, val and test rows as CSV files in a folder per split, label columns as JSON text.

    Returns what the files hold, every field as text but the id.
    """
    path = new_output_dir(spark, "labelled-csv")
    rows = splitting.stratified_split(inputs.gold(spark, data_dir), seed=seed)
    labelled_files.write_labelled_csv(rows.select(
        "split", "feedback_id", "feedback",
        _json_strings(F.col("aspects"), lambda a: F.format_string('"%s"', a), "[]").alias("aspects"),
        _json_strings(F.arrays_zip("aspects", "sentiments"), lambda x: F.format_string('"%s": "%s"', x["aspects"], x["sentiments"]), "{}")
        .alias("aspect_sentiments"), "source_channel"), path, partition_by=("split",))
    return labelled_files.read_labelled_csv(spark, path).select(
        "split", "feedback_id", "feedback", "aspects", "aspect_sentiments",
        F.when(F.col("source_channel") != "", F.col("source_channel")).alias("source_channel"))
