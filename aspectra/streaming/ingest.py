"""Structured Streaming ingest of uploaded rows.

Upload rows arrive as Parquet files.  Each micro-batch is merged into two keyed
tables (`sources.upsert`): the current version of every row, and its clean text
with a `kept` flag, so a correction that empties a row's text also withdraws the
row; readers see the kept rows.

Late rows need no watermark: the newest `ingested_at` wins whenever a row
arrives, and nothing is ever emitted early.  After a stop, the stream replays
the unfinished micro-batch under its epoch id, and each table takes it in if it
had not done so yet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions import text
from aspectra.sources import upsert
from aspectra.sources.uploads import is_kept, with_text

CURRENT = "current"
CLEAN = "clean"
CHECKPOINT = "_checkpoint"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder, or over one Parquet file (its folder
    filtered to that file name).  The schema comes from the data at start."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def clean_flagged(current: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every current row of uploads with a text column, with the stripped text
    and a `kept` flag."""
    t = with_text(current, uploads)
    return t.select("upload_id", "row_number", "column_used", text.strip_ws(F.col("text")).alias("feedback"),
                    "ingested_at", is_kept(F.col("text")).alias("kept"))


def combine_clean(rows: DataFrame) -> DataFrame:
    """The latest version per row (equal times are the same version)."""
    latest = F.max_by(F.struct("column_used", "feedback", "ingested_at", "kept"), "ingested_at")
    return rows.groupBy("upload_id", "row_number").agg(latest.alias("_v")).select("upload_id", "row_number", "_v.*")


def ingest_batch(spark: SparkSession, target: str, uploads: DataFrame, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of raw upload rows into the current and the clean table."""
    upsert.merge_upload_rows(spark, os.path.join(target, CURRENT), batch, batch_id)
    clean = clean_flagged(upsert.combine_upload_rows(batch), uploads)
    upsert.merge(spark, os.path.join(target, CLEAN), clean, combine_clean, batch_id)


def run_ingest(spark: SparkSession, rows_path: str, uploads: DataFrame, target: str,
               max_files_per_trigger: int | None = None) -> None:
    """Ingest every upload row file available now, then stop.

    `target` holds the current table, the clean table and the stream's
    checkpoint; calling again resumes from where the last run stopped.
    """
    stream = file_stream(spark, rows_path, max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(spark, target, uploads, batch, f"epoch-{epoch_id}")

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(target, CHECKPOINT))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    """The kept clean rows: upload_id, row_number, column_used, feedback, ingested_at."""
    df = upsert.read_table(spark, os.path.join(target, CLEAN), combine_clean)
    if df is None:
        schema = "upload_id long, row_number long, column_used string, feedback string, ingested_at timestamp"
        return spark.createDataFrame([], schema)
    return df.where("kept").select("upload_id", "row_number", "column_used", "feedback", "ingested_at")
