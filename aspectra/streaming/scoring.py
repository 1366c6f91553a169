"""Streaming scoring of uploaded rows with a fixed trained model, and
per-upload sentiment summaries.

Each micro-batch of raw upload rows is first ingested (`streaming.ingest`).
Then the batch's own rows are scored and merged into a table of scores keyed by
(upload_id, row_number), which holds the prediction of a row's latest version,
or a tombstone (`kept` false) when that version has no usable text.  Summaries
count the latest scores of each upload.  Every table takes in each micro-batch
exactly once, so a replay after a stop finishes what is missing.  Work per batch
follows the batch size, not the table size.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators import normalize, scoring
from aspectra.operators.models import ModelTables
from aspectra.sources import upsert
from aspectra.streaming import ingest

SCORES = "scores"
SUMMARY_COUNTS = ("rows", "with_aspects", "positive", "negative", "neutral", "mentions", "negative_mentions")


def _combine_scores(rows: DataFrame) -> DataFrame:
    """The latest scored version per key (equal times are the same version)."""
    values = [c for c in rows.columns if c not in ("upload_id", "row_number")]
    latest = F.max_by(F.struct(*values), F.col("ingested_at"))
    g = rows.groupBy("upload_id", "row_number").agg(latest.alias("_v"))
    return g.select("upload_id", "row_number", "_v.*").select(*rows.columns)


def _contribution(scores: DataFrame) -> DataFrame:
    kept = F.col("kept")
    sents = F.map_values("aspect_sentiments")

    def n(c: Column) -> Column:
        return F.when(kept, c).otherwise(F.lit(0)).cast("long")

    return scores.select(
        "upload_id", n(F.lit(1)).alias("rows"), n((F.size("detected_aspects") > 0).cast("int")).alias("with_aspects"),
        *[n((F.col("overall_sentiment") == s).cast("int")).alias(s) for s in ("positive", "negative", "neutral")],
        n(F.size("detected_aspects")).alias("mentions"),
        n(F.size(F.filter(sents, lambda x: x == "negative"))).alias("negative_mentions"))


def score_batch(spark: SparkSession, target: str, uploads: DataFrame, model: ModelTables, lemmas: DataFrame,
                batch: DataFrame, batch_id: str) -> None:
    ingest.ingest_batch(spark, target, uploads, batch, batch_id)
    if upsert.is_merged(spark, os.path.join(target, SCORES), batch_id):
        return
    clean = ingest.clean_flagged(upsert.combine_upload_rows(batch), uploads)
    keyed = clean.where("kept").select(F.struct("upload_id", "row_number").alias("_key"), "feedback")
    processed = normalize.preprocess(keyed, lemmas, text_col="feedback")
    pred = scoring.predict(processed.select("_key", "processed_text"), model, key="_key")
    pred = pred.select(F.col("_key.upload_id").alias("upload_id"), F.col("_key.row_number").alias("row_number"),
                       "detected_aspects", "aspect_sentiments", "confidence_scores", "overall_sentiment")
    new = clean.select("upload_id", "row_number", "ingested_at", "kept").join(
        pred, ["upload_id", "row_number"], "left")
    upsert.merge(spark, os.path.join(target, SCORES), new, _combine_scores, batch_id)


def run_scoring(spark: SparkSession, rows_path: str, uploads: DataFrame, model: ModelTables, lemmas: DataFrame,
                target: str, max_files_per_trigger: int | None = None) -> None:
    """Score every upload row file available now, then stop; calling again resumes."""
    stream = ingest.file_stream(spark, rows_path, max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        score_batch(spark, target, uploads, model, lemmas, batch, f"epoch-{epoch_id}")

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(target, "_scoring_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    """Per upload with scored rows: the counts over its latest scores and the negative shares."""
    scores = upsert.read_table(spark, os.path.join(target, SCORES), _combine_scores)
    s = _contribution(scores).groupBy("upload_id").agg(*[F.sum(c).alias(c) for c in SUMMARY_COUNTS]).where(F.col("rows") > 0)
    return s.select("upload_id", *SUMMARY_COUNTS,
                    (F.col("negative") / F.col("rows")).alias("negative_share"),
                    F.when(F.col("mentions") > 0, F.col("negative_mentions") / F.col("mentions"))
                    .alias("negative_mention_share"))
