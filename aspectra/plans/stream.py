"""Streaming jobs over uploaded rows: score rows as they arrive with a fixed
trained model and keep running per-upload sentiment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.plans import models
from aspectra.plans.text import lemma_entries
from aspectra.plans.uploads import upload_table
from aspectra.session import new_output_dir
from aspectra.sources.tables import table_path
from aspectra.streaming import scoring as stream_scoring


def stream_score_uploads(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stream upload_rows through ingest and scoring; read the per-upload summaries."""
    target = new_output_dir(spark, "upload-scoring")
    model = models.trained_model(spark, data_dir, seed)
    stream_scoring.run_scoring(spark, table_path(data_dir, "upload_rows"), upload_table(spark, data_dir), model,
                               lemma_entries(spark, data_dir), target)
    return stream_scoring.read_summary(spark, target)
