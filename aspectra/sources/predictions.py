"""Prediction logs: one row per scored feedback per model (and epoch).

A log row carries the detected aspects in taxonomy order, the sentiment,
confidence, class probabilities and detection score per aspect, the overall
sentiment and the scoring time.  `checkpoint` is null for a finished model's
scoring run and holds the epoch for per-epoch validation runs.  Repeats of
(model, checkpoint, feedback_id) are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_predictions(log: DataFrame) -> DataFrame:
    """Rows of each finished model (null checkpoint), one per (model, feedback_id)."""
    return log.where(F.col("checkpoint").isNull()).dropDuplicates(["model", "feedback_id"])


def all_predictions(log: DataFrame, final_only: bool = False) -> DataFrame:
    """Rows of every model and epoch, one per (model, checkpoint, feedback_id).

    Copies collapse in the map-side partial aggregation of the de-duplication,
    before any exchange, so an id repeated on a large share of rows never
    lands whole in one task.  `final_only` keeps the finished models' rows
    (the filter reaches the Parquet scan)."""
    if final_only:
        log = log.where(F.col("checkpoint").isNull())
    return log.dropDuplicates(["model", "checkpoint", "feedback_id"])


def is_error(col_prefix: str = "") -> F.Column:
    return F.col(f"{col_prefix}overall_sentiment") == "error"
