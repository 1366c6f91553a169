"""Choice of detection thresholds from logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.operators import splitting, thresholds
from aspectra.plans import inputs
from aspectra.session import new_output_dir


def detection_threshold_tuning(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Choose each aspect's threshold on validation rows, save the thresholds as a table, and report their effect on test rows."""
    gold = splitting.stratified_split(inputs.gold(spark, data_dir), seed=seed)
    counts = thresholds.threshold_counts(gold, inputs.final(spark, data_dir)).checkpoint()
    path = new_output_dir(spark, "thresholds")
    thresholds.choose_thresholds(counts).write.parquet(path)
    return thresholds.threshold_report(counts, spark.read.parquet(path))
