"""Loading of the shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.session import apply_runtime_settings
from aspectra.sources.labelled import gold_rows
from aspectra.sources.predictions import all_predictions, final_predictions
from aspectra.sources.tables import read_table
from aspectra.taxonomy import TELECOM, Taxonomy


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_runtime_settings(spark)
    return read_table(spark, data_dir, "feedback_labelled")


def gold(spark: SparkSession, data_dir: str, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    return gold_rows(labelled(spark, data_dir), taxonomy)


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_runtime_settings(spark)
    return read_table(spark, data_dir, "prediction_log")


def final(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_predictions(prediction_log(spark, data_dir))


def every_prediction(spark: SparkSession, data_dir: str, final_only: bool = False) -> DataFrame:
    return all_predictions(prediction_log(spark, data_dir), final_only=final_only)
