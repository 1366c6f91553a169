"""Export of prediction rows as a flat CSV, and parsing it back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.plans import inputs
from aspectra.session import new_output_dir
from aspectra.sources import results


def _export_path(spark: SparkSession, data_dir: str, model: str) -> str:
    pred = inputs.final(spark, data_dir).where(F.col("model") == model)
    texts = inputs.labelled(spark, data_dir).select("feedback_id", "feedback").dropDuplicates(["feedback_id"])
    path = os.path.join(new_output_dir(spark, f"export-{model}"), "results.csv")
    results.write_csv(results.flatten(pred, texts), path)
    return path


def export_results(spark: SparkSession, data_dir: str, model: str = "m1") -> DataFrame:
    """Write the chosen model's flat results as one CSV and read it back."""
    return results.read_csv(spark, _export_path(spark, data_dir, model))


def parse_results(spark: SparkSession, data_dir: str, model: str = "m1") -> DataFrame:
    """Parse the exported CSV back into lists and maps."""
    return results.parse(results.read_csv(spark, _export_path(spark, data_dir, model)))


# Reference SQL (DuckDB dialect) over prediction_log and feedback_labelled for
# the exported rows of model m1; tests compare the job (read back from its
# CSV file) with it.
EXPORT_RESULTS_SQL = """
with p as (select * from prediction_log where checkpoint is null and model = 'm1'
           qualify row_number() over (partition by model, feedback_id) = 1),
t as (select feedback_id, feedback from feedback_labelled qualify row_number() over (partition by feedback_id) = 1)
select p.feedback_id, t.feedback, array_to_string(p.detected_aspects, ', ') as detected_aspects,
       to_json(p.aspect_sentiments)::varchar as aspect_sentiments,
       to_json(p.confidence_scores)::varchar as confidence_scores, p.overall_sentiment, p.inference_time_ms,
       len(p.detected_aspects)::int as aspect_count
from p left join t using (feedback_id)
"""
