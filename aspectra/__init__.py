"""aspectra: aspect-based sentiment analytics for customer feedback on Spark.

The package turns tables of free-text feedback into the data products of an
aspect-sentiment project: cleaned and profiled labelled data, stratified
splits, normalised text, TF-IDF and encoded datasets, trained linear models
stored as tables, predictions, dashboard aggregates, evaluation metrics,
error analysis and model comparison.

Every operator takes and returns Spark DataFrames.  Nothing but small,
model-sized tables is ever brought to the driver.

Layout:
    functions/  Column -> Column building blocks (text rules, labels, JSON).
    sources/    Readers and writers of labelled feedback, predictions, uploads.
    operators/  DataFrame -> DataFrame analytics, features, models, metrics.
    plans/      Named jobs that read tables from a folder and compose operators.
    streaming/  Structured Streaming ingest and scoring of uploaded rows.
"""

from aspectra.taxonomy import Taxonomy, TELECOM

__all__ = ["Taxonomy", "TELECOM"]
