"""Clean a document corpus and pack it for training, stage by stage.

Every stage takes the documents that the one before it kept.  All stages but
the last return the columns of the documents; the last returns where each piece
of each document stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.components import stored
from aspectra.llm.decontamination import find_benchmark_passages
from aspectra.llm.ngrams import group_similar
from aspectra.llm.packing import pack_documents, read_tokenizer
from aspectra.llm.quality import ACCEPTED, quality_column, train_quality_model
from aspectra.llm.toxicity import REJECTED, toxicity_column, train_toxicity_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels of both kinds all stay."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs if model is None else docs.where(quality_column(spark, model, F.col("text")) >= ACCEPTED)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity scorer rejects; without labels of both kinds all stay."""
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), docs)
    return docs if model is None else docs.where(toxicity_column(spark, model, F.col("text")) < REJECTED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word n-grams, similarity 0.8): that with the smallest id.

    Of rows that repeat an id, all stay if their document does.
    """
    groups = group_similar(docs, 5, 80)
    dropped = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = stored(find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences of 2,048 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
