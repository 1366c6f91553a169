"""A text encoder learned from the texts themselves.

A text's TF-IDF weights are a point in a space with one axis per term.  The encoder
keeps the few directions of that space along which the texts differ most, so texts
that share words, or words that go together elsewhere, get similar vectors.

The directions come from randomised subspace iteration: a random subspace is
multiplied by the texts' covariance a few times, which turns it towards the main
directions.  Each round is one pass over the texts, summed over tasks like the
gradients of `solver`; a matrix of terms by directions is all that the driver holds.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators import solver, tfidf
from aspectra.operators.termvectors import vectors

DIM = 384
SPARE = 64  # further directions that are followed, so that the last ones kept are right too
ROUNDS = 6


def principal_directions(features: DataFrame, count: int, width: int, dim: int = DIM, seed: int = 42) -> np.ndarray:
    """Perpendicular unit directions (feature x direction) that keep most of the squared length of all rows.

    `features` has indices and values.  With fewer features than `dim`, the
    remaining directions are 0.
    """
    followed = min(width, dim + SPARE)

    def times_covariance(batch: pa.RecordBatch, point: np.ndarray) -> np.ndarray:
        along, sums = solver.products(batch)
        return sums(along(point.reshape(width, followed)), width).ravel()

    partitions = solver.partitions_for(count, width * followed)
    blocks = solver.pack_rows(features.select("indices", "values"), partitions).cache()
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, followed)))[0]
    for step in range(ROUNDS):
        image = solver.total(blocks, partitions, times_covariance, basis.ravel(), width * followed).reshape(width, followed)
        if step < ROUNDS - 1:
            basis = np.linalg.qr(image)[0]
    blocks.unpersist()
    # Turn the subspace so that its directions are in order of what they keep.
    _, turn = np.linalg.eigh(basis.T @ image)
    directions = np.zeros((width, dim))
    directions[:, :min(dim, followed)] = (basis @ turn[:, ::-1])[:, :dim]
    return directions


@dataclass
class TextEncoder:
    """An encoder as tables: vocabulary (term, term_index, idf) and directions (term_index, direction)."""

    vocabulary: DataFrame
    directions: DataFrame

    def save(self, path: str) -> None:
        self.vocabulary.write.parquet(os.path.join(path, "vocabulary"))
        self.directions.write.parquet(os.path.join(path, "directions"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextEncoder":
        return cls(spark.read.parquet(os.path.join(path, "vocabulary")), spark.read.parquet(os.path.join(path, "directions")))


def term_vectors(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return vectors(texts, vocabulary.withColumn("scope", F.lit("text")), ("text",), F.lit(0))


def train_encoder(texts: DataFrame, dim: int = DIM, max_features: int = tfidf.MAX_FEATURES) -> TextEncoder:
    """Learn an encoder from (feedback_id, processed_text)."""
    count = texts.count()
    counts = tfidf.term_counts(texts).checkpoint(eager=True)
    vocabulary = tfidf.fit_vocabulary(counts, count, max_features=max_features).select("term", "term_index", "idf").checkpoint(eager=True)
    width = vocabulary.count()
    directions = np.zeros((0, dim))
    if width:
        directions = principal_directions(term_vectors(texts, vocabulary), count, width, dim)
    table = pd.DataFrame({"term_index": np.arange(width, dtype="int32"), "direction": list(directions)})
    return TextEncoder(vocabulary, texts.sparkSession.createDataFrame(table, "term_index int, direction array<double>"))


def encode(texts: DataFrame, encoder: TextEncoder, key: str = "feedback_id") -> DataFrame:
    """The vector of each text of (key, processed_text): key, vector; all 0 for a text without known terms."""
    # At most `max_features` rows; every task gets them once.
    table = encoder.directions.orderBy("term_index").toPandas()["direction"]
    matrix = np.stack(table) if len(table) else np.zeros((1, DIM))
    shared = texts.sparkSession.sparkContext.broadcast(matrix)

    @F.arrow_udf("array<float>")
    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        known = shared.value
        vectors = np.zeros((len(indices), known.shape[1]), np.float32)
        places, weights = indices.flatten().to_numpy(), values.flatten().to_numpy()
        ends = np.cumsum(indices.value_lengths().to_numpy())
        for row, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
            vectors[row] = weights[start:end] @ known[places[start:end]]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(indices) + 1) * known.shape[1], pa.int32()), pa.array(vectors.ravel()))

    rows = term_vectors(texts.select(key, "processed_text"), encoder.vocabulary)
    return rows.select(key, project("indices", "values").alias("vector"))
