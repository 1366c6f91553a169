"""Language identification with averaged hashed subword embeddings.

Every run of two, three and four bytes of a lower-cased text picks a row of an
embedding table by its hash; the mean of these rows goes through a linear
softmax.  Table and softmax are trained together by stochastic gradient descent
in numpy on a bounded sample of labelled texts.  A temperature fitted on texts
kept out of training calibrates the confidence, and texts below the confidence
at which the wanted precision is reached are marked as rejected.

Since the softmax is linear in the mean, embedding and weights are multiplied
into one score per subword and language before the model is sent to the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.sampling import balanced_sample, id_fold
from aspectra.llm.textbytes import byte_blocks

SUBWORD_BYTES = (2, 3, 4)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    subword_scores: np.ndarray  # one row per bucket and a last row of zeros, one column per language
    bias: np.ndarray
    temperature: float
    threshold: float  # texts with less confidence are rejected


def _subwords(data: np.ndarray, bounds: np.ndarray, buckets: int) -> list[np.ndarray]:
    """For each subword length, the bucket at every byte; `buckets` where the text ends too soon."""
    found = []
    rolled = data.astype(np.uint32)
    for size in range(1, max(SUBWORD_BYTES) + 1):
        if size > 1:
            rolled = rolled * np.uint32(0x01000193)
            rolled[:-(size - 1)] ^= data[size - 1:]
        if size in SUBWORD_BYTES:
            mixed = (rolled + np.uint32(size)) * np.uint32(0x9E3779B1)
            bucket = ((mixed ^ (mixed >> np.uint32(15))) & np.uint32(buckets - 1)).astype(np.int32)
            for back in range(1, size):
                ends = bounds[1:] - back
                bucket[ends[ends >= bounds[:-1]]] = buckets
            found.append(bucket)
    return found


def _logits(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    buckets = len(model.subword_scores) - 1
    logits = np.tile(model.bias, (len(texts), 1))
    for rows, data, bounds in byte_blocks(pc.utf8_lower(texts)):
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        if not len(filled):
            continue
        total = np.zeros((len(filled), len(model.languages)))
        count = np.zeros(len(filled))
        lengths = (bounds[1:] - bounds[:-1])[filled]
        for size, bucket in zip(SUBWORD_BYTES, _subwords(data, bounds, buckets)):
            total += np.add.reduceat(model.subword_scores[bucket], bounds[:-1][filled], axis=0)
            count += np.maximum(lengths - size + 1, 0)
        logits[np.arange(rows.start, rows.stop)[filled]] += total / np.maximum(count, 1)[:, None]
    return logits


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def fit_language_model(texts: list[str], languages: list[str], buckets: int = 1 << 16, width: int = 16, epochs: int = 4,
                       rate: float = 0.5, precision: float = 0.99, seed: int = 0) -> LanguageModel:
    """Train on whole texts and on random snippets of them, which stand for short texts."""
    names = tuple(sorted(set(languages)))
    rng = np.random.default_rng(seed)
    labels = np.array([names.index(x) for x in languages])
    held = rng.random(len(texts)) < 0.2 if len(texts) >= 50 else np.zeros(len(texts), bool)
    snippets, owners = [], []
    for i, text in enumerate(texts):
        for length in (len(text), int(rng.integers(4, 40)), int(rng.integers(40, 400))):
            start = int(rng.integers(0, max(1, len(text) - length + 1)))
            snippets.append(text[start:start + length])
            owners.append(i)
    owners = np.array(owners)
    bags = []
    for _, data, bounds in byte_blocks(pc.utf8_lower(pa.array(snippets, pa.string())), 1):
        found = np.concatenate(_subwords(data, bounds, buckets)) if len(data) else np.zeros(0, np.int32)
        ids, counts = np.unique(found[found < buckets], return_counts=True)
        bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    table = rng.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    train = np.flatnonzero(~held[owners])
    steps, step = epochs * len(train), 0
    for _ in range(epochs):
        for i in rng.permutation(train):
            ids, shares = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            if not len(ids):
                continue
            mean = shares @ table[ids]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[owners[i]]] -= 1
            back = weights @ error
            weights -= now * np.outer(mean, error)
            bias -= now * 0.01 * error
            # The mean spreads a gradient thinly over many rows; scale it back up.
            table[ids] -= (now * 20) * shares[:, None] * back
    scores = np.vstack([table @ weights, np.zeros((1, len(names)), np.float32)]).astype(np.float32)
    model = LanguageModel(names, scores, bias, 1.0, 0.0)
    check = np.flatnonzero(held[owners])
    if not len(check):
        return model
    logits = _logits(model, pa.array([snippets[i] for i in check], pa.string()))
    truth = labels[owners[check]]
    losses = {t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(check)), truth], 1e-12)).mean()
              for t in np.geomspace(0.1, 10, 41)}
    temperature = float(min(losses, key=losses.get))
    sure = _softmax(logits / temperature)
    right, confidence = sure.argmax(axis=1) == truth, sure.max(axis=1)
    order = np.argsort(-confidence)
    good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision)
    threshold = float(confidence[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(names, scores, bias, temperature, threshold)


def train_language_model(documents: DataFrame, per_language: int = 1500) -> LanguageModel | None:
    """Fit on about `per_language` texts of each language, or return None when no row has text and a language."""
    rows = documents.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = balanced_sample(rows, "lang", "doc_id", per_language).select("text", "lang").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "text"])
    return fit_language_model(list(sample["text"]), list(sample["lang"]))


def language_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score, rejected) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        known = shared.value
        sure = _softmax(_logits(known, texts) / known.temperature)
        best = sure.max(axis=1)
        lang = pa.array(known.languages, pa.string()).take(pa.array(sure.argmax(axis=1)))
        return pa.StructArray.from_arrays([lang, pa.array(best), pa.array(best < known.threshold)], ["lang", "score", "rejected"])

    return identify(text)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each text: doc_id, lang_pred, score, rejected.

    A null text or one without a letter is `und` with score 0 and rejected, as
    is every text when there is no model.  One row comes back for each input
    row, repeated ids included; other input columns are ignored.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    found = none if model is None else (
        F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), language_column(documents.sparkSession, model, F.col("text"))).otherwise(none))
    return (documents.select("doc_id", found.alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                    F.col("found.rejected").alias("rejected")))


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document by a model that never saw the held-out third of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(documents.where(id_fold("doc_id", 3) != 1))
    found = identify_languages(documents, model)
    return found.select("doc_id", F.coalesce(id_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
