"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is labelled good or bad.  Its features are shares of
character classes, word shape, repetition inside the line and in the document,
and the same figures of the lines before and after it.  The field is trained on
documents that carry a quality label, whose lines all take that label.  For a
new document the forward-backward algorithm gives each line's probability of
being good; their mean, weighted by line length, goes through a logistic curve
that was fitted on documents kept out of training, and is the score.

Lines of all documents in a batch advance together, one position at a time, so
there is no Python loop over documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.sampling import balanced_sample, id_fold
from aspectra.llm.textbytes import SPACE, byte_blocks, mix, word_hashes, word_starts

ACCEPTED = 0.7


def _byte_class(characters: bytes) -> np.ndarray:
    members = np.zeros(256, bool)
    members[list(characters)] = True
    return members


_CLASSES = [_byte_class(x) for x in (
    bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b"|", b"!", b"#$%&*+=<>@^~_{}[]\\", b".,;:?", b"\xc3")]
_CLASSES.append(np.arange(256) >= 128)
LINE_FEATURES = len(_CLASSES) + 7


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # evidence for a good line, one weight per feature and a last one for the bias
    transitions: np.ndarray  # from a line's label to the next one's, as log weights
    slope: float
    intercept: float


def _line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and the number of lines before each text. No text is empty."""
    begins = np.zeros(len(data), bool)
    begins[bounds[:-1]] = True
    begins[1:] |= data[:-1] == 10
    lines = np.flatnonzero(begins)
    lengths = np.diff(np.append(lines, len(data)))
    first = np.append(np.searchsorted(lines, bounds[:-1]), len(lines))
    total = lambda mask: np.add.reduceat(mask, lines, dtype=np.int32)
    columns = [total(members[data]) / lengths for members in _CLASSES]
    is_word = ~SPACE[data]
    starts = word_starts(is_word, bounds)
    hashes = word_hashes(data, is_word, starts)
    line_of = np.searchsorted(lines, starts, "right") - 1
    words = np.bincount(line_of, minlength=len(lines))
    repeated = np.zeros(len(starts), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (line_of[1:] == line_of[:-1])
    # A line's hash sums its words' hashes with their places in the line.
    place = np.arange(len(starts)) - np.searchsorted(line_of, line_of)
    line_hash = np.zeros(len(lines), np.uint64)
    np.add.at(line_hash, line_of, mix(hashes + place.astype(np.uint64)))
    text_of = np.searchsorted(bounds, lines, "right") - 1
    _, copy_of, copies = np.unique(mix(line_hash) + text_of.astype(np.uint64), return_inverse=True, return_counts=True)
    columns += [
        np.log1p(lengths), np.log1p(words), total(is_word) / np.maximum(words, 1) / 10,
        np.bincount(line_of, repeated, len(lines)) / np.maximum(words, 1), np.log(copies[copy_of]), words == 0,
        np.log1p(np.diff(first))[text_of],
    ]
    own = np.stack(columns, axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after]), lengths, first


def _marginals(evidence: np.ndarray, first: np.ndarray, transitions: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probabilities of (bad, good) and, if asked for, the expected number of each label pair."""
    shifted = np.stack([-evidence / 2, evidence / 2], axis=1)
    emit = np.exp(shifted - shifted.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    heads, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0]), "left")  # texts with more lines than that
    forward, backward = emit.copy(), np.ones_like(emit)
    forward[heads] /= forward[heads].sum(axis=1, keepdims=True)
    for t in range(1, counts[0]):
        at = heads[:active[t]] + t
        now = (forward[at - 1] @ step) * emit[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(counts[0] - 1, 0, -1):
        at = heads[:active[t]] + t
        now = (backward[at] * emit[at]) @ step.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    marginal = forward * backward
    marginal /= marginal.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    if pairs:
        later = np.ones(len(evidence), bool)
        later[heads] = False
        at = np.flatnonzero(later)
        joint = forward[at - 1][:, :, None] * step * (emit[at] * backward[at])[:, None, :]
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return marginal, expected


def _mean_goodness(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The length-weighted mean probability of a good line, as a log-odds value between -12 and 12."""
    texts = pc.fill_null(texts, "")
    texts = pc.if_else(pc.equal(texts, ""), "\n", texts)
    found = np.zeros(len(texts))
    for rows, data, bounds in byte_blocks(texts):
        features, lengths, first = _line_features(data, bounds)
        evidence = np.clip(((features - model.mean) / model.scale) @ model.weights[:-1] + model.weights[-1], -30, 30)
        good = _marginals(evidence.astype(np.float64), first, model.transitions)[0][:, 1]
        share = np.add.reduceat(good * lengths, first[:-1]) / np.add.reduceat(lengths, first[:-1])
        share = np.clip(share, 6e-6, 1 - 6e-6)
        found[rows] = np.log(share / (1 - share))
    return found


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and intercept of a lightly regularised logistic curve, by Newton's method."""
    design = np.stack([values, np.ones(len(values))], axis=1)
    solution = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ solution, -30, 30)))
        gradient = design.T @ (labels - chance) - 0.1 * solution
        curvature = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        change = np.linalg.solve(curvature, gradient)
        solution += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return max(0.0, float(solution[0])), float(solution[1])


def fit_quality_model(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 64, rate: float = 0.03,
                      penalty: float = 1e-3, seed: int = 0) -> QualityModel:
    """Maximise the likelihood of the line labels by stochastic gradient steps (Adam)."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels)
    held = rng.random(len(texts)) < 0.25 if len(texts) >= 40 else np.zeros(len(texts), bool)
    train = np.flatnonzero(~held)
    parts = []
    for i in train:
        _, data, bounds = next(byte_blocks(pa.array([texts[i] or "\n"], pa.large_string())))
        parts.append(_line_features(data, bounds)[0])
    every = np.vstack(parts)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-3
    width = every.shape[1]
    parts = [np.hstack([(x - mean) / scale, np.ones((len(x), 1), np.float32)]) for x in parts]
    solution = np.zeros(width + 5)
    solution[width + 1:] = (0.5, -0.5, -0.5, 0.5)
    moment, energy, step = np.zeros_like(solution), np.zeros_like(solution), 0
    for _ in range(epochs):
        order = rng.permutation(len(train))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            lines = np.vstack([parts[i] for i in chosen])
            counts = np.array([len(parts[i]) for i in chosen])
            first = np.append(0, np.cumsum(counts))
            goal = labels[train[chosen]]
            # Long documents weigh no more than short ones.
            marginal, expected = _marginals(np.clip(lines @ solution[:width + 1], -30, 30), first, solution[width + 1:].reshape(2, 2), True)
            weight = np.repeat(1 / counts, counts)
            gradient = np.zeros_like(solution)
            gradient[:width + 1] = lines.T @ ((np.repeat(goal, counts) - marginal[:, 1]) * weight) / len(chosen)
            seen = np.diag([((counts - 1) * (goal == 0)).sum(), ((counts - 1) * (goal == 1)).sum()])
            gradient[width + 1:] = (seen - expected).ravel() / max(1, (counts - 1).sum())
            gradient -= penalty * solution
            step += 1
            moment = 0.9 * moment + 0.1 * gradient
            energy = 0.99 * energy + 0.01 * gradient**2
            solution += rate * (moment / (1 - 0.9**step)) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(mean, scale, solution[:width + 1], solution[width + 1:].reshape(2, 2), 1.0, 0.0)
    check = np.flatnonzero(held) if held.any() else train
    slope, intercept = _fit_logistic(_mean_goodness(model, pa.array([texts[i] for i in check], pa.string())), labels[check])
    return QualityModel(mean, scale, model.weights, model.transitions, slope, intercept)


def train_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel | None:
    """Fit on about `per_label` labelled documents of each kind; None when there is no good or no bad one.

    Labels are rows of doc_id and quality (0 or 1); others are ignored, and of
    several labels of a document the lowest counts.
    """
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    sample = F.broadcast(balanced_sample(marked, "quality", "doc_id", per_label))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id").toPandas()
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return fit_quality_model(list(rows["text"]), list(rows["quality"]))


def quality_column(spark: SparkSession, model: QualityModel | None, text: Column) -> Column:
    """The probability that a text is good; 0.5 for all without a model. A null text counts as empty."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def goodness(texts: pa.Array) -> pa.Array:
        known = shared.value
        return pa.array(1 / (1 + np.exp(-(known.slope * _mean_goodness(known, texts) + known.intercept))))

    return goodness(text)


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Quality of each text: doc_id, score (0 to 1), predicted (1 from a score of 0.7 on).

    One row comes back for each input row, repeated ids included; other input
    columns are ignored.
    """
    scored = documents.select("doc_id", quality_column(documents.sparkSession, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model that never saw the labels of the held-out quarter of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_fold("doc_id", 4) != 2)
    scored = score_quality(documents, train_quality_model(documents, labels))
    return scored.select("doc_id", F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")
