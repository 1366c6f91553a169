"""Language, quality and toxicity models: held-out accuracy, disguised words and odd rows.

All sentences are made up for the tests.
"""

import os

import numpy as np
import pyarrow as pa
import pytest

from aspectra.llm import language, quality, toxicity

ODD = [(1, None, "x"), (2, "", "x"), (3, "123 ...", "x"), (None, "the words of the text", "x"), (3, "der die das und nicht " * 20000, "x")]
ODD_SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_language_of_held_out_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.predict_document_languages(spark, folder).join(documents, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) >= 0.97


def test_language_of_odd_rows(spark):
    model = language.fit_language_model(["the words of the text are here"] * 60 + ["der die das und nicht mit den"] * 60, ["en"] * 60 + ["de"] * 60)
    found = language.identify_languages(spark.createDataFrame(ODD, ODD_SCHEMA), model).collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in found)
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.train_language_model(empty) is None
    assert language.identify_languages(empty, None).count() == 0


def test_quality_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.score_document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) >= 0.95


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    evidence, transitions = rng.normal(size=7), rng.normal(size=(2, 2))
    first = np.array([0, 4, 5, 7])
    found, expected = quality._marginals(evidence, first, transitions, True)
    total = np.zeros((2, 2))
    for begin, end in zip(first, first[1:]):
        weights = {}
        for code in range(2 ** (end - begin)):
            path = [code >> i & 1 for i in range(end - begin)]
            energy = sum((1 if y else -1) * evidence[begin + i] / 2 for i, y in enumerate(path))
            weights[tuple(path)] = np.exp(energy + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        norm = sum(weights.values())
        for i in range(end - begin):
            assert found[begin + i, 1] == pytest.approx(sum(w for p, w in weights.items() if p[i]) / norm)
        for path, weight in weights.items():
            for pair in zip(path, path[1:]):
                total[pair] += weight / norm
    assert expected == pytest.approx(total)


def test_scores_of_odd_rows(spark):
    documents = spark.createDataFrame(ODD, ODD_SCHEMA)
    texts = ["A calm line of plain words.\nAnother one follows here."] * 30 + ["$$$ ### $$$ ###\n### $$$ ###"] * 30
    model = quality.fit_quality_model(texts, [1] * 30 + [0] * 30)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(documents, model).collect())
    assert [r["score"] for r in quality.score_quality(documents, None).collect()] == [0.5] * 5
    assert quality.train_quality_model(documents, spark.createDataFrame([], "doc_id long, quality int")) is None
    assert [r["predicted"] for r in toxicity.score_toxicity(documents, None).collect()] == [0] * 5
    assert toxicity.train_toxicity_model(documents, spark.createDataFrame([], "doc_id long, toxic int"), documents) is None


def test_toxicity_sees_through_disguise():
    rng = np.random.default_rng(1)
    words = ["calm", "river", "stone", "garden", "window", "paper", "music", "yellow", "silver", "winter"]
    plain = [" ".join(rng.choice(words, 12)) for _ in range(200)]
    texts = [x + (" you idiot" if i % 5 == 0 else "") for i, x in enumerate(plain)]
    pairs = np.zeros((27, 27))
    model = toxicity.fit_toxicity_model(texts, [int(i % 5 == 0) for i in range(200)], pairs)
    cases = ["an idiot", "an 1d10t!", "an i d i o t", "an idiooooot", "IDIOT", "a calm river", "", None]
    assert (toxicity.score_texts(model, pa.array(cases)) >= toxicity.REJECTED).tolist() == [True] * 5 + [False] * 3


def test_only_copies_count_once_in_toxicity_training():
    rng = np.random.default_rng(4)
    words = [f"word{i}" for i in range(80)]
    shuffled = [" ".join(rng.permutation(words)) for _ in range(20)]
    copies = [x.replace("word7 ", "other ") for x in shuffled]
    groups = toxicity._copy_groups(pa.array(shuffled + copies + shuffled[:1] + ["", ""]), np.array([1] * 40 + [0] * 3))
    assert groups.tolist() == [*range(20), *range(20), 40, 41, 42]
    # Texts of the same words in another order are no copies: the word that only toxic ones hold is learned.
    model = toxicity.fit_toxicity_model([x + " idiot" for x in shuffled] + [" ".join(rng.permutation(words)) for _ in range(60)], [1] * 20 + [0] * 60, np.zeros((27, 27)))
    assert (toxicity.score_texts(model, pa.array(["an idiot", shuffled[0]])) >= toxicity.REJECTED).tolist() == [True, False]
