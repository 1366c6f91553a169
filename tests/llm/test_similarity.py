"""Similarity joins and decontamination against brute force on small made-up rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aspectra.llm import components, decontamination, ngrams, vectors


def groups(links, nodes):
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (90, 91), (91, 90)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(links, {n for pair in links for n in pair})
    assert found == {n: c for n, c in want.items() if n != 3}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_ngram_groups_match_brute_force(spark, words, percent):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for size in (1, 2, 4, 7, 12, 30, 90, 250):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + size // 20 + 1)):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (902, " \n", "x"), (5, texts[5], "x")]
    found = ngrams.group_similar(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), words, percent).collect()
    sets = {}
    for doc, text, _ in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups(links, sets)
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {d: (len(s), want[d]) for d, s in sets.items()}


def test_sketches_part_large_sets_and_never_lose_a_similar_pair():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 63, size, np.uint64)) for size in (40, 1500, 2040, 5000, 12000, 12000, 12500, 40000, 200000)]
    # Copies with as many other n-grams as a similarity of 0.8 allows.
    copies = [np.unique(np.append(x[len(x) // 10 + 1:], rng.integers(0, 1 << 63, len(x) // 10, np.uint64))) for x in sets]
    every = sets + copies
    left, right = np.triu_indices(len(every), 1)
    similar = [100 * len(np.intersect1d(every[a], every[b])) >= 80 * len(np.union1d(every[a], every[b])) for a, b in zip(left, right)]
    assert sum(similar) > 5
    sketches = ngrams.Sketches(pa.array([ngrams._bitmap(x) for x in every], pa.binary()))
    passed = ngrams._within_bound(np.array([len(x) for x in every]), sketches, left, right, 80)
    assert set(np.flatnonzero(similar)) <= set(passed)
    # Unrelated sets of like size are told apart without their n-grams.
    assert {(a % len(sets), b % len(sets)) for a, b in zip(left[passed], right[passed])} <= {(i, i) for i in range(len(sets))}


def test_ngram_groups_of_an_empty_table(spark):
    assert ngrams.group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for label in (0, 1):
        for centre in rng.normal(size=(6, 8)):
            rows += [(len(rows) + i, (centre + rng.normal(size=8) * 0.25).tolist(), label, "x") for i in range(15)]
    rows += [(500, rows[3][1], 0, "x"), (501, None, 0, "x"), (502, [0.0] * 8, 0, "x"), (503, [float("nan")] * 8, 0, "x"), (504, rows[3][1], None, "x"), (505, [1.0, 2.0], 0, "x")]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kept string")).collect()
    unit = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label, _ in rows if label is not None and v is not None and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and len(unit[a][0]) == len(unit[b][0]) and unit[a][0] @ unit[b][0] >= 0.93]
    want = groups(links, [r[0] for r in rows])
    assert len(links) > 100
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (sum(i in pair for pair in links), want[i], want[i] == i) for i, *_ in rows}
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(n)] for n in (5, 20, 40)]
    filler = lambda n: [word() for _ in range(n)]
    near = list(items[2])
    near[0], near[39] = word(), word()
    far = [w if i % 3 else word() for i, w in enumerate(items[2])]
    texts = [filler(30) + items[0] + filler(9), ["(" + " ".join(items[1]).upper() + ")."], filler(3) + near, filler(5) + far, filler(50), items[1][:10], [], None]
    documents = spark.createDataFrame([(i, None if t is None else " ".join(t), "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "too short")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents, benchmark)
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(0, 0, 30), (1, 1, 0), (2, 2, 3)}
    assert found.where(F.col("doc_id") < 2).agg(F.min("similarity")).first()[0] == 1.0
    assert decontamination.find_benchmark_passages(documents.limit(0), benchmark).count() == 0
    assert decontamination.find_benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_benchmark_passages_cut_at_the_edges_of_a_text(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n)]
    item = words(38)
    texts = [item[2:] + words(9), words(9) + item[:-2], item[1:-1], ["("] + item[2:] + words(9) + [")"], item[:20]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(documents, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {(r["doc_id"], r["first_word"], r["n_words"]) for r in found.collect()} == {(0, 0, 38), (1, 7, 38), (2, 0, 38), (3, 0, 38)}
