"""Splits and draws keep every row, and depend on nothing but the rows."""

import os

import pytest

from aspectra.operators import profiling, splitting
from aspectra.plans.inputs import gold as read_gold


@pytest.fixture(scope="module")
def gold(spark, data_root):
    return read_gold(spark, os.path.join(data_root, "sf0.1")).cache()


def test_split_keeps_all_rows_and_shares(spark, gold):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    seen = []
    try:
        for partitions in ("8", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = splitting.stratified_split(gold).select("feedback_id", "stratum", "split").collect()
            seen.append({r["feedback_id"]: (r["stratum"], r["split"]) for r in rows})
            assert len(rows) == len(seen[-1]) == gold.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1]
    counts = {}
    for stratum, split in seen[0].values():
        counts.setdefault(stratum, {"train": 0, "val": 0, "test": 0})[split] += 1
    for by_split in counts.values():
        n = sum(by_split.values())
        for split, share in (("train", 0.7), ("val", 0.15), ("test", 0.15)):
            assert abs(by_split[split] - share * n) <= 1


def test_split_by_text_has_no_leakage(gold):
    rows = splitting.stratified_split(gold, by="text")
    assert rows.count() == gold.count()
    assert [r["shared"] for r in splitting.split_leakage(rows).collect()] == [0, 0, 0]


def test_oversampling_matches_its_report(gold):
    drawn = splitting.oversample_minority(gold, min_class=2000).groupBy("aspect", "sentiment").count().collect()
    report = splitting.oversampling_report(gold, min_class=2000).where("after > 0").collect()
    assert {(r["aspect"], r["sentiment"]): r["count"] for r in drawn} == {(r["aspect"], r["sentiment"]): r["after"] for r in report}


@pytest.mark.parametrize("texts", [["one two three"], ["one two three", "four five six", "a b c"]])
def test_length_histogram_of_equal_lengths(spark, texts):
    gold = spark.createDataFrame(
        [(i, t, ["billing"], ["positive"], "survey") for i, t in enumerate(texts)], "feedback_id long, feedback string, aspects array<string>, sentiments array<string>, source_channel string")
    rows = profiling.length_histogram(gold).collect()
    assert sum(r["rows"] for r in rows) == len(texts)
    assert all(r["density"] is None for r in rows)
