"""Laws of jobs whose exact output is open: split sizes per stratum,
approximate quartile ranks and the similarity of a two-row table."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aspectra.functions import text
from aspectra.operators import splitting
from aspectra.plans import inputs


def test_stratified_split_sizes_and_reruns(spark, data_root):
    gold = inputs.gold(spark, os.path.join(data_root, "sf0.01"))
    a = splitting.stratified_split(gold, seed=7).select("feedback_id", "stratum", "split").collect()
    b = splitting.stratified_split(gold, seed=7).select("feedback_id", "split").collect()
    assert {r["feedback_id"]: r["split"] for r in a} == {r["feedback_id"]: r["split"] for r in b}
    assert len(a) == gold.count() and len({r["feedback_id"] for r in a}) == len(a)
    per = defaultdict(Counter)
    for r in a:
        per[r["stratum"]][r["split"]] += 1
    for counts in per.values():
        n = sum(counts.values())
        for name, share in (("train", 0.70), ("val", 0.15), ("test", 0.15)):
            assert abs(counts[name] - share * n) <= 1.0 + 1e-9


def test_metric_history_append_and_replace(spark, scratch):
    from aspectra.plans.compare import log_metrics

    report = spark.createDataFrame([("m1", "detection", None, "micro_f1", 0.9)],
                                   "model string, task string, aspect string, metric string, value double")
    path = os.path.join(scratch, "history")
    log_metrics(spark, report, path, "exp_b", "append")
    for _ in range(2):
        log_metrics(spark, report, path, "exp_a", "append")
    runs = sorted((r["experiment_id"], r["run"]) for r in spark.read.parquet(path).collect())
    assert runs == [("exp_a", 1), ("exp_a", 2), ("exp_b", 1)]
    for _ in range(2):
        log_metrics(spark, report, path, "exp_a", "replace")
    runs = sorted((r["experiment_id"], r["run"]) for r in spark.read.parquet(path).collect())
    assert runs == [("exp_a", 1), ("exp_b", 1)]


def test_oversampling_counts_follow_the_report(spark, small_dir):
    from aspectra.plans import split

    rows = split.oversample_minority(spark, small_dir)
    got = Counter((r["aspect"], r["sentiment"], r["drawn"]) for r in rows.collect())
    for r in split.oversampling_report(spark, small_dir).collect():
        assert got.get((r["aspect"], r["sentiment"], False), 0) == r["before"]
        assert got.get((r["aspect"], r["sentiment"], True), 0) == r["added"]
    originals = rows.where(~F.col("drawn")).select("feedback_id", "aspect").distinct().count()
    assert originals == rows.where(~F.col("drawn")).count()
