"""Detection thresholds and complaint trends, recomputed in plain Python."""

import datetime as dt
import math

import pytest

from aspectra.operators import splitting
from aspectra.plans import inputs, tuning
from aspectra.taxonomy import TELECOM


def f1(pairs):
    tp, total = sum(a and b for a, b in pairs), sum(a + b for a, b in pairs)
    return 2 * tp / total if total else 0.0


def test_thresholds_are_best_on_validation_rows(spark, small_dir):
    gold = {r["feedback_id"]: r for r in splitting.stratified_split(inputs.gold(spark, small_dir), seed=42).select("feedback_id", "split", "aspects").collect()}
    predictions = [r for r in inputs.final(spark, small_dir).collect() if r["feedback_id"] in gold]
    found = {(r["model"], r["aspect"]): r for r in tuning.detection_threshold_tuning(spark, small_dir).collect()}
    models = {r["model"] for r in predictions}
    assert len(found) == len(models) * 16

    def pairs(model, aspect, split, threshold):
        rows = [r for r in predictions if r["model"] == model and gold[r["feedback_id"]]["split"] == split]
        scores = [r["aspect_detection_scores"].get(aspect) for r in rows]
        return [(aspect in gold[r["feedback_id"]]["aspects"], s is not None and not math.isnan(s) and s >= threshold) for r, s in zip(rows, scores)]

    for model in models:
        pooled = {"val": [], "test": []}
        for aspect in TELECOM.aspects:
            best = max((0.5, 0.4, 0.6, 0.3), key=lambda t: f1(pairs(model, aspect, "val", t)))
            row = found[model, aspect]
            assert row["threshold"] == best
            assert row["val_f1"] == pytest.approx(f1(pairs(model, aspect, "val", best))) and row["tuned_f1"] == pytest.approx(f1(pairs(model, aspect, "test", best)))
            assert row["default_f1"] == pytest.approx(f1(pairs(model, aspect, "test", 0.5)))
            assert row["positives"] == sum(a for a, _ in pairs(model, aspect, "test", 0.5))
            for split in pooled:
                pooled[split] += pairs(model, aspect, split, best)
        micro = found[model, "_micro"]
        assert micro["threshold"] is None and micro["val_f1"] == pytest.approx(f1(pooled["val"])) and micro["tuned_f1"] == pytest.approx(f1(pooled["test"]))
