"""Files written for training hold what was computed: labelled CSV per split, and text features."""

import json
import os

import pytest

from aspectra.plans import features, inputs, prepare, split


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_labelled_csv_holds_every_gold_row(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    splits = {r["feedback_id"]: r["split"] for r in split.stratified_split(spark, data).collect()}
    want = {(splits[r["feedback_id"]], r["feedback_id"], r["feedback"], json.dumps(r["aspects"]),
             json.dumps(dict(zip(r["aspects"], r["sentiments"]))), r["source_channel"] or None) for r in inputs.gold(spark, data).collect()}
    got = [tuple(r) for r in prepare.write_labelled_csv(spark, data).collect()]
    assert len(got) == len(want) and set(got) == want
