"""The learned text encoder against an exact decomposition of the same features."""

import os

import numpy as np
import pytest

from aspectra.operators import encoder
from aspectra.plans import features


def test_few_and_unknown_terms(spark):
    texts = spark.createDataFrame([(1, "slow network"), (2, "slow network"), (3, "good price"), (4, "good price"), (5, "")], "feedback_id long, processed_text string")
    model = encoder.train_encoder(texts, 16)
    new = texts.unionByName(spark.createDataFrame([(6, "unseen words"), (7, None), (8, "network slow")], texts.schema))
    found = {r["feedback_id"]: np.array(r["vector"]) for r in encoder.encode(new, model).collect()}
    assert len(found) == 8 and all(v.shape == (16,) for v in found.values())
    assert [i for i, v in sorted(found.items()) if not v.any()] == [5, 6, 7]
    assert np.linalg.norm(found[1]) == pytest.approx(1) and found[1] @ found[3] == pytest.approx(0, abs=1e-6) and found[1] @ found[8] > 0.5
