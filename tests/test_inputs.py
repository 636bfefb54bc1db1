"""Model inputs and partnership measures against plain versions of their rules."""

import os
from formbook.plans.inputs import before_after_inputs, model_inputs
from formbook.plans.spine import spine


def test_both_splits_have_the_same_inputs(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    stored = before_after_inputs(spark, d)
    assert stored.count() == spine(spark, d).count()
    train, score = (model_inputs(spark, d, split) for split in ("train", "score"))
    assert train.dtypes == score.dtypes == [x for x in stored.dtypes if not x[0].startswith("meta_")]
