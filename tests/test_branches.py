"""Tests for random forests on large tables."""

import pickle
from dataclasses import replace

from tests.comparing import assert_same_rows
from tests.large_tables import make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.features.training_set import EVERY_ROW, ID_FOLDS
from tiercast.models import branches, forest
from tiercast.models.base import ModelSpec
from tiercast.models.fitting import fit_models, predict


def test_distributed_subtree_predictions_match_in_memory_trees(spark, monkeypatch):
    data = make_nonlinear_training_set(spark)
    learners = {
        "deep": forest.Forest(trees=12),
        "shallow": forest.Forest(trees=2, depth=3, min_leaf=4),
    }
    specs = [
        ModelSpec(name, learner, FeatureConfig().for_trees())
        for name, learner in learners.items()
    ]
    expected = predict(data, fit_models(data, specs, ID_FOLDS[:2]), EVERY_ROW).toArrow()

    monkeypatch.setattr(branches, "BRANCH_ROWS", 300)
    monkeypatch.setattr(forest, "COLLECTED_BYTES", 0)
    fits = fit_models(data, specs, ID_FOLDS[:2])
    assert (
        max(
            len(pickle.loads(row.payload).left)
            for row in fits[0].estimator.table.collect()
        )
        < 2 * 300
    )
    assert_same_rows(predict(data, fits, EVERY_ROW).toArrow(), expected)
    portable_fits = [replace(fit, estimator=fit.estimator.portable()) for fit in fits]
    assert_same_rows(predict(data, portable_fits, EVERY_ROW).toArrow(), expected)
