"""Tests for growing deep trees within a single Spark task."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.large_tables import make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.models import branches, forest
from tiercast.models.base import ModelSpec
from tiercast.models.fitting import fit_one
from tiercast.models.growing import Drawn, grow_full_trees
from tiercast.models.trees import BinnedRows, Growth, GrowthRules, quantize


@pytest.mark.parametrize(
    "rules", [GrowthRules(30, 1), GrowthRules(30, 2, "sqrt"), GrowthRules(9, 4, 0.5)]
)
@pytest.mark.parametrize("with_ties", [False, True])
def test_dropping_rows_in_terminal_nodes_does_not_change_trees(rules, with_ties):
    rng = np.random.default_rng(6)
    bin_codes = rng.integers([256, 256, 7, 2, 1], size=(3000, 5)) * (
        rng.random((3000, 5)) < [1, 0.2, 1, 1, 1]
    )
    bin_codes = bin_codes.astype(np.uint8)
    target = bin_codes.sum(axis=1) / 100 + rng.normal(size=3000)
    weights = rng.integers(3, size=(3, 3000)) * 1.0
    weighted_targets = weights * quantize(np.sign(target - 1) if with_ties else target)
    growth = Growth.start(3, 5, rules, (1,))
    actual_trees = grow_full_trees(
        growth, Drawn.at_roots(bin_codes.T.copy(), weighted_targets, weights)
    )
    while len(growth.open):
        growth = growth.split(
            *growth.sums(
                BinnedRows(bin_codes),
                growth.trees.leaves(bin_codes),
                weighted_targets,
                weights,
            )
        )
    np.testing.assert_equal(
        vars(actual_trees),
        vars(replace(growth.trees, value=quantize(growth.trees.value))),
    )


def test_trees_in_same_group_share_shuffled_rows(spark, monkeypatch):
    monkeypatch.setattr(branches, "BRANCH_ROWS", 1000)
    monkeypatch.setattr(forest, "COLLECTED_BYTES", 0)
    training_set = make_nonlinear_training_set(spark)
    fit = fit_one(
        training_set,
        ModelSpec("forest", forest.Forest(trees=10), FeatureConfig().for_trees()),
    )
    packed_df = branches.pack_training_rows(
        training_set.shards, {0: fit.estimator.groves}
    )
    assert (
        packed_df.agg(F.sum(length("payload"))).first()[0] < 4 * 10 * training_set.size
    )
