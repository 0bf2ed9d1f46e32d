"""Tests for gradient boosting on large tables."""

import numpy as np
from numpy.testing import assert_array_equal

from tests.large_tables import spark_jobs, make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.models.base import ModelSpec
from tiercast.models.boosting import Boosting
from tiercast.models.fitting import fit_one
from tiercast.models.trees import BinnedRows, Growth, GrowthRules, quantize
from tiercast.operators import prepared


def test_sharded_boosting_runs_one_job_per_level_and_matches_baseline(
    spark, monkeypatch
):
    spec = ModelSpec(
        "boosting",
        Boosting(trees=3, depth=4, row_share=0.8),
        FeatureConfig().for_trees(),
    )
    data = make_nonlinear_training_set(spark, shard_rows=400)
    data.preprocessor(spec.features)
    with spark_jobs(spark) as three_tree_jobs:
        fit = fit_one(data, spec)
    monkeypatch.setattr(prepared, "FETCHED_BYTES", 0)
    with spark_jobs(spark) as one_tree_jobs:
        (first_tree,) = fit_one(
            data, spec.with_settings({"trees": 1})
        ).estimator.batches
    assert len(three_tree_jobs) - len(one_tree_jobs) < 12
    expected_trees = fit_one(make_nonlinear_training_set(spark), spec).estimator.batches
    for actual, expected in zip(
        (first_tree, *fit.estimator.batches),
        (expected_trees[0], *expected_trees),
        strict=True,
    ):
        np.testing.assert_equal(vars(actual), vars(expected))


def test_column_wise_sums_match_row_wise_sums_at_every_depth():
    rng = np.random.default_rng(4)
    bin_ids = (
        rng.integers(256, size=(4000, 4)) * (rng.random((4000, 4)) < [1, 1, 0.1, 0])
    ).astype(np.uint8)
    weights = rng.integers(3, size=4000) * 1.0
    weighted_targets = weights * quantize(
        bin_ids.sum(axis=1) / 100 + rng.normal(size=4000) / 20
    )
    growth = Growth.start(1, 4, GrowthRules(12, 1, feature_share=0.75), (1,))
    while len(growth.open):
        *totals, histogram = growth.sums(
            BinnedRows(bin_ids),
            growth.trees.leaves(bin_ids),
            weighted_targets[None],
            weights[None],
        )
        *columnar_totals, columnar_histogram = growth.sums_by_column(
            bin_ids.T.copy(), weighted_targets, weights
        )
        assert_array_equal(columnar_totals, totals)
        np.testing.assert_equal(vars(columnar_histogram), vars(histogram))
        growth = growth.split(*totals, histogram)
    assert len(growth.trees.left) > 600
