"""Tests that computation is reused across training steps and across the fits in a search."""

import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from tests.large_tables import spark_jobs, make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.features.training_set import ID_FOLDS
from tiercast.models import boosting, network
from tiercast.models.base import Fit, ModelSpec
from tiercast.models.fitting import fit_models, fit_one
from tiercast.operators import iteration, radix_select
from tiercast.operators.blocks import Block
from tiercast.operators.prepared import Prepared


@pytest.fixture
def requests(monkeypatch) -> list[list]:
    """Record the jobs passed to each ``Prepared.total`` call."""
    total, calls = Prepared.total, []
    monkeypatch.setattr(
        Prepared,
        "total",
        lambda self, jobs, *args: calls.append(jobs) or total(self, jobs, *args),
    )
    return calls


def test_boosting_level_payload_excludes_previous_trees(spark, requests):
    spec = ModelSpec(
        "boosting",
        boosting.Boosting(trees=6, depth=2, row_share=0.7),
        FeatureConfig().for_trees(),
    )
    actual = fit_one(
        make_nonlinear_training_set(spark, shard_rows=400), spec
    ).estimator.batches
    first_size, *_, last_size = (len(pickle.dumps(jobs)) for jobs in requests[::2])
    assert len(requests) == 12 and last_size == first_size
    expected = fit_one(make_nonlinear_training_set(spark), spec).estimator.batches
    np.testing.assert_equal(list(map(vars, actual)), list(map(vars, expected)))


def test_boosting_fits_slightly_over_group_size_need_no_extra_passes(
    spark, monkeypatch, requests
):
    monkeypatch.setattr(iteration, "JOBS_PER_GROUP", 2)
    spec = ModelSpec(
        "boosting", boosting.Boosting(trees=1, depth=2), FeatureConfig().for_trees()
    )
    fit_models(make_nonlinear_training_set(spark, shard_rows=400), [spec], ID_FOLDS)
    assert list(map(len, requests)) == [5, 5]


def test_derived_cache_adds_no_spark_job_and_leaves_source_unchanged(spark):
    shards = make_nonlinear_training_set(spark).shards
    with Prepared(shards, 6, [1, 2], lambda job, block: job * len(block)) as source:
        with spark_jobs(spark) as jobs, source.derived(
            [None, 10], lambda factor, cached: factor * cached
        ) as derived:
            assert derived.total([1, 1], lambda _, cached: cached, 8) == [
                None,
                20 * shards.size,
            ]
        assert len(jobs) == 1
        assert source.total([1, 1], lambda _, cached: cached, 8) == [
            shards.size,
            2 * shards.size,
        ]


@pytest.mark.parametrize("size", [0.5, 4000.0])
def test_stored_residuals_preserve_precision(size):
    residuals = np.array([size, -size]) + 2.0**-22
    assert boosting._scatter(residuals, np.array([0, 2]), 3).tolist() == [
        residuals[0],
        0,
        residuals[1],
    ]


def test_networks_in_same_fold_share_one_row_permutation_per_epoch(spark, monkeypatch):
    data = make_nonlinear_training_set(spark)
    feature_config = FeatureConfig(degree=1)
    (preprocessor,) = data.preprocessors([(feature_config, ID_FOLDS[0])])
    specs = [
        ModelSpec("mlp", network.Network((units,)), feature_config)
        for units in (4, 6, 8)
    ]
    states = [
        network._Descent.start(data, Fit(spec, ID_FOLDS[0], preprocessor))
        for spec in specs
    ]
    block = Block.of(data.shards.rows.toArrow())
    prepared_blocks = [state.open(block) for state in states]
    default_rng, epochs = np.random.default_rng, []
    monkeypatch.setattr(
        np.random,
        "default_rng",
        lambda epoch: epochs.append(epoch) or default_rng(epoch),
    )
    for _ in range(2):
        states = [
            state.averaged(*state.team_epoch(prepared))
            for state, prepared in zip(states, prepared_blocks)
        ]
    assert epochs == [0, 1]


def test_multiple_quantiles_read_column_once_per_pass():
    rng = np.random.default_rng(5)
    values = np.concatenate(
        [rng.normal(size=20_000), rng.integers(-2, 3, 900), [-0.0, np.nan]]
    )
    passes, reads = [], []

    class Columns(list):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    def fake_total(jobs, partial):
        passes.append(len(jobs))
        return [partial(job, None) for job in jobs]

    data = SimpleNamespace(total=fake_total)
    levels = np.linspace(0, 1, 257)
    (actual,) = radix_select.select_quantiles(
        data, ["job"], lambda *_: Columns([values]), levels, False
    )
    assert_array_equal(actual[0], np.nanquantile(values, levels, method="inverted_cdf"))
    assert 0 < len(reads) <= len(passes)
