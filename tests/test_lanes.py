"""Tests for concurrent model fits that divide the available cores within a data pass."""

import pytest

from tests.large_tables import make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.features.training_set import ID_FOLDS
from tiercast.models import network
from tiercast.models.base import ModelSpec
from tiercast.models.boosting import Boosting
from tiercast.models.fitting import fit_models
from tiercast.operators import prepared


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Return a list that records the task count of each data pass."""
    original_total = prepared.Prepared.total
    task_counts = []

    def total_spy(prepared_data: prepared.Prepared, *args) -> list:
        task_counts.append(prepared_data._streams.getNumPartitions())
        return original_total(prepared_data, *args)

    monkeypatch.setattr(prepared.Prepared, "total", total_spy)
    return task_counts


@pytest.mark.parametrize("sum_bytes", [8, prepared.FETCHED_BYTES])
def test_concurrent_jobs_process_each_row_once_in_few_blocks(spark, sum_bytes):
    shards = make_nonlinear_training_set(spark).shards
    with prepared.Prepared(
        shards, 2, range(5), lambda job, block: job * len(block), lanes=3
    ) as prepared_data:
        prepared_data.update([1, 1, 1, 1, 10], lambda factor, state: factor * state)
        totals = prepared_data.total(
            [1, 1, None, 1, 1], lambda _, state: (state, 1), sum_bytes
        )
    assert totals == [
        (0, 2),
        (shards.size, 2),
        None,
        (3 * shards.size, 2),
        (40 * shards.size, 2),
    ]


def test_concurrent_trials_share_data_passes(spark, passes):
    specs = [
        ModelSpec(str(i), Boosting(2, 2, rate=i / 10), FeatureConfig().for_trees())
        for i in range(1, 7)
    ]
    fits = fit_models(
        make_nonlinear_training_set(spark, shard_rows=800), specs, ID_FOLDS
    )
    assert [len(fit.estimator.batches) for fit in fits] == [2] * 30
    assert len(passes) == 4


@pytest.mark.filterwarnings("ignore:.*had not converged")
def test_concurrent_network_fits_use_all_cores_and_match_standalone_fit(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(network, "TEAMS_ABOVE_ROWS", 1000)
    monkeypatch.setattr(network, "TEAM_ROWS", 800)
    training_set = make_nonlinear_training_set(spark)
    spec = ModelSpec(
        "mlp", network.Network((8,), max_epochs=2), FeatureConfig(degree=1)
    )
    *_, last_fit = fit_models(training_set, [spec], ID_FOLDS)
    assert set(passes) == {spark.sparkContext.defaultParallelism}
    (standalone_fit,) = fit_models(training_set, [spec], ID_FOLDS[-1:])
    assert (
        standalone_fit.estimator.parameters.tolist()
        == last_fit.estimator.parameters.tolist()
    )
