"""Tests for distributed neural network training on large tables."""

import pytest
from numpy.testing import assert_allclose

from tests.large_tables import spark_jobs, make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.features.training_set import EVERY_ROW
from tiercast.models import network
from tiercast.models.base import ModelSpec
from tiercast.models.fitting import fit_one, predict


@pytest.mark.filterwarnings("ignore:.*had not converged")
def test_training_uses_one_pass_per_epoch_and_is_independent_of_sharding(
    spark, monkeypatch
):
    monkeypatch.setattr(network, "TEAMS_ABOVE_ROWS", 1000)
    monkeypatch.setattr(network, "TEAM_ROWS", 300)
    spec = ModelSpec(
        "mlp",
        network.Network(hidden=(8,), rate=0.02, max_epochs=12),
        FeatureConfig(degree=1),
    )
    training_set = make_nonlinear_training_set(spark, shard_rows=400)
    training_set.preprocessor(spec.features)
    with spark_jobs(spark) as jobs:
        fit = fit_one(training_set, spec)
    assert 12 < len(jobs) < 20
    assert predict(training_set, [fit], EVERY_ROW).corr("actual", "predicted") > 0.9
    assert_allclose(
        fit_one(make_nonlinear_training_set(spark), spec).estimator.parameters,
        fit.estimator.parameters,
        atol=1e-6,
    )
