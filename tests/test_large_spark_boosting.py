"""Tests for gradient boosting on datasets too large for Spark ML to handle efficiently."""

from numpy.testing import assert_allclose

from tests.large_tables import make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.features.training_set import EVERY_ROW
from tiercast.models import spark_trees
from tiercast.models.base import ModelSpec
from tiercast.models.boosting import Boosting
from tiercast.models.fitting import fit_one, predict
from tiercast.operators import prepared
from tiercast.schema import KEY


def test_fallback_boosting_matches_spark_ml_when_both_evaluate_all_thresholds(
    spark, monkeypatch
):
    training_set = make_nonlinear_training_set(spark, shard_rows=200)
    spec = spark_trees.on_spark_ml(
        ModelSpec("boosting", Boosting(4, 3, rate=0.3), FeatureConfig().for_trees())
    )
    spark_ml_fit = fit_one(training_set, spec)
    monkeypatch.setattr(spark_trees, "MAX_BOOSTED_ROWS", 1000)
    monkeypatch.setattr(prepared, "_TASK_ROWS", 200)
    fallback_fit = fit_one(training_set, spec)
    assert len(fallback_fit.estimator.batches) == 4
    outputs = (
        predict(training_set, [fit], EVERY_ROW).toPandas().sort_values(KEY)["output"]
        for fit in (spark_ml_fit, fallback_fit)
    )
    assert_allclose(*outputs, atol=1e-4)
