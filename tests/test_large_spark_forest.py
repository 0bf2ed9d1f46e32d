"""Tests for random forests with more nodes than Spark ML can build in one process."""

from tests.large_tables import make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.features.training_set import EVERY_ROW
from tiercast.models import spark_trees
from tiercast.models.base import ModelSpec
from tiercast.models.fitting import fit_one, predict
from tiercast.models.forest import Forest


def test_forest_over_spark_ml_leaf_limit_is_fully_trained_on_executors(
    spark, monkeypatch
):
    monkeypatch.setattr(spark_trees, "MAX_LEAVES", 1000)
    training_set = make_nonlinear_training_set(spark)
    fit = fit_one(
        training_set,
        spark_trees.on_spark_ml(
            ModelSpec("forest", Forest(trees=15), FeatureConfig().for_trees())
        ),
    )
    assert sum(batch.count for batch in fit.estimator.batches) == 15
    assert predict(training_set, [fit], EVERY_ROW).corr("actual", "predicted") > 0.99
