"""Tests for one-vs-rest classifiers, using synthetic data."""

from tests import spying
from tiercast.config import CleaningConfig
from tiercast.features.training_set import ID_FOLDS, TrainingSet
from tiercast.models.base import CLASSIFICATION
from tiercast.models.catalog import select_models, task_models
from tiercast.models.fitting import fit_models, predict
from tiercast.models.spark_trees import on_spark_ml
from tiercast.schema import KEY


def test_features_are_not_checkpointed_per_class(spark, monkeypatch):
    input_df = spark.range(300).selectExpr(
        f"id AS {KEY}", "id % 3 AS y", "pow(4, id % 3) + id / 1000D AS a"
    )
    training_set = TrainingSet(
        input_df, "y", CleaningConfig(("a",), loyalty_levels=()), classes=[0, 1, 2]
    )
    specs = list(
        map(on_spark_ml, select_models(task_models(CLASSIFICATION), "tree", "logistic"))
    )
    checkpoints = spying.capture_checkpoints(spark, monkeypatch)
    predictions_df = predict(
        training_set, fit_models(training_set, specs, ID_FOLDS[:1])
    ).toPandas()
    assert (
        len(predictions_df) == 2 * 60
        and (predictions_df["predicted"] == predictions_df["actual"]).all()
    )
    assert sum(df.count() for df in checkpoints) == training_set.size
