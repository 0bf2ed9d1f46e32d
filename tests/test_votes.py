"""Tests for k-nearest-neighbour voting. All data is synthetic."""

from tiercast.config import CleaningConfig
from tiercast.features.training_set import EVERY_ROW, TrainingSet
from tiercast.models.base import CLASSIFICATION
from tiercast.models.catalog import select_models, task_models
from tiercast.models.fitting import fit_one, predict
from tiercast.schema import KEY


def test_uniform_votes_are_counted_without_higher_order_functions(spark, capsys):
    df = spark.range(110).selectExpr(
        f"id AS {KEY}", "int(id % 10 < id div 10) AS y", "double(id div 10 + 1) AS a"
    )
    data = TrainingSet(df, "y", CleaningConfig(("a",), loyalty_levels=()))
    predictions_df = predict(
        data,
        [fit_one(data, *select_models(task_models(CLASSIFICATION), "knn"))],
        EVERY_ROW,
    )
    predictions_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert dict(predictions_df.select(KEY, "output").collect()) == {
        i: i // 10 / 10 for i in range(110)
    }
