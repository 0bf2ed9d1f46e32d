import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler

from tests import brute_force
from tiercast.config import FeatureConfig
from tiercast.models.search import Choice
from tiercast.plans.own_table import (
    RELATIVE_ERROR,
    CustomTable,
    select_model,
    select_model_on_own_table,
)
from tiercast.sources.reports import Reports


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {"ref": [f"r{i}" for i in range(600)], "shop": np.arange(600) // 4}
    )
    pdf[["a", "b"]] = rng.uniform(1, 9, (600, 2))
    pdf["colour"] = rng.choice(["red", "blue", "mauve"], 600, p=[0.3, 0.6, 0.1])
    pdf["y"] = np.exp(np.sin(pdf["a"]) + 0.1 * rng.normal(size=600)) * pdf["b"]
    return pdf.assign(label=np.where(pdf["a"] > pdf["b"], "high", "low"))


@pytest.fixture(scope="module")
def table(spark, rows) -> CustomTable:
    return CustomTable(
        spark.createDataFrame(rows),
        "ref",
        "y",
        ["a", "b"],
        {"colour": {"red": 0, "blue": 1}},
        "shop",
        3,
    )


def test_model_search_with_custom_columns_folds_and_scorer(spark, table, rows):
    features = np.c_[
        np.log(rows[["a", "b"]]), rows["colour"] != "red", rows["colour"] == "mauve"
    ]
    errors = {"mean": [], "ridge_log": []}
    for fold in range(3):
        held_out = (rows["shop"] % 3 == fold).to_numpy()
        y = rows["y"].to_numpy()
        x = brute_force.standardise_features(features[~held_out], features)
        log_predictions = brute_force.ridge(x[~held_out], np.log(y[~held_out]), 50.0, x)
        ridge_predictions = (
            np.exp(log_predictions) * (y / np.exp(log_predictions))[~held_out].mean()
        )
        for model, predicted in (
            ("mean", y[~held_out].mean()),
            ("ridge_log", ridge_predictions),
        ):
            errors[model].append(
                np.abs(y - predicted)[held_out].sum() / y[held_out].sum()
            )

    configs = {"line": FeatureConfig(degree=1), "curve": FeatureConfig(degree=3)}
    grids = {"mean": {}, "ridge_log": {"alpha": Choice(50.0, 0.01)}}
    trials = (
        select_model(table, grids, Reports(spark, "own"), RELATIVE_ERROR, configs)
        .toPandas()
        .sort_values("trial")
    )
    expected = [
        (np.mean(fold_errors), np.std(fold_errors, ddof=1) / np.sqrt(3))
        for fold_errors in errors.values()
    ]
    assert_allclose(trials[["cv_score", "standard_error"]][:2], expected)
    assert list(trials["feature_set"]) == [None, "line", "line", "curve", "curve"]
    assert list(trials["trial"][trials["best"]]) == [1, 5] and list(
        trials["trial"][trials["chosen"]]
    ) == [5]


def test_custom_transformer_is_refitted_in_every_fold(spark, table):
    fit_row_counts = []

    class CountingScaler(StandardScaler):
        def _fit(self, dataset):
            fit_row_counts.append(dataset.count())
            return StandardScaler(inputCol="raw", outputCol="features").fit(dataset)

    sql_transformer = SQLTransformer(
        statement="SELECT *, sin(a) AS wave, ln(b) AS size FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=["wave", "size"], outputCol="raw")
    pipeline = Pipeline(stages=[sql_transformer, assembler, CountingScaler()])
    trials = select_model(
        table,
        {"linear_log": {}},
        Reports(spark, "own"),
        RELATIVE_ERROR,
        transformer=pipeline,
    )
    assert trials.first().cv_score < 0.1 and fit_row_counts == [400] * 3


def test_rejects_missing_columns_and_unknown_models_or_parameters(spark, table):
    writer = Reports(spark, "own")
    with pytest.raises(ValueError, match="height, width"):
        select_model(
            CustomTable(table.rows, "ref", "y", ["width", "height"]),
            {"mean": {}},
            writer,
        )
    with pytest.raises(ValueError, match="oracle"):
        select_model(table, {"oracle": {}}, writer)
    with pytest.raises(ValueError, match="neighbours"):
        select_model(table, {"knn": {"neighbours": Choice(3)}}, writer)


def test_snapshot_search_selects_first_model_within_one_standard_error(run):
    trials = run(select_model_on_own_table).by("trial")
    assert list(trials["setting"].fillna(0)) == [0, 0.01, 1, 100, 5, 10, 20]
    assert list(trials.index[trials["best"]]) == sorted(
        trials.groupby("model")["cv_score"].idxmin()
    )
    threshold = trials.loc[
        trials["cv_score"].idxmin(), ["cv_score", "standard_error"]
    ].sum()
    assert list(trials.index[trials["chosen"]]) == [
        trials.index[trials["best"] & (trials["cv_score"] <= threshold)][0]
    ]
