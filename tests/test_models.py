from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests import brute_force, shop
from tiercast.config import FeatureConfig
from tiercast.features.training_set import ALL_ROWS, EVERY_ROW, TrainingSet
from tiercast.models import naive
from tiercast.models.base import CLASSIFICATION, CLUSTERING, REGRESSION, ModelSpec
from tiercast.models.boosting import Boosting
from tiercast.models.catalog import infer_task, select_models, poly_ridge, task_models
from tiercast.models.fitting import fit_models, fit_one, predict
from tiercast.models.forest import Forest
from tiercast.models.linear import Logistic
from tiercast.models.network import Network
from tiercast.operators.iteration import ConvergenceWarning
from tiercast.schema import CHURNED, KEY, MEMBERSHIP, NUMERIC_COLUMNS, TARGET
from tiercast.sources.tables import (
    read_churn_customers,
    read_table,
    read_customers_with_valid_target,
)


def test_single_tree_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(4)
    input_df = pd.DataFrame(
        rng.integers(1, 20, (2500, 5)) * 1.0, columns=NUMERIC_COLUMNS
    ).rename_axis(KEY)
    input_df[MEMBERSHIP] = rng.choice(["Enrolled", "Not Enrolled"], len(input_df))
    x = shop.add_encoded_columns(input_df).drop(columns=MEMBERSHIP).to_numpy()
    input_df[TARGET] = (
        50 + x[:, 0] * (x[:, 1] > 12) + 9 * x[:, 5] + rng.normal(size=len(input_df))
    )
    training_set = TrainingSet(spark.createDataFrame(input_df.reset_index()))
    fits = fit_models(
        training_set, select_models(task_models(REGRESSION), "tree"), [ALL_ROWS]
    )
    predictions_df = predict(training_set, fits, EVERY_ROW).toPandas().sort_values(KEY)
    assert_allclose(
        predictions_df["predicted"],
        brute_force.fit_predict_greedy_tree(x, input_df[TARGET].to_numpy(), 3),
        rtol=1e-5,
    )


@pytest.mark.parametrize("learner", [Logistic(max_passes=1), Network(max_epochs=2)])
def test_fit_warns_when_iteration_limit_is_reached(spark, data_dir, learner):
    training_set = TrainingSet(read_churn_customers(spark, data_dir), CHURNED)
    with pytest.warns(ConvergenceWarning, match="had not converged"):
        fit_one(
            training_set,
            ModelSpec("hasty", learner, FeatureConfig(degree=1), task=CLASSIFICATION),
        )


def test_mean_baseline_does_not_compute_quantiles(
    spark, data_dir, customers, monkeypatch
):
    for module in (naive.__name__, "tiercast.features.cleaning"):
        monkeypatch.setattr(f"{module}.select_quantiles", None)
    fit = fit_one(
        TrainingSet(read_customers_with_valid_target(spark, data_dir)),
        *select_models(task_models(REGRESSION), "mean"),
    )
    assert fit.estimator.value == pytest.approx(
        shop.filter_valid_target(customers)[TARGET].mean()
    )


def test_infers_task_from_target_column(spark):
    input_df = spark.range(50).selectExpr(
        "id",
        "id % 20 AS few",
        "id / 7 AS value",
        "id % 2 * 1D AS flag",
        "string(id) AS text",
    )
    assert [infer_task(input_df, target) for target in input_df.columns] == [
        REGRESSION,
        CLASSIFICATION,
    ] * 2 + [CLASSIFICATION]
    assert (
        infer_task(input_df, None) == CLUSTERING
        and infer_task(input_df, "few", REGRESSION) == REGRESSION
    )


def test_unknown_names_are_rejected(spark):
    with pytest.raises(ValueError, match="ranking"):
        infer_task(spark.range(1), "id", "ranking")
    with pytest.raises(ValueError, match="crystal_ball"):
        select_models(task_models(REGRESSION), "mean", "crystal_ball")
    with pytest.raises(ValueError, match="alhpa"):
        poly_ridge().with_settings({"alhpa": 1.0})


def test_log_transform_rejects_non_positive_targets(spark, data_dir, customers):
    input_df = read_table(spark, data_dir, "customer_summary").where(
        F.abs(TARGET) < 1e12
    )
    with pytest.raises(
        ValueError, match=f"{(customers[TARGET] <= 0).sum()} training targets"
    ):
        fit_models(
            TrainingSet(input_df),
            [replace(poly_ridge(), features=FeatureConfig(degree=1))],
            [ALL_ROWS],
        )
