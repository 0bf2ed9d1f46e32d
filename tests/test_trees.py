"""Compare trees and networks against brute force, against Spark ML, and across shard layouts. All data is synthetic."""

from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tests.brute_force import fit_predict_greedy_tree
from tests.comparing import assert_same_rows
from tiercast.config import CleaningConfig, FeatureConfig
from tiercast.features.training_set import (
    ALL_ROWS,
    EVERY_ROW,
    HELD_OUT,
    ID_FOLDS,
    TRAINED,
    TrainingSet,
)
from tiercast.models import boosting, forest
from tiercast.models.base import ModelSpec
from tiercast.models.boosting import Boosting
from tiercast.models.fitting import fit_models, fit_one, predict
from tiercast.models.forest import Forest
from tiercast.models.network import Network
from tiercast.models.spark_trees import SparkTrees
from tiercast.operators.shards import MAX_SHARD_ROWS_SETTING
from tiercast.schema import KEY, MAX_TREE_DEPTH

CLEANING_CONFIG = CleaningConfig(
    ("a", "b"), loyalty_levels=(), categories=(("flag", (("no", 0), ("yes", 1))),)
)
RAW_FEATURE_CONFIG = FeatureConfig().for_trees()


@contextmanager
def shards_of(spark, rows: int):
    spark.conf.set(MAX_SHARD_ROWS_SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.unset(MAX_SHARD_ROWS_SETTING)


def fitted_values(
    data: TrainingSet, *learners, features=RAW_FEATURE_CONFIG, where: str = "true"
) -> list[np.ndarray]:
    specs = [ModelSpec(str(i), learner, features) for i, learner in enumerate(learners)]
    result = (
        predict(data, fit_models(data, specs, [ALL_ROWS]), EVERY_ROW)
        .where(where)
        .toPandas()
        .sort_values(KEY)
    )
    return [
        result.loc[result["model"] == spec.name, "predicted"].to_numpy()
        for spec in specs
    ]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    pdf = (
        pd.DataFrame(rng.integers(1, 25, (900, 2)) * 1.0, columns=["a", "b"])
        .rename_axis(KEY)
        .reset_index()
    )
    pdf["code"] = rng.integers(2, size=len(pdf))
    pdf["y"] = (
        pdf["a"] * np.sin(pdf["b"] / 4) + 7 * pdf["code"] + rng.normal(size=len(pdf))
    )
    return pdf.assign(flag=np.where(pdf["code"], "yes", "no"))


@pytest.fixture(scope="module")
def data(spark, table) -> TrainingSet:
    return TrainingSet(spark.createDataFrame(table), "y", CLEANING_CONFIG)


def fit_predict_boosting(
    table: pd.DataFrame, predictions: np.ndarray, num_trees: int, learning_rate: float
) -> np.ndarray:
    for _ in range(num_trees):
        predictions = predictions + learning_rate * fit_predict_greedy_tree(
            table[["a", "b", "code"]].to_numpy(), table["y"].to_numpy() - predictions, 2
        )
    return predictions


def test_boosting_matches_sequential_tree_fitting(data, table):
    learner = Boosting(trees=8, depth=2, rate=0.3, penalty=0)
    native, spark_ml = fitted_values(data, learner, SparkTrees(learner))
    assert_allclose(
        native, fit_predict_boosting(table, table["y"].mean(), 8, 0.3), atol=1e-4
    )
    assert_allclose(
        spark_ml,
        fit_predict_boosting(table, fit_predict_boosting(table, 0, 1, 1), 7, 0.3),
        atol=1e-9,
    )


@pytest.mark.parametrize("depth", [4, MAX_TREE_DEPTH])
def test_single_tree_matches_spark_ml(data, depth):
    assert_allclose(
        *fitted_values(
            data, Forest.single_tree(depth), SparkTrees(Forest.single_tree(depth))
        ),
        atol=1e-4,
    )


def test_forest_approximately_matches_spark_ml(data, table):
    learner = Forest(trees=170, feature_share="sqrt", min_leaf=2)
    subsampled, native, spark_ml = fitted_values(
        data, learner, Forest(trees=60), SparkTrees(Forest(trees=60))
    )
    assert (
        np.abs(native - spark_ml).mean() < 0.02 * table["y"].std()
        and np.corrcoef(subsampled, table["y"])[0, 1] > 0.97
    )


def test_stored_forest_matches_collected_forest(data, table, monkeypatch):
    specs = [
        ModelSpec(str(trees), Forest(trees=trees, depth=6), RAW_FEATURE_CONFIG)
        for trees in (3, 170)
    ]

    def fit_and_predict(subset: str) -> pa.Table:
        return predict(
            data, fit_models(data, specs, [*ID_FOLDS[:2], ALL_ROWS]), subset
        ).toArrow()

    collected = {subset: fit_and_predict(subset) for subset in (TRAINED, HELD_OUT)}
    (expected,) = fitted_values(data, specs[1].learner)
    monkeypatch.setattr(forest, "COLLECTED_BYTES", 0)
    for subset, rows in collected.items():
        assert_same_rows(fit_and_predict(subset), rows)
    stored = fit_one(data, specs[1]).estimator
    assert isinstance(stored, forest.StoredForest)
    assert_allclose(
        stored.portable().output(table[["a", "b", "code"]].to_numpy()), expected
    )


def test_tree_with_max_leaves_splits_best_leaf_first(data):
    def make_single_tree(**tree_params) -> Boosting:
        return Boosting(trees=1, rate=1, penalty=0, **tree_params)

    leaf_wise, stump, two_leaves = fitted_values(
        data,
        make_single_tree(depth=MAX_TREE_DEPTH, max_leaves=11),
        make_single_tree(depth=1),
        make_single_tree(depth=9, max_leaves=2),
    )
    assert len(set(leaf_wise)) == 11 and list(stump) == list(two_leaves)


def test_small_groups_in_a_large_table_get_their_own_leaves(spark):
    is_flagged = "id % 6000 = 1 AND id < 360000"
    is_outlier = "id % 6000 = 2 AND id < 180000"
    df = spark.range(400_000).selectExpr(
        f"id AS {KEY}",
        "double(id % 1000 + 1) AS a",
        f"if({is_outlier}, 9D, 1D) AS b",
        f"if({is_flagged}, 'yes', 'no') AS flag",
        f"if({is_flagged} OR {is_outlier}, 1e5, 100) AS y",
    )
    data = TrainingSet(df, "y", CLEANING_CONFIG)
    tree = Forest.single_tree(3)
    native, spark_ml = fitted_values(data, tree, SparkTrees(tree), where="actual > 100")
    assert not data.shards.fits_one_task and len(native) == 90
    assert_allclose(native, 1e5)
    assert np.isclose(spark_ml, 1e5).sum() >= 60


@pytest.mark.filterwarnings("ignore:.*had not converged")
def test_predictions_are_independent_of_shard_count(spark, data, table, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    learners = [
        Boosting(trees=5, depth=2, row_share=0.7, feature_share=0.7),
        Boosting(trees=1, depth=3),
        Forest(trees=12, depth=5, feature_share="sqrt"),
        SparkTrees(Forest(trees=3, depth=3)),
        Network(hidden=(8,), max_epochs=3),
    ]
    with shards_of(spark, 300):
        sharded = TrainingSet(
            spark.createDataFrame(table[::-1]).repartition(7), "y", CLEANING_CONFIG
        )
    assert (
        data.shards.fits_one_task
        and sharded.shards.count >= 3
        and not sharded.shards.fits_one_task
    )
    single_task, multi_task = (
        fitted_values(dataset, *learners, features=FeatureConfig(degree=1))
        for dataset in (data, sharded)
    )
    assert_allclose(single_task, multi_task, rtol=1e-9)
