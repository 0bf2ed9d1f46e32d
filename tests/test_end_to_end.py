"""End-to-end pipeline tests with a reduced hyperparameter search budget."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, shop
from tiercast import cli
from tiercast.config import RunConfig
from tiercast.plans import promotion, robustness
from tiercast.schema import DATA_COLUMNS, TARGET

FINALISTS = (("poly_ridge", 4), ("random_forest", 1), ("boosting", 1))
QUICK_CONFIG = RunConfig(search_draws=2, finalist_draws=FINALISTS, benchmark_repeats=1)
THREE_FOLD_CONFIG = replace(QUICK_CONFIG, folds=3)
HALVING_CONFIG = RunConfig(search_draws=3, search_method="halving", folds=3)
DATA_ONLY_STAGES = ("baselines", "optimization")


def test_retraining_serves_model_with_highest_spearman(run, customers):
    valid_df = shop.filter_valid_target(customers)
    result_df = run(promotion.retrain_and_promote).by("candidate")
    train_df, test_df = brute_force.folds(valid_df)[0]
    predicted = brute_force.predict_smeared_ridge(train_df, test_df)
    expected = [
        len(test_df),
        brute_force.spearman(test_df[TARGET], predicted),
        (test_df[TARGET] - predicted).abs().mean(),
    ]
    assert list(
        result_df.loc["retrained", ["n", "spearman", "mae_raw"]]
    ) == pytest.approx(expected)
    assert list(result_df.index[result_df["serving"]]) == [
        result_df["spearman"].idxmax()
    ]


def test_deployed_scorer_passes_all_robustness_checks(run):
    result_df = run(robustness.transform_robustness_checks).by("variant")
    assert (
        len(result_df) == 11
        and result_df["passed"].all()
        and result_df.loc["absent_column", "finite_rows"] == 0
    )
    means = result_df["mean_predicted"]
    assert list(means[["zero_count", "absurd_count"]]) == pytest.approx(
        list(means[["negative_count", "count_at_bound"]])
    )
    assert means["zero_count"] < means["original"] < means["absurd_count"]


def test_cli_scores_csv_files_and_rejects_missing_input_columns(
    spark, data_dir, tmp_path, capsys
):
    (tmp_path / "files").mkdir()
    shop.make_customers(200)[list(DATA_COLUMNS)].to_csv(
        tmp_path / "files" / "customers.csv", index=False
    )
    score_args = [
        "score",
        "--bundle",
        f"{data_dir}/model_bundles.parquet",
        "--output",
        str(tmp_path / "out"),
        "--input",
    ]
    assert cli.main([*score_args, f"{data_dir}/customer_labels.parquet"]) == 1
    assert "missing required columns" in capsys.readouterr().err
    assert cli.main([*score_args, str(tmp_path / "files"), "--format", "csv"]) == 0
    scored_df = pd.concat(
        map(pd.read_csv, (tmp_path / "out" / "scored_customers").glob("*.csv"))
    )
    assert len(scored_df) + len(pd.read_parquet(tmp_path / "out" / "bad_rows")) == 200
