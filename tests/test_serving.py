"""Tests for scoring with saved bundles, scoring reports, and the order log backtest."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import brute_force, shop
from tiercast import cli
from tiercast.plans import backtest, order_log, scoring
from tiercast.schema import KEY, NUMERIC_COLUMNS, PREDICTED, TIER_LABELS


def test_missing_values_are_imputed_from_nearest_training_customers(run, customers):
    result = run(scoring.score_with_neighbour_fill)
    x_train = np.maximum(
        shop.filter_valid_target(customers)[list(NUMERIC_COLUMNS)].to_numpy(), 0.001
    )
    scored = shop.add_encoded_columns(
        result.written("scored_customers").drop(columns="filled_values")
    ).set_index("snapshot_id")
    for snapshot_id, imputed_values in result.by("snapshot_id")[
        "filled_values"
    ].items():
        query = np.maximum(
            scored.loc[snapshot_id, list(NUMERIC_COLUMNS)].to_numpy(float), 0.001
        )
        squared_distances = pd.DataFrame((x_train - query) ** 2).mean(axis=1)
        expected = []
        for column in np.flatnonzero(np.isnan(query)):
            nearest = (
                squared_distances[~np.isnan(x_train[:, column])]
                .dropna()
                .sort_values(kind="stable")
                .index[:5]
            )
            expected.append(
                x_train[nearest, column].mean()
                if len(nearest)
                else np.nanmean(x_train[:, column])
            )
        assert_allclose(imputed_values, expected)
    assert {"note", "campaign", "arrived_at"} < set(scored)


def test_cli_scores_raw_rows_with_copied_neighbour_bundle(run, data_dir, tmp_path):
    result = run(scoring.score_with_neighbour_fill)
    shutil.copytree(result.folder, tmp_path / "moved")
    assert str(result.folder) not in (tmp_path / "moved" / "bundle.json").read_text()
    options = [
        "--input",
        f"{data_dir}/scoring_batches.parquet",
        "--output",
        str(tmp_path / "out"),
        "--top",
        "3",
    ]
    assert (
        cli.main(
            ["score", "--bundle", str(tmp_path / "moved" / "bundle.json"), *options]
        )
        == 0
    )
    table_names = ("scored_customers", "report", "top_customers")
    scored, report, top_customers = (
        pd.read_parquet(tmp_path / "out" / name) for name in table_names
    )
    assert list(scored) == [
        *pd.read_parquet(f"{data_dir}/scoring_batches.parquet"),
        PREDICTED,
        "tier",
    ]
    assert_allclose(
        scored[PREDICTED], result.by("snapshot_id")[PREDICTED][scored["snapshot_id"]]
    )
    assert report["median_predicted"].item() == pytest.approx(
        scored[PREDICTED].median()
    )
    assert sorted(top_customers[PREDICTED]) == sorted(scored[PREDICTED])[-3:]


def test_generates_report_for_each_input_file(run, data_dir):
    lines = run(scoring.score_customer_files).table.to_pandas()
    lines = lines.sort_values([PREDICTED, "line_no"], ascending=[False, True])
    reports = run(scoring.scored_file_report).by("file_name")
    assert set(reports.index) == set(
        pd.read_parquet(f"{data_dir}/upload_lines.parquet")["file_name"]
    )
    for file_name, report in reports.iterrows():
        file_lines = lines[lines["file_name"] == file_name]
        scored = file_lines[file_lines["status"] == "ok"]
        values = scored[PREDICTED]
        by_tier = scored.groupby("tier")[PREDICTED]
        expected = [
            len(scored),
            len(file_lines) - len(scored),
            values.median(),
            values.mean(),
            values.sum(),
        ]
        assert_allclose(list(report.iloc[:5]), expected)
        assert list(report["tier_customers"]) == list(
            by_tier.size().reindex(TIER_LABELS, fill_value=0)
        )
        assert_allclose(
            report["tier_value_shares"],
            (by_tier.sum() / values.sum()).reindex(TIER_LABELS, fill_value=0),
        )
        assert (
            list(zip(report["top_lines"], report["top_values"]))
            == list(zip(scored["line_no"], values))[:10]
        )


def test_backtest_evaluates_same_forecasts_as_standalone_jobs(run):
    result = run(backtest.forward_value_backtest)
    scorecard = result.by("model")
    forecasts = result.written("forecasts").pivot(
        index=KEY, columns="model", values="predicted"
    )
    two_stage, split = (
        run(job).by(KEY)
        for job in (
            order_log.two_stage_value_model,
            order_log.calibration_holdout_split,
        )
    )
    baselines = [
        split["past_year_spend"],
        run(order_log.rfm_decile_scores).by(KEY)["rfm_score"],
    ]
    assert_allclose(forecasts[["persistence", "rfm"]].T, baselines)
    assert_allclose(
        forecasts[["ridge_log", "two_stage"]],
        two_stage[["spend_if_purchase", "expected_value"]],
    )
    actual = split["holdout_spend"]
    is_buyer = split["purchased"]
    for model, predicted in forecasts.items():
        mae_log = (
            np.nan
            if model == "rfm"
            else (np.log1p(predicted.clip(0)) - np.log1p(actual.clip(0))).abs().mean()
        )
        correlations = [
            brute_force.spearman(actual[subset], predicted[subset])
            for subset in (slice(None), is_buyer)
        ]
        metrics = scorecard.loc[
            model, ["n", "buyers", "spearman", "spearman_buyers", "mae_log"]
        ]
        assert_allclose(
            list(metrics), [len(actual), is_buyer.sum(), *correlations, mae_log]
        )
    assert list(scorecard["beats_persistence"]) == list(
        scorecard["spearman"] > scorecard.loc["persistence", "spearman"]
    )


def test_backtest_rejects_overlapping_training_and_test_years(spark, data_dir):
    with pytest.raises(ValueError, match="training year"):
        backtest.forward_value_backtest(spark, data_dir, trained_at=date(2023, 2, 1))
