import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import brute_force, shop
from tests.comparing import assert_same_rows, run_duckdb
from tiercast.jobs import load_duckdb_queries
from tiercast.models.bundle import read_live_bundle
from tiercast.plans import order_log
from tiercast.schema import (
    AOV,
    PURCHASE_COUNT,
    DAYS_SINCE_FIRST,
    KEY,
    DAYS_SINCE_LAST,
    NUMERIC_COLUMNS,
    TARGET,
)


def fit_polynomial(columns: list[str], degree: int, alpha: float):
    def fit_predict(train_df: pd.DataFrame, test_df: pd.DataFrame) -> np.ndarray:
        train_terms, test_terms = (
            brute_force.products(df[columns].to_numpy(), degree)
            for df in (train_df, test_df)
        )
        x = brute_force.standardise_features(train_terms, train_terms)
        test_terms = brute_force.standardise_features(train_terms, test_terms)
        return brute_force.ridge(x, train_df[TARGET].to_numpy(), alpha, test_terms)

    return fit_predict


@pytest.fixture(scope="module")
def logged(customers) -> pd.DataFrame:
    complete_df = shop.filter_complete_cases(customers)
    return complete_df.assign(**np.log(complete_df[[*NUMERIC_COLUMNS, TARGET]]))


@pytest.fixture(scope="module")
def residuals(logged) -> pd.Series:
    return logged[TARGET] - fit_polynomial([*NUMERIC_COLUMNS, "loyalty"], 1, 0)(
        logged, logged
    )


def buyers(data_dir: str) -> pd.DataFrame:
    jobs = ("summarize_purchase_log", "calibration_holdout_split")
    features_df, outcomes_df = (
        run_duckdb(load_duckdb_queries()[job], data_dir).to_pandas() for job in jobs
    )
    return features_df.merge(outcomes_df).set_index(KEY).sort_index()


def test_purchase_log_scores_match_summary_scores(run, spark, data_dir):
    summary_df = spark.createDataFrame(
        run_duckdb(load_duckdb_queries()["summarize_purchase_log"], data_dir)
    )
    assert_same_rows(
        run(order_log.score_purchase_log).table,
        read_live_bundle(spark, data_dir).score(summary_df).toArrow(),
    )


def test_fits_one_ridge_model_per_cohort(run, data_dir):
    result_df = run(order_log.cohort_value_models).by("cohort")
    buyers_df = buyers(data_dir)
    acquired_at = pd.Timestamp(order_log.CUTOFF) - pd.to_timedelta(
        buyers_df[DAYS_SINCE_FIRST], "D"
    )
    cohorts = buyers_df.groupby(acquired_at.dt.to_period("Q").dt.start_time.dt.date)
    assert len(result_df) == len(cohorts)
    for cohort, cohort_df in cohorts:
        valid_df = cohort_df[(cohort_df[AOV] > 0) & (cohort_df["holdout_spend"] > 0)]
        expected_fit = [np.nan] * 6
        if len(valid_df) >= 2:
            x = np.log(valid_df[[PURCHASE_COUNT, AOV, DAYS_SINCE_LAST]].to_numpy())
            y = np.log(valid_df["holdout_spend"].to_numpy())
            weights = brute_force.ridge_weights(x, y, 1)
            fitted = brute_force.ridge(x, y, 1, x)
            expected_fit = [
                y.mean() - x.mean(axis=0) @ weights,
                *weights,
                np.exp(y - fitted).mean(),
                brute_force.r2(y, fitted),
            ]
        assert_allclose(
            result_df.loc[cohort],
            [len(cohort_df), len(valid_df), *expected_fit],
            rtol=1e-8,
        )


def test_two_stage_forecast_predicts_the_following_year(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    result_df = (
        order_log.two_stage_value_model(spark, data_dir)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )
    assert_allclose(result_df["holdout_spend"], buyers(data_dir)["holdout_spend"])
    assert (
        result_df["p_purchase"].between(0, 1).all()
        and (result_df["spend_if_purchase"] > 0).all()
    )
    assert_allclose(
        result_df["expected_value"],
        result_df["p_purchase"] * result_df["spend_if_purchase"],
    )
    assert (
        brute_force.roc_auc(result_df["holdout_spend"] > 0, result_df["p_purchase"])
        > 0.7
    )
    assert (
        brute_force.spearman(result_df["expected_value"], result_df["holdout_spend"])
        > 0.4
    )
