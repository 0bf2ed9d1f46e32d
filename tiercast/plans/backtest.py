"""Out-of-time backtest of customer value models against naive baselines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, when

from tiercast.features.training_set import TrainingSet
from tiercast.functions.aggregates import mean_absolute_error
from tiercast.functions.columns import finite_or_null, holds, unpivot_columns
from tiercast.models.catalog import poly_ridge
from tiercast.models.fitting import fit_one
from tiercast.operators.comparison import over_leaderboard
from tiercast.operators.metrics import calibration_table, regression_scorecard, spearman
from tiercast.plans import order_log
from tiercast.schema import KEY
from tiercast.session import run_concurrently, materialize
from tiercast.sources.reports import Reports


def _log_spend(column: str) -> Column:
    return log1p(greatest(column, lit(0.0)))


def _build_forecasts(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row per test customer and model, with the ``predicted`` and ``actual`` spend for the next year."""
    predictions, poly_model = run_concurrently(
        train_df.sparkSession,
        lambda: order_log.with_two_stage_forecast(
            order_log.with_rfm_scores(test_df), train_df
        ),
        lambda: fit_one(
            TrainingSet(train_df.where("bought"), "holdout_spend"),
            poly_ridge(),
            smear=True,
        ),
    )
    prediction_cols = {
        "persistence": col("past_year_spend").cast("double"),
        "rfm": col("rfm_score").cast("double"),
        "ridge_log": "spend_if_purchase",
        "poly_ridge": "poly_ridge",
        "two_stage": "expected_value",
    }
    predictions = order_log.with_linear_prediction(
        predictions, "poly_ridge", poly_model
    )
    return predictions.select(
        KEY,
        col("holdout_spend").alias("actual"),
        unpivot_columns(prediction_cols, "model", "predicted"),
    )


def forward_value_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_at: date = order_log.TRAINING_CUTOFF,
    cutoff: date = order_log.CUTOFF,
) -> DataFrame:
    """Train value models on one year of the order log and evaluate them on the next against persistence and RFM.

    The test set includes customers with zero spend. RFM is a score rather than a monetary amount, so it is excluded
    from the error and calibration metrics.
    """
    reports = Reports(spark, "forward_value_backtest", output_dir)
    datasets = order_log.build_backtest_datasets(spark, data_dir, trained_at, cutoff)
    forecasts = reports.table("forecasts", _build_forecasts(*datasets))
    spend_forecasts = forecasts.where(col("model") != "rfm")
    scores, buyer_scores, _ = run_concurrently(
        spark,
        lambda: materialize(regression_scorecard(forecasts)),
        lambda: materialize(spearman(forecasts.where(col("actual") > 0), ["model"])),
        lambda: reports.table("decile_calibration", calibration_table(spend_forecasts)),
    )
    errors = spend_forecasts.groupBy("model").agg(
        mean_absolute_error(_log_spend("actual"), _log_spend("predicted"))
    )
    leaderboard = (
        scores.join(
            buyer_scores.toDF("model", "buyers", "spearman_buyers"), "model", "left"
        )
        .join(errors.toDF("model", "mae_log"), "model", "left")
        .fillna({"buyers": 0})
    )
    metrics = (
        "spearman",
        "spearman_buyers",
        "norm_gini",
        "top_decile_capture",
        "mae_log",
    )
    baseline_spearman = over_leaderboard(
        F.max(when(col("model") == "persistence", col("spearman")))
    )
    beats_baseline = holds(col("spearman") > baseline_spearman).alias(
        "beats_persistence"
    )
    finite_metrics = [finite_or_null(metric).alias(metric) for metric in metrics]
    return reports.table(
        "leaderboard",
        leaderboard.select("model", "n", "buyers", *finite_metrics, beats_baseline),
    )
