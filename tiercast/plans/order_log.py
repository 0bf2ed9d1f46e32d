"""Customer summaries, forecasts and tiers from the raw order log. All plans deduplicate the order lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    least,
    lit,
    log,
    struct,
    trunc,
    try_divide,
    when,
)

from tiercast.config import FeatureConfig
from tiercast.features.training_set import TrainingSet
from tiercast.functions.aggregates import (
    mean_absolute_error,
    r_squared,
    smearing_factor,
)
from tiercast.functions.columns import rank_bucket, unpivot_columns
from tiercast.models.base import CLASSIFICATION, MAX_LOG_VALUE, Fit, ModelSpec
from tiercast.models.bundle import read_live_bundle
from tiercast.models.fitting import fit_one
from tiercast.models.linear import Logistic, Ridge
from tiercast.operators import orders
from tiercast.operators.grouped_ridge import ridge_per_group
from tiercast.operators.joins import join_lookup
from tiercast.operators.metrics import rank_correlation, tier_table, top_decile_capture
from tiercast.operators.ranking import GROUP_ROWS, with_ranks
from tiercast.operators.splits import with_time_folds
from tiercast.schema import AOV, PURCHASE_COUNT, INPUT_COLUMNS, KEY, DAYS_SINCE_LAST
from tiercast.session import run_concurrently, materialize
from tiercast.sources.reports import Reports
from tiercast.sources.tables import read_table

CUTOFF = date(2024, 1, 1)
TRAINING_CUTOFF = date(2023, 1, 1)
END_OF_OBSERVATION = date(2025, 1, 1)
ROLLING_CUTOFFS = (
    date(2023, 1, 1),
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 1, 1),
)


def _build_histories(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Build purchase histories using only order lines before the cut-off."""
    lines_df = orders.attributed_lines(
        read_table(spark, data_dir, "purchase_lines"), cutoff
    )
    return orders.purchase_histories(lines_df, [cutoff]).drop("holdout_spend")


def _build_labelled_histories(
    spark: SparkSession, data_dir: str, *cutoffs: date
) -> DataFrame:
    """Build purchase histories labelled with ``holdout_spend`` for the year after each cut-off."""
    lines_df = orders.attributed_lines(
        read_table(spark, data_dir, "purchase_lines"), orders.add_years(max(cutoffs))
    )
    histories_df = orders.purchase_histories(lines_df, cutoffs)
    return histories_df.withColumn("holdout_spend", col("holdout_spend").cast("double"))


def _with_model_inputs(
    histories_df: DataFrame, data_dir: str, cutoff: date
) -> DataFrame:
    table_names = ("purchase_lines", "product_catalog", "loyalty_events")
    return orders.with_model_inputs(
        histories_df,
        *(
            read_table(histories_df.sparkSession, data_dir, name)
            for name in table_names
        ),
        cutoff,
    )


def summarize_purchase_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Build the six model inputs for every buyer as of a cut-off, in the schema used for training and scoring."""
    summary_df = _with_model_inputs(
        _build_histories(spark, data_dir, cutoff), data_dir, cutoff
    ).select(KEY, *INPUT_COLUMNS)
    return Reports(spark, "summarize_purchase_log", output_dir).table(
        "customer_inputs", summary_df
    )


def score_purchase_log(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each buyer's value and tier from the raw order log as of a cut-off, using the live bundle."""
    inputs_df = _with_model_inputs(
        _build_histories(spark, data_dir, cutoff), data_dir, cutoff
    ).select(KEY, *INPUT_COLUMNS)
    return read_live_bundle(spark, data_dir).score(inputs_df)


def repeat_purchase_summary(
    spark: SparkSession, data_dir: str, end: date = END_OF_OBSERVATION
) -> DataFrame:
    """Aggregate each order history into the four repeat-purchase inputs: frequency, age, recency and monetary value.

    The first order only marks the start of the observation period and is excluded from frequency and monetary value.
    """
    frequency = col("order_count") - 1
    repeat_spend = (col("ordered_spend") - col("first_order_value")).cast("double")
    return _build_histories(spark, data_dir, end).select(
        KEY,
        frequency.alias("frequency"),
        datediff("cutoff", "first_purchase").alias("age_days"),
        datediff("last_order", "first_purchase").alias("recency_days"),
        try_divide(repeat_spend, frequency).alias("monetary_value"),
    )


def calibration_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Split the log at the cut-off, pairing naive forecasts from earlier orders with the following year's spend.

    Customers with no holdout spend are kept with a value of zero; dropping them would leak the repurchase label.
    """
    labelled_df = _build_labelled_histories(spark, data_dir, cutoff).select(
        KEY,
        "order_count",
        *[
            col(name).cast("double")
            for name in ("first_order_value", "last_order_value", "past_year_spend")
        ],
        "holdout_spend",
        (col("holdout_spend") > 0).alias("purchased"),
    )
    return Reports(spark, "calibration_holdout_split", output_dir).table(
        "labelled_customers", labelled_df
    )


def with_rfm_scores(histories_df: DataFrame) -> DataFrame:
    """Add recency, spend, the three RFM decile scores and the total RFM score to purchase histories."""
    recency = datediff("cutoff", "last_purchase")
    spend = col("net_spend").cast("double")
    buyers_df = histories_df.withColumns(
        {"recency_days": recency, "freshness": -recency, "spend": spend}
    )
    score_inputs = {
        "r_score": "freshness",
        "f_score": "order_count",
        "m_score": "spend",
    }
    scores = [
        rank_bucket(f"{column}_rank", GROUP_ROWS).alias(score)
        for score, column in score_inputs.items()
    ]
    ranked_df = with_ranks(buyers_df, list(score_inputs.values())).select(
        *buyers_df.drop("freshness").columns, *scores
    )
    return ranked_df.withColumn("rfm_score", sum(map(col, score_inputs)))


def rfm_decile_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score every buyer from 1 to 10 on recency, frequency and spend, as a ranking baseline for value models."""
    buyers_df = _build_histories(spark, data_dir, cutoff).select(
        KEY, "cutoff", "last_purchase", "order_count", "net_spend"
    )
    score_columns = ("r_score", "f_score", "m_score", "rfm_score")
    return with_rfm_scores(buyers_df).select(
        KEY, "recency_days", "order_count", "spend", *score_columns
    )


def evaluate_rolling_origin_baselines(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = ROLLING_CUTOFFS
) -> DataFrame:
    """Evaluate naive forecasts of next year's spend at several cut-offs to avoid relying on a single time window.

    The log is read once for all cut-offs, and actual spend is ranked once for all baselines. Holdout buyers rank
    highest, so their offset from the top is the same among buyers as among all customers. Only their forecasts need
    to be ranked again.
    """
    baseline_columns = {
        "persistence": "past_year_spend",
        "first_order": "first_order_value",
        "last_order": "last_order_value",
    }
    forecast_columns = [
        col(column).cast("double").alias(name)
        for name, column in baseline_columns.items()
    ]
    customers_df = _build_labelled_histories(spark, data_dir, *cutoffs).select(
        "cutoff", KEY, col("holdout_spend").alias("actual"), *forecast_columns
    )
    offset_from_top = (col(GROUP_ROWS) - col("actual_rank_avg")).alias("from_top")
    unpivoted_forecasts = unpivot_columns(
        {name: name for name in baseline_columns}, "baseline", "predicted"
    )
    forecasts_df = with_ranks(customers_df, ["actual"], ["cutoff"]).select(
        "cutoff", KEY, "actual", offset_from_top, unpivoted_forecasts
    )
    segment_flags = when(col("actual") > 0, lit([False, True])).otherwise(lit([False]))
    group_keys = ["cutoff", "baseline", "buyers_only"]
    metrics_df = (
        with_ranks(
            forecasts_df.withColumn("buyers_only", explode(segment_flags)),
            ["predicted"],
            group_keys,
        )
        .withColumn("actual_rank_avg", col(GROUP_ROWS) - col("from_top"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("n"),
            rank_correlation("actual", "predicted").alias("spearman"),
            top_decile_capture("predicted").alias("capture"),
            mean_absolute_error("actual", "predicted").alias("mae"),
        )
    )

    def get_segment_metric(buyers_only: bool, column: str):
        return F.max(when(col("buyers_only") == buyers_only, col(column)))

    return metrics_df.groupBy("cutoff", "baseline").agg(
        get_segment_metric(False, "n").alias("customers"),
        coalesce(get_segment_metric(True, "n"), lit(0)).alias("buyers"),
        get_segment_metric(False, "spearman").alias("spearman"),
        get_segment_metric(True, "spearman").alias("spearman_buyers"),
        get_segment_metric(False, "capture").alias("top_decile_capture"),
        get_segment_metric(False, "mae").alias("mae"),
    )


def forward_value_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Tier customers by past spend and report each tier's actual spend in the following year."""
    spend_df = _build_labelled_histories(spark, data_dir, cutoff).select(
        KEY,
        col("net_spend").cast("double").alias("predicted"),
        col("holdout_spend").alias("actual"),
    )
    tiers_df = tier_table(spend_df).select(
        "tier",
        "customers",
        col("mean_predicted").alias("mean_past"),
        col("mean_actual").alias("mean_future"),
        col("total_actual").alias("total_future"),
        col("share_of_value").alias("share_of_future"),
    )
    return Reports(spark, "forward_value_tiers", output_dir).table("tiers", tiers_df)


def build_backtest_datasets(
    spark: SparkSession, data_dir: str, trained_at: date, cutoff: date
) -> list[DataFrame]:
    """Build a dataset for each of the two cut-offs with histories, model inputs and a next-year ``bought`` label."""
    if orders.add_years(trained_at) > cutoff:
        raise ValueError("the training year must end by the cut-off")

    def build_dataset(as_of_date: date) -> DataFrame:
        labelled_df = _with_model_inputs(
            _build_labelled_histories(spark, data_dir, as_of_date), data_dir, as_of_date
        )
        history_columns = (
            "cutoff",
            "last_purchase",
            "order_count",
            "net_spend",
            "past_year_spend",
            "holdout_spend",
        )
        return materialize(
            labelled_df.select(
                KEY,
                *INPUT_COLUMNS,
                *history_columns,
                (col("holdout_spend") > 0).alias("bought"),
            )
        )

    return run_concurrently(
        spark, lambda: build_dataset(trained_at), lambda: build_dataset(cutoff)
    )


def with_linear_prediction(rows: DataFrame, name: str, fit: Fit) -> DataFrame:
    """Add the prediction of a linear model fitted on the log target, transformed back to the original scale."""
    log_predictions_df = fit.preprocessor.with_weighted_sum(
        rows, name, fit.estimator.weights, fit.estimator.intercept
    )
    return log_predictions_df.withColumn(
        name, fit.smearing * exp(least(name, lit(MAX_LOG_VALUE)))
    )


def with_two_stage_forecast(rows: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add purchase probability, spend given a purchase, and their product, using models fitted on ``train_df``."""
    features = FeatureConfig(degree=1)
    purchase_spec = ModelSpec("log_odds", Logistic(), features, task=CLASSIFICATION)
    spend_spec = ModelSpec("log_spend", Ridge(1.0), features, log_target=True)
    purchase_fit, spend_fit = run_concurrently(
        rows.sparkSession,
        lambda: fit_one(TrainingSet(train_df, "bought"), purchase_spec),
        lambda: fit_one(
            TrainingSet(train_df.where("bought"), "holdout_spend"),
            spend_spec,
            smear=True,
        ),
    )
    rows = purchase_fit.preprocessor.with_weighted_sum(
        rows,
        "log_odds",
        purchase_fit.estimator.weights,
        purchase_fit.estimator.intercept,
    )
    purchase_probability = 1 / (1 + exp(-col("log_odds")))
    forecast_columns = {
        "p_purchase": purchase_probability,
        "expected_value": purchase_probability * col("spend_if_purchase"),
    }
    return with_linear_prediction(rows, "spend_if_purchase", spend_fit).withColumns(
        forecast_columns
    )


def two_stage_value_model(
    spark: SparkSession,
    data_dir: str,
    trained_at: date = TRAINING_CUTOFF,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast next year's zero-inflated spend as purchase probability times spend given a purchase.

    Both stages are trained on an earlier cut-off and the year after it, so the forecast is out-of-time.
    """
    train_df, test_df = build_backtest_datasets(spark, data_dir, trained_at, cutoff)
    forecasts_df = with_two_stage_forecast(test_df, train_df)
    return forecasts_df.select(
        KEY, "holdout_spend", "p_purchase", "spend_if_purchase", "expected_value"
    )


def cohort_value_models(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit a log-linear ridge model of next year's spend for each quarterly acquisition cohort."""
    input_columns = {
        "count_weight": PURCHASE_COUNT,
        "aov_weight": AOV,
        "last_weight": DAYS_SINCE_LAST,
    }
    customers_df = _build_labelled_histories(spark, data_dir, cutoff).withColumns(
        orders.behaviour_columns()
    )
    customers_df = materialize(
        customers_df.select(
            trunc("first_purchase", "quarter").alias("cohort"),
            ((col(AOV) > 0) & (col("holdout_spend") > 0)).alias("usable"),
            *[log(name).alias(name) for name in input_columns.values()],
            col("holdout_spend").alias("actual"),
            log("holdout_spend").alias("outcome"),
        )
    )
    train_df = customers_df.where("usable")
    models_df = materialize(
        ridge_per_group(
            train_df, "cohort", list(input_columns.values()), "outcome", alpha=1.0
        )
    )
    weights = [col("weights")[position] for position in range(len(input_columns))]
    log_prediction = sum(
        (weight * col(name) for weight, name in zip(weights, input_columns.values())),
        col("intercept"),
    )
    metrics_df = (
        join_lookup(train_df, models_df, ["cohort"])
        .withColumn("fitted", log_prediction)
        .groupBy(
            "cohort",
            "intercept",
            *[weight.alias(name) for weight, name in zip(weights, input_columns)],
        )
        .agg(
            smearing_factor("fitted").alias("smearing"),
            r_squared("outcome", "fitted").alias("r2_log"),
        )
    )
    cohort_sizes_df = customers_df.groupBy("cohort").agg(
        count("*").alias("customers"), count_if("usable").alias("fitted_rows")
    )
    return cohort_sizes_df.join(metrics_df, "cohort", "left")


def time_series_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into five expanding-window folds, so validation lines always come after training lines.

    Writes each line's time block as a ``fold`` column and returns a training and validation summary per fold.
    """
    dated_df = read_table(spark, data_dir, "purchase_lines").where(
        col("booked_at").isNotNull()
    )
    lines_df = dated_df.select(
        "line_id", orders.epoch_micros("booked_at").alias("booked_micros"), "amount"
    ).distinct()
    line_folds_df = with_time_folds(lines_df, "booked_micros", "line_id")
    line_folds_df = Reports(spark, "time_series_folds", output_dir).table(
        "line_folds", line_folds_df
    )
    sort_key = struct("booked_micros", "line_id")
    fold_stats_df = line_folds_df.groupBy("fold").agg(
        count("*").alias("rows"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        coalesce(F.sum("amount"), lit(0)).alias("amount"),
    )
    train_window = Window.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    return fold_stats_df.select(
        "fold",
        F.sum("rows").over(train_window).alias("train_rows"),
        col("rows").alias("val_rows"),
        col("first.line_id").alias("first_line_id"),
        col("last.line_id").alias("last_line_id"),
        orders.date_of_micros("first.booked_micros").alias("val_from"),
        orders.date_of_micros("last.booked_micros").alias("val_to"),
        F.sum("amount").over(train_window).cast("double").alias("train_amount"),
        col("amount").cast("double").alias("val_amount"),
    ).where(col("fold") > 0)
