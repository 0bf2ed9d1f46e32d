"""Monitoring for a deployed bundle. Drift appears first in inputs, then in predictions, and last in accuracy."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from tiercast.functions.aggregates import sample_skew
from tiercast.functions.columns import any_of, finite_or_null, holds, unpivot_columns
from tiercast.models.bundle import Bundle, read_live_bundle
from tiercast.operators import drift
from tiercast.operators.metrics import regression_scorecard
from tiercast.operators.quantiles import summarize
from tiercast.plans.scoring import scored_snapshots
from tiercast.schema import (
    KEY,
    MEMBERSHIP,
    NUMERIC_COLUMNS,
    PREDICTED,
    TIER_PERCENTILES,
)
from tiercast.session import materialize
from tiercast.sources.reports import Reports
from tiercast.sources.tables import read_latest_outcomes, read_table, snapshots


def detect_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's numeric inputs with the training statistics.

    Alerts flag excessive clipping, a median shift, a change in the sign of the skew, and missing values in a column
    that had none in training.
    """
    cleaner = read_live_bundle(spark, data_dir).cleaner
    clipped_flags = drift.clipped_columns(cleaner)
    value_structs = {
        i: struct(
            finite_or_null(name).alias("value"), clipped_flags[name].alias("clipped")
        )
        for i, name in enumerate(NUMERIC_COLUMNS)
    }
    snapshots_df = materialize(
        snapshots(spark, data_dir, "batch_date", *NUMERIC_COLUMNS).drop("snapshot_id")
    )
    unpivoted_df = snapshots_df.select(
        "batch_date", unpivot_columns(value_structs, "position", "cell")
    ).select("batch_date", "position", "cell.*")
    aggregates = [
        count("*").alias("rows"),
        avg(col("clipped").cast("int")).alias("clipped_share"),
        sample_skew("value").alias("skew"),
    ]
    batch_stats_df = summarize(
        unpivoted_df, "value", ["batch_date", "position"], {"median": 0.5}, aggregates
    )

    def lookup_by_position(values) -> Column:
        return lit(list(values))[col("position")]

    training_stats = [cleaner.columns[name] for name in NUMERIC_COLUMNS]
    missing_count = col("rows") - col("n")
    median_shift = (
        try_divide("median", lookup_by_position(c.fill for c in training_stats)) - 1
    )
    return batch_stats_df.select(
        "batch_date",
        lookup_by_position(NUMERIC_COLUMNS).alias("column_name"),
        col("rows").alias("n"),
        missing_count.alias("missing"),
        "clipped_share",
        "median",
        "skew",
        median_shift.alias("median_shift"),
        (col("clipped_share") > drift.CLIPPED_SHARE).alias("clip_alert"),
        holds(F.abs(median_shift) > drift.MEDIAN_SHIFT).alias("median_alert"),
        holds(
            col("skew") * lookup_by_position(c.skew for c in training_stats) < 0
        ).alias("skew_alert"),
        (
            (missing_count > 0)
            & lookup_by_position(not c.missing for c in training_stats)
        ).alias("missing_alert"),
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List membership levels in the scoring batches that are unknown to the encoder, with counts and date ranges."""
    unseen_df = read_table(spark, data_dir, "scoring_batches").where(
        drift.has_unseen_level()
    )
    return unseen_df.groupBy(col(MEMBERSHIP).alias("unseen_level")).agg(
        count_distinct("snapshot_id").alias("snapshots"),
        count_distinct(KEY).alias("customers"),
        count_distinct("batch_date").alias("batches"),
        F.min("batch_date").alias("first_seen"),
        F.max("batch_date").alias("last_seen"),
    )


def detect_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's predictions with training by median, concentration and tier mix. Requires no outcomes."""
    bundle = read_live_bundle(spark, data_dir)
    scored_df = materialize(
        scored_snapshots(spark, data_dir, bundle).drop("snapshot_id")
    )
    training_tier_shares = [
        (upper - lower) / 100 for lower, upper in pairwise((0, *TIER_PERCENTILES, 100))
    ]
    tier_mix_ratios = [
        avg((col("tier_no") == tier_no).cast("int")) / share
        for tier_no, share in enumerate(training_tier_shares, 1)
    ]
    aggregates = [
        avg(PREDICTED).alias("mean_predicted"),
        F.sum(PREDICTED).alias("total_predicted"),
        array(*tier_mix_ratios).alias("tier_mix_ratios"),
    ]
    tiered_df = scored_df.withColumn("tier_no", bundle.tier_number())
    batch_stats_df = summarize(
        tiered_df,
        PREDICTED,
        ["batch_date"],
        {"median_predicted": 0.5},
        aggregates,
        top_decile_share=True,
    )
    return batch_stats_df.select(
        "batch_date",
        "n",
        "median_predicted",
        "mean_predicted",
        "total_predicted",
        try_divide("median_predicted", lit(bundle.tier_cuts[0])).alias("median_ratio"),
        "top_decile_share",
        try_divide(
            "top_decile_share", lit(bundle.scores["train_top_decile_share"])
        ).alias("concentration_ratio"),
        "tier_mix_ratios",
    )


def _week_start() -> Column:
    return trunc("batch_date", "week").alias("week_start")


def _compute_weekly_accuracy(
    spark: SparkSession, data_dir: str, bundle: Bundle
) -> DataFrame:
    """Compute weekly metrics, plus ranking and calibration alerts, for snapshots that have an outcome."""
    labelled_df = scored_snapshots(spark, data_dir, bundle).join(
        read_latest_outcomes(spark, data_dir), "snapshot_id"
    )
    labelled_df = labelled_df.select(
        _week_start(),
        "snapshot_id",
        col("actual_value").alias("actual"),
        col(PREDICTED).alias("predicted"),
    )
    reference_scores = bundle.scores
    spearman = col("spearman")
    return regression_scorecard(labelled_df, ["week_start"], "snapshot_id").select(
        "week_start",
        col("n").alias("labelled"),
        "spearman",
        "norm_gini",
        "decile_mape",
        (spearman - reference_scores["test_spearman"]).alias("spearman_change"),
        holds(spearman < reference_scores["heuristic_spearman"]).alias("ranking_alert"),
        holds(
            col("decile_mape")
            >= drift.CALIBRATION_GROWTH * reference_scores["test_decile_mape"]
        ).alias("calibration_alert"),
    )


def detect_accuracy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to its latest reported outcome, and track ranking and calibration by week.

    The two degrade independently: a model can still rank well while its calibration drifts.
    """
    return _compute_weekly_accuracy(spark, data_dir, read_live_bundle(spark, data_dir))


def retrain_triggers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag batches that call for retraining due to a week of clipping, degraded calibration or degraded ranking.

    An input schema change is a separate trigger. It is reported first because it may break the remaining checks.
    """
    reports = Reports(spark, "retrain_triggers", output_dir)
    bundle = read_live_bundle(spark, data_dir)
    schema_changes = drift.schema_changes(
        spark.read.parquet(f"{data_dir}/scoring_batches.parquet"), bundle.cleaner
    )
    reports.json(
        "schema_trigger",
        {"retrain": bool(schema_changes), "schema_changes": schema_changes},
    )

    clipped_flag = drift.is_clipped(bundle.cleaner).cast("int").alias("clipped")
    snapshots_df = (
        read_table(spark, data_dir, "scoring_batches")
        .select("snapshot_id", "batch_date", clipped_flag)
        .distinct()
    )
    daily_df = snapshots_df.groupBy("batch_date").agg(
        avg("clipped").alias("clipped_share")
    )
    daily_df = daily_df.withColumn(
        "clipping", col("clipped_share") > drift.CLIPPED_SHARE
    )
    # Gaps and islands: date minus row number is constant within a streak of consecutive days.
    streak_key = date_sub(
        "batch_date",
        row_number().over(Window.partitionBy("clipping").orderBy("batch_date")),
    )
    streak_length = row_number().over(
        Window.partitionBy("clipping", "run").orderBy("batch_date")
    )
    daily_df = daily_df.withColumn("run", streak_key).withColumn(
        "clipped_days", when(col("clipping"), streak_length).otherwise(0)
    )

    triggers = {
        "clip_trigger": col("clipped_days") >= drift.CLIPPED_DAYS,
        "calibration_trigger": holds(col("calibration_alert")),
        "ranking_trigger": holds(col("ranking_alert")),
    }
    triggers_df = daily_df.select("*", _week_start()).join(
        _compute_weekly_accuracy(spark, data_dir, bundle), "week_start", "left"
    )
    triggers_df = triggers_df.withColumns(
        triggers | {"retrain": any_of(triggers.values())}
    )
    return triggers_df.select(
        "batch_date", "clipped_share", "clipped_days", *triggers, "retrain"
    )
