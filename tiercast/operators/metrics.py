"""Ranking, calibration and error metrics, computed for many models at once.

Predictions are long-format tables with ``actual`` and ``predicted`` columns; ``groups`` lists the grouping columns,
such as model, fold or week. An undefined metric, such as the rank correlation of a constant, is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    row_number,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from tiercast.functions.aggregates import (
    mean_absolute_error,
    mean_squared_error,
    r_squared,
    varies,
)
from tiercast.functions.columns import (
    is_finite,
    rank_bucket,
    tier_by_rank,
    top_decile_size,
)
from tiercast.operators.joins import join_lookup
from tiercast.operators.ranking import GROUP_ROWS, with_ranks, with_running_totals
from tiercast.schema import KEY, TIER_LABELS, TIER_PERCENTILES
from tiercast.session import materialize

# Metrics for each task type; the first is the primary metric used to rank models.
REGRESSION_METRICS = (
    "spearman",
    "norm_gini",
    "top_decile_capture",
    "decile_mape",
    "mae_raw",
    "r2_raw",
    "r2_log",
    "rmse_log",
)
CLASSIFICATION_METRICS = (
    "f1_macro",
    "accuracy",
    "balanced_accuracy",
    "roc_auc",
    "average_precision",
    "log_loss",
)
CLUSTERING_METRICS = ("silhouette", "calinski_harabasz", "davies_bouldin")
LOWER_IS_BETTER = ("decile_mape", "mae_raw", "rmse_log", "log_loss", "davies_bouldin")

# Sentinel fold ID for the rows that ``with_pooled_fold`` duplicates; it can't collide with a 32-bit fold ID.
POOLED_FOLD = 2**31

_PROBABILITY_MARGIN = 1e-9


def with_pooled_fold(predictions: DataFrame) -> DataFrame:
    """Duplicate each row under ``POOLED_FOLD`` so that one ranking pass yields both per-fold and pooled scores."""
    return predictions.withColumn("fold", explode(array("fold", lit(POOLED_FOLD))))


def _centred_rank(rank_col: str) -> Column:
    """Return twice the offset from the mean rank. It is integer-valued, so sums of products are order-independent."""
    return (2 * col(rank_col) - col(GROUP_ROWS) - 1).cast("double")


def rank_correlation(left: str, right: str) -> Column:
    """Compute Spearman's correlation as an aggregate over the output of ``with_ranks``."""
    x = _centred_rank(f"{left}_rank_avg")
    y = _centred_rank(f"{right}_rank_avg")
    return try_divide(F.sum(x * y), sqrt(F.sum(x * x) * F.sum(y * y)))


def top_decile_capture(ranked_by: str) -> Column:
    """Compute the share of total ``actual`` in the top decile by ``ranked_by``, over the output of ``with_ranks``."""
    in_top_decile = col(f"{ranked_by}_rank_desc") <= top_decile_size(GROUP_ROWS)
    return try_divide(F.sum(when(in_top_decile, col("actual"))), F.sum("actual"))


def spearman(
    df: DataFrame,
    groups: Sequence[str],
    left: str = "predicted",
    right: str = "actual",
    key: str = KEY,
) -> DataFrame:
    """Return the row count (``n``) and rank correlation (``spearman``) per group."""
    ranked = with_ranks(
        df.select(*groups, key, left, right), [left, right], groups, key
    )
    return ranked.groupBy(*groups).agg(
        count("*").alias("n"), rank_correlation(left, right).alias("spearman")
    )


def _decile_mape() -> Column:
    """Compute the MAPE of the totals of non-empty deciles; null if any decile's actual total is zero."""

    def sum_by_decile(expression: str) -> Column:
        sums = (
            f"sum({expression}) FILTER (WHERE decile = {decile})"
            for decile in range(1, 11)
        )
        return expr(f"array_compact(array({', '.join(sums)}))")

    totals = sum_by_decile("actual")
    errors = zip_with(
        sum_by_decile("predicted - actual"),
        totals,
        lambda error, total: try_divide(F.abs(error), total),
    )
    return try_divide(aggregate(errors, lit(0.0), lambda acc, x: acc + x), size(totals))


def regression_scorecard(
    predictions: DataFrame, groups: Sequence[str] = ("model",), key: str = KEY
) -> DataFrame:
    """Return ``n``, the eight regression metrics and ``capture_ceiling`` (the capture of a perfect ranking) per group.

    The log-scale metrics use the ``predicted_log`` column if present, otherwise the log of ``predicted``. They are
    null unless both log values are non-null for every row in the group.
    """
    log_cols = ["predicted_log"] if "predicted_log" in predictions.columns else []
    scored = predictions.select(*groups, key, "actual", "predicted", *log_cols)
    ranked = with_ranks(scored, ["actual", "predicted"], groups, key).withColumns(
        {
            "decile": rank_bucket("predicted_rank", GROUP_ROWS),
            "actual_log": log("actual"),
            "predicted_log": col("predicted_log") if log_cols else log("predicted"),
        }
    )
    gini, best_gini = (
        F.sum(col("actual") * _centred_rank(f"{name}_rank_desc"))
        for name in ("predicted", "actual")
    )
    has_logs = count(col("actual_log") - col("predicted_log")) == count("*")
    return ranked.groupBy(*groups).agg(
        count("*").alias("n"),
        rank_correlation("predicted", "actual").alias("spearman"),
        when(
            varies("actual") & (F.sum("actual") != 0), try_divide(gini, best_gini)
        ).alias("norm_gini"),
        top_decile_capture("predicted").alias("top_decile_capture"),
        top_decile_capture("actual").alias("capture_ceiling"),
        _decile_mape().alias("decile_mape"),
        mean_absolute_error("actual", "predicted").alias("mae_raw"),
        r_squared("actual", "predicted").alias("r2_raw"),
        when(has_logs, r_squared("actual_log", "predicted_log")).alias("r2_log"),
        when(has_logs, sqrt(mean_squared_error("actual_log", "predicted_log"))).alias(
            "rmse_log"
        ),
    )


def with_leaderboard_rank(leaderboard: DataFrame, metric: str) -> DataFrame:
    """Add ``place``, ranking a leaderboard (one row per model) by descending ``metric``, nulls last, then by name."""
    rank_window = Window.orderBy(F.round(metric, 12).desc_nulls_last(), "model")
    return leaderboard.withColumn("place", row_number().over(rank_window))


def calibration_table(
    predictions: DataFrame, groups: Sequence[str] = ("model",)
) -> DataFrame:
    """Compare the mean actual and mean predicted value in each prediction decile."""
    ranked = with_ranks(
        predictions.select(*groups, KEY, "actual", "predicted"), ["predicted"], groups
    )
    mean_actual = avg("actual")
    mean_predicted = avg("predicted")
    return ranked.groupBy(
        *groups, rank_bucket("predicted_rank", GROUP_ROWS).alias("decile")
    ).agg(
        count("*").alias("customers"),
        mean_actual.alias("mean_actual"),
        mean_predicted.alias("mean_predicted"),
        try_divide(F.abs(mean_predicted - mean_actual), mean_actual).alias(
            "error_share"
        ),
    )


def tier_table(
    predictions: DataFrame,
    groups: Sequence[str] = (),
    percentiles: Sequence[float] = TIER_PERCENTILES,
    labels: Sequence[str] = TIER_LABELS,
) -> DataFrame:
    """Bucket customers into tiers by prediction rank and aggregate each tier's actual value."""
    ranked = with_ranks(
        predictions.select(*groups, KEY, "actual", "predicted"), ["predicted"], groups
    )
    tiers = ranked.groupBy(
        *groups,
        tier_by_rank("predicted_rank", GROUP_ROWS, percentiles, labels).alias("tier"),
    ).agg(
        count("*").alias("customers"),
        avg("actual").alias("mean_actual"),
        avg("predicted").alias("mean_predicted"),
        F.sum("actual").alias("total_actual"),
    )
    group_total = F.sum("total_actual").over(Window.partitionBy(*groups))
    return tiers.withColumn("share_of_value", try_divide("total_actual", group_total))


def label_metrics(
    predictions: DataFrame, groups: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``balanced_accuracy`` and ``f1_macro`` per group from the confusion matrix."""
    confusion = predictions.groupBy(*groups, "actual", "predicted").agg(
        count("*").alias("rows")
    )
    confusion_by_label = confusion.withColumn(
        "label", explode(array_distinct(array("actual", "predicted")))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    class_counts = confusion_by_label.groupBy(*groups, "label").agg(
        count_where(col("actual") == col("label")).alias("members"),
        count_where(col("predicted") == col("label")).alias("calls"),
        count_where(col("actual") == col("predicted")).alias("matches"),
    )
    return class_counts.groupBy(*groups).agg(
        F.sum("members").alias("n"),
        (F.sum("matches") / F.sum("members")).alias("accuracy"),
        avg(try_divide("matches", "members")).alias("balanced_accuracy"),
        avg(2 * col("matches") / (col("members") + col("calls"))).alias("f1_macro"),
    )


def _probability_metrics(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, average precision and log loss for groups with exactly two classes.

    Tied probabilities are aggregated before sorting.
    """
    counts = (
        predictions.where(is_finite("probability"))
        .groupBy(*groups, "probability", "actual")
        .agg(count("*").alias("rows"))
    )
    counts = materialize(counts)
    binary_groups = (
        counts.groupBy(*groups)
        .agg(
            count_distinct("actual").alias("classes"),
            F.max("actual").alias("positive_class"),
        )
        .where(col("classes") == 2)
    )
    is_positive = col("actual") == col("positive_class")
    thresholds = (
        join_lookup(counts, materialize(binary_groups), groups)
        .groupBy(*groups, "probability")
        .agg(
            F.sum(when(is_positive, col("rows")).otherwise(0))
            .cast("double")
            .alias("positives"),
            F.sum(when(is_positive, 0).otherwise(col("rows")))
            .cast("double")
            .alias("negatives"),
        )
        .withColumn("descending", -col("probability"))
    )
    cumulative = with_running_totals(
        thresholds,
        "descending",
        {"hits": "positives", "false_alarms": "negatives"},
        groups,
    )
    positives = col("positives")
    negatives = col("negatives")
    tp = col("hits")
    clipped_prob = least(
        greatest("probability", lit(_PROBABILITY_MARGIN)), lit(1 - _PROBABILITY_MARGIN)
    )
    total_log_loss = -F.sum(
        positives * log(clipped_prob) + negatives * log(1 - clipped_prob)
    )
    return cumulative.groupBy(*groups).agg(
        (
            F.sum(negatives * (tp - positives / 2))
            / (F.sum(positives) * F.sum(negatives))
        ).alias("roc_auc"),
        (F.sum(positives * tp / (tp + col("false_alarms"))) / F.sum(positives)).alias(
            "average_precision"
        ),
        (total_log_loss / F.sum(positives + negatives)).alias("log_loss"),
    )


def classifier_scorecard(
    predictions: DataFrame, groups: Sequence[str] = ("model",)
) -> DataFrame:
    """Return ``n`` and the six classification metrics per group. ``probability`` refers to the higher class label."""
    return label_metrics(predictions, groups).join(
        _probability_metrics(predictions, groups), list(groups), "left"
    )
