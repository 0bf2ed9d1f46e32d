"""Model comparison, significance tests and model selection.

The inputs are already aggregated to one row per model (a *leaderboard*) or per model and fold (*fold scores*:
``model``, ``fold``, ``score``), so their size doesn't depend on the number of customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_number,
    format_string,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    signum,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
    zip_with,
)

from tiercast.functions.columns import holds, unpivot_columns
from tiercast.functions.distributions import t_two_sided_column
from tiercast.operators.metrics import LOWER_IS_BETTER

SIGNIFICANCE = 0.05
UNLISTED_COMPLEXITY = 7

_TIE_TOLERANCE = 1e-9


def over_leaderboard(aggregate: Column) -> Column:
    """Evaluate an aggregate over a window that spans the whole leaderboard."""
    return aggregate.over(Window.partitionBy())


def _best_model_value(value: Column | str, score: Column) -> Column:
    """Return ``value`` for the model with the highest non-null ``score``, breaking ties by model name."""
    return min_by(
        value, when(score.isNotNull(), struct(-F.round(score, 12), col("model")))
    )


def winners_by_metric(leaderboard: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the best model for each metric and whether all metrics agree on it."""
    scores = leaderboard.select(
        "model", unpivot_columns({name: name for name in metrics}, "metric", "score")
    ).dropna()
    signed_score = when(col("metric").isin(*LOWER_IS_BETTER), -col("score")).otherwise(
        col("score")
    )
    best_score = F.max(signed_score).over(Window.partitionBy("metric"))
    tied_model = when(col("tied"), col("model"))
    winners = (
        scores.withColumn(
            "tied", best_score - signed_score <= _TIE_TOLERANCE * F.abs(best_score)
        )
        .groupBy("metric")
        .agg(
            F.min(tied_model).alias("winner"),
            min_by("score", tied_model).alias("best_score"),
            count("*").cast("int").alias("models_scored"),
        )
    )
    return winners.withColumns(
        {
            "metrics_won": count("*").over(Window.partitionBy("winner")).cast("int"),
            "metrics_agree": over_leaderboard(F.min("winner"))
            == over_leaderboard(F.max("winner")),
        }
    )


def with_lift(leaderboard: DataFrame, metric: str, baseline_model: str) -> DataFrame:
    """Add ``lift`` (0 for ``baseline_model``, 1 for the best) and ``beats_naive``. Requires a ``kind`` column."""
    score = col(metric)
    baseline = over_leaderboard(F.max(when(col("model") == baseline_model, score)))
    best_naive = over_leaderboard(F.max(when(col("kind") == "naive", score)))
    return leaderboard.withColumns(
        {
            "lift": try_divide(
                score - baseline, over_leaderboard(F.max(score)) - baseline
            ),
            "beats_naive": score > best_naive,
        }
    )


def _corrected_p_value(difference: Column) -> Column:
    """Return the p-value of the Nadeau-Bengio t-test, which inflates the variance because folds share training rows."""
    n_folds = count(difference)
    t_stat = avg(difference) / sqrt(
        var_samp(difference) * (1 / n_folds + 1 / (n_folds - 1))
    )
    return (
        when((n_folds < 2) | (F.max(F.abs(difference)) == 0), lit(None))
        .when(F.min(difference) == F.max(difference), 0.0)
        .otherwise(t_two_sided_column(t_stat, n_folds - 1))
    )


def _challengers(leaderboard: DataFrame, metric: str) -> DataFrame:
    """Pair each model of kind 'advanced' with the reference model, which is the best of kind 'model'."""
    baseline_score = when(col("kind") == "model", col(metric))
    reference = over_leaderboard(
        _best_model_value(struct("model", metric, "fit_seconds"), baseline_score)
    )
    return (
        leaderboard.withColumn("rival", reference)
        .where(col("kind") == "advanced")
        .select(
            "model",
            col("rival.model").alias("reference_model"),
            col(f"rival.{metric}").alias("reference_score"),
            (col(metric) - col(f"rival.{metric}")).alias("pooled_gap"),
            try_divide("fit_seconds", "rival.fit_seconds").alias("fit_time_ratio"),
        )
    )


def paired_comparison(
    leaderboard: DataFrame, fold_scores: DataFrame, metric: str, decimals: int = 9
) -> DataFrame:
    """Compare each model of kind 'advanced' with the best of kind 'model' using a paired test on fold scores.

    ``leaderboard`` must contain ``model``, ``kind``, ``fit_seconds`` and the pooled ``metric``. Differences are
    rounded to ``decimals`` so that floating-point noise doesn't break ties.
    """
    challengers = _challengers(leaderboard, metric)
    valid_scores = fold_scores.select("model", "fold", "score").dropna()
    paired_scores = challengers.join(valid_scores, "model").join(
        valid_scores.toDF("reference_model", "fold", "rival_score"),
        ["reference_model", "fold"],
    )
    difference = F.round(col("score") - col("rival_score"), decimals)
    scores_by_fold = sort_array(collect_list(struct("fold", "score", "rival_score")))
    test_results = paired_scores.groupBy(challengers.columns).agg(
        count("*").cast("int").alias("folds"),
        scores_by_fold["score"].alias("fold_scores"),
        scores_by_fold["rival_score"].alias("reference_scores"),
        avg(difference).alias("delta"),
        stddev_pop(difference).alias("delta_sd"),
        count_if(difference > 0).cast("int").alias("folds_won"),
        _corrected_p_value(difference).alias("p_value"),
    )
    delta = col("delta")
    pooled_gap = col("pooled_gap")
    return test_results.withColumns(
        {
            "reliable": (F.abs(delta) > col("delta_sd")) & (col("delta_sd") > 0),
            "error_reduction": when(
                pooled_gap > 0, try_divide(pooled_gap, 1 - col("reference_score"))
            ),
            "pooled_and_paired_agree": (signum(pooled_gap) == signum(delta))
            | (F.abs(pooled_gap) < _TIE_TOLERANCE),
            "verdict": when(delta <= 0, "behind")
            .when(col("p_value") < SIGNIFICANCE, "better")
            .otherwise("within_noise"),
        }
    )


def with_paired_tests(
    leaderboard: DataFrame, fold_scores: DataFrame, metric: str, decimals: int = 9
) -> DataFrame:
    """Return the advanced models with their ``paired_comparison`` results and signed-rank p-value (``p_wilcoxon``).

    The score arrays include every fold, even those with null scores. ``folds`` is 0 for a model with no paired scores.
    """
    test_results = paired_comparison(leaderboard, fold_scores, metric, decimals)
    challengers = _challengers(leaderboard, metric)
    scores_by_fold = sort_array(collect_list(struct("fold", "score")))["score"]
    score_arrays = fold_scores.groupBy("model").agg(scores_by_fold.alias("fold_scores"))
    wilcoxon = signed_rank_table(fold_scores, 1).select(
        "model_a", "model_b", col("p_value").alias("p_wilcoxon")
    )
    pair_keys = {
        "model_a": least("model", "reference_model"),
        "model_b": greatest("model", "reference_model"),
    }
    return (
        leaderboard.join(challengers, "model")
        .join(
            test_results.drop(
                *challengers.columns[1:], "fold_scores", "reference_scores"
            ),
            "model",
            "left",
        )
        .join(score_arrays, "model", "left")
        .join(
            score_arrays.toDF("reference_model", "reference_scores"),
            "reference_model",
            "left",
        )
        .withColumns(pair_keys)
        .join(wilcoxon, list(pair_keys), "left")
        .drop(*pair_keys)
        .fillna({"folds": 0})
    )


def verdict_sentence() -> Column:
    """Format a ``paired_comparison`` row with a ``tuned`` flag as text: gain, p-value, fit time and recommendation."""
    model_label = concat(
        "model", when(col("tuned"), " (tuned)").otherwise(" (untuned)")
    )
    recommendation = when(col("verdict") == "better", "Adopt it.").otherwise(
        "Keep the baseline."
    )
    p_value_text = coalesce(format_number("p_value", 4), lit("undefined"))
    fit_time_text = coalesce(
        concat(format_number("fit_time_ratio", 1), lit("x the")), lit("an unknown")
    )
    result_text = format_string(
        "scores %+.4f against %s and wins %d of %d folds (p %s)",
        "delta",
        "reference_model",
        "folds_won",
        "folds",
        p_value_text,
    )
    result_text = when(col("folds") > 0, result_text).otherwise(
        "has no fold to compare"
    )
    return format_string(
        "%s %s, at %s fit time. %s",
        model_label,
        result_text,
        fit_time_text,
        recommendation,
    )


def _rank_sum_distribution(doubled_ranks: Column) -> Column:
    """Compute the null distribution of the positive rank sum by convolution, without enumerating sign assignments."""

    def add_rank(pmf: Column, rank: Column) -> Column:
        shifted = concat(array_repeat(lit(0.0), rank), pmf)
        return zip_with(
            pmf,
            shifted,
            lambda excluded, included: (coalesce(excluded, lit(0.0)) + included) / 2,
        )

    return F.aggregate(doubled_ranks, array(lit(1.0)), add_rank)


def signed_rank_table(fold_scores: DataFrame, min_folds: int = 2) -> DataFrame:
    """Run the exact Wilcoxon signed-rank test on each pair of models sharing at least ``min_folds`` scored folds."""
    valid_scores = fold_scores.select("model", "fold", "score").dropna()
    pair_keys = ["model_a", "model_b"]
    differences = (
        valid_scores.toDF("model_a", "fold", "score_a")
        .join(valid_scores.toDF("model_b", "fold", "score_b"), "fold")
        .where(col("model_a") < col("model_b"))
        .select(
            *pair_keys, F.round(col("score_a") - col("score_b"), 9).alias("difference")
        )
        .withColumn("size", nullif(F.abs("difference"), lit(0.0)))
    )
    rank_window = Window.partitionBy(*pair_keys).orderBy(col("size").asc_nulls_last())
    doubled_rank = (F.rank().over(rank_window) + count("*").over(rank_window)).cast(
        "int"
    )
    rank_stats = (
        differences.withColumn(
            "doubled_rank", when(col("size").isNotNull(), doubled_rank)
        )
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("shared_folds"),
            count("size").cast("int").alias("folds"),
            F.sum(when(col("difference") > 0, col("doubled_rank")).otherwise(0))
            .cast("int")
            .alias("observed"),
            _rank_sum_distribution(collect_list("doubled_rank")).alias("chances"),
        )
    )
    observed = col("observed")
    is_testable = col("folds") > 0
    lower_tail = F.aggregate(
        F.slice("chances", 1, observed + 1), lit(0.0), lambda acc, x: acc + x
    )
    upper_tail = 1 - lower_tail + col("chances")[observed]
    return rank_stats.where(col("shared_folds") >= min_folds).select(
        *pair_keys,
        "folds",
        (observed / 2).alias("w_plus"),
        when(is_testable, least(2 * lower_tail, 2 * upper_tail, lit(1.0))).alias(
            "p_value"
        ),
        when(is_testable, 2 / F.pow(2.0, "folds")).alias("p_floor"),
    )


def fold_spread(fold_scores: DataFrame) -> DataFrame:
    """Return the mean, min, max, sample standard deviation and standard error of each model's fold scores."""
    stddev = coalesce(stddev_samp("score"), lit(0.0))
    return fold_scores.groupBy("model").agg(
        count("*").cast("int").alias("folds"),
        avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        stddev.alias("score_sd"),
        (stddev / sqrt(count("*"))).alias("standard_error"),
    )


def choose_within_one_se(fold_stats: DataFrame) -> DataFrame:
    """Flag the simplest model whose mean score is within one standard error of the best.

    ``fold_stats`` is the output of ``fold_spread`` with a ``complexity`` column. A gain of less than one standard
    error is indistinguishable from noise, so it doesn't justify a more complex model.
    """
    mean = col("mean_score")
    best_stats = over_leaderboard(
        _best_model_value(struct("mean_score", "standard_error"), mean)
    )
    candidates = fold_stats.withColumn("best", best_stats).withColumn(
        "traded_score", col("best.mean_score") - mean
    )
    candidates = candidates.withColumn(
        "within_one_se", F.round("traded_score", 14) <= col("best.standard_error")
    )
    simplest = over_leaderboard(
        F.min(when(col("within_one_se"), struct("complexity", "model")))
    )
    return candidates.withColumn(
        "chosen", holds(col("model") == simplest["model"])
    ).drop("best")
