"""Edge-case tests for the distributed operators."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import TaskContext
from pyspark.sql.functions import avg, col, count_if, lit, spark_partition_id, when

from tests import brute_force
from tiercast.operators import joins, quantiles
from tiercast.operators.comparison import (
    choose_within_one_se,
    fold_spread,
    paired_comparison,
    signed_rank_table,
)
from tiercast.operators.components import connected_components
from tiercast.operators.metrics import classifier_scorecard, regression_scorecard
from tiercast.operators.neighbours import nearest_neighbours
from tiercast.operators.radix_select import select_quantiles
from tiercast.operators.ranking import with_random_position, with_ranks
from tiercast.operators.shards import TableScanner, Shards


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Skewed data: a large group with a third of its values tied, a constant group, and a single-row group."""
    rng = np.random.default_rng(1)
    values = np.where(
        rng.random(12_000) < 1 / 3, 2.5, rng.normal(size=12_000).round(3) * 10
    )
    values[:6] = [0.0, -0.0, 1e300, -1e300, 2.5, np.nextafter(2.5, 3)]
    pdf = pd.DataFrame(
        {
            "group": ["large"] * 12_000 + ["constant"] * 500 + ["single"],
            "value": [*values, *[7.0] * 501],
        }
    )
    return pdf.assign(customer_id=rng.permutation(len(pdf)) - 50).sort_values(
        "customer_id", ignore_index=True
    )


def test_ranks_are_exact_with_ties(spark, skewed):
    actual = (
        with_ranks(spark.createDataFrame(skewed), ["value"], ["group"])
        .toPandas()
        .sort_values("customer_id")
    )
    groups = skewed.groupby("group")["value"]
    assert_array_equal(actual["value_rank"], groups.rank(method="first"))
    assert_array_equal(
        actual["value_rank_desc"], groups.rank(method="first", ascending=False)
    )
    assert_array_equal(actual["value_rank_avg"], groups.rank())
    assert_array_equal(actual["group_rows"], groups.transform("size"))


def test_ranking_constant_column_avoids_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_ranks(
        session.range(20_000).select(
            col("id").alias("customer_id"), lit(1.0).alias("value")
        ),
        ["value"],
    )
    counts = (
        ranked_df.groupBy(spark_partition_id().alias("task"))
        .agg(count_if(col("value_rank") > 0))
        .collect()
    )
    assert max(row_count for _, row_count in counts) < 20_000 / 3


def test_random_positions_are_independent_of_partitioning(spark, skewed):
    df = spark.createDataFrame(skewed)
    original, repartitioned = (
        with_random_position(input_df).toPandas().sort_values("position")
        for input_df in (df, df.repartition(7))
    )
    assert_array_equal(original["position"], np.arange(len(skewed)) + 1)
    assert_array_equal(original["customer_id"], repartitioned["customer_id"])


@pytest.mark.parametrize("beyond_the_limits", [False, True])
def test_quantiles_are_exact(spark, skewed, monkeypatch, beyond_the_limits):
    if beyond_the_limits:
        monkeypatch.setattr(quantiles, "WINDOW_ROWS", 0)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    inliers = skewed[skewed["value"].abs() < 1e9]
    df = spark.createDataFrame(inliers).union(
        spark.sql("SELECT 'empty', CAST(NULL AS double), 0L")
    )
    levels = {
        "least": 0.0,
        "rare": 0.001,
        "third": 0.3,
        "median": 0.5,
        "high": 0.95,
        "most": 1.0,
    }
    actual = (
        quantiles.summarize(df, "value", ["group"], levels, top_decile_share=True)
        .toPandas()
        .set_index("group")
    )
    for group, values in inliers.groupby("group")["value"]:
        assert_allclose(
            actual.loc[group, list(levels)],
            values.quantile(list(levels.values())),
            rtol=1e-12,
        )
        expected_share = values.nlargest(max(1, len(values) // 10)).sum() / values.sum()
        assert actual.loc[group, "top_decile_share"] == pytest.approx(expected_share)
    assert actual.loc["empty", "n"] == 0 and actual.loc["empty"].drop("n").isna().all()


def test_radix_selection_is_exact_at_full_precision(spark, skewed):
    pdf = skewed.assign(
        close=1 + np.finfo(float).eps * (skewed["customer_id"] % 1000), gone=np.nan
    )
    columns = ["value", "close", "gone"]
    levels = [0.0, 0.001, 0.3, 0.5, 1.0]
    data = TableScanner(spark.createDataFrame(pdf[columns]))
    (actual,) = select_quantiles(
        data,
        [columns],
        lambda job, block: [block[c] for c in job],
        levels,
        interpolate=False,
    )
    assert actual == {
        i: list(np.quantile(pdf[columns[i]], levels, method="inverted_cdf"))
        for i in (0, 1)
    }


def test_nearest_neighbours_are_exact_with_duplicate_points(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack(
        [rng.normal(size=(2400, 3)).round(1), rng.integers(2, size=2400)]
    )
    x[::3], x[1] = x[0], 1e9
    points_df = spark.createDataFrame(
        [(0, i, point, 0.0) for i, point in enumerate(x.tolist())],
        "space int, id long, point array<double>, value double",
    )
    actual = sorted(
        nearest_neighbours(points_df, points_df, 7)
        .select("id", "neighbours.id")
        .collect()
    )
    assert_array_equal(
        [ids for _, ids in actual],
        np.argsort(brute_force.distances(x, x), axis=1, kind="stable")[:, :7],
    )


@pytest.mark.parametrize("task_edges", [1_000, 12])
def test_connected_components_of_long_chains(spark, task_edges):
    chains = np.random.default_rng(3).permutation(48).reshape(3, 16).tolist()
    edges = [(0, *pair) for chain in chains for pair in zip(chain, chain[1:])] + [
        (1, 5, 4),
        (1, 4, 5),
        (1, 9, 9),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "space int, left long, right long"), task_edges
    )
    expected = [(0, node, min(chain)) for chain in chains for node in chain] + [
        (1, 4, 4),
        (1, 5, 4),
    ]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)


def test_multilevel_aggregation_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr("tiercast.operators.shards.MAX_SHARD_ROWS", 25)
    shards = Shards.of(spark.range(1_000).toDF("customer_id"))
    assert shards.count >= 40
    jobs = [1, None, 2]
    assert shards.total(
        jobs, lambda power, block: (block["customer_id"] ** power).sum()
    ) == [499_500, None, 332_833_500]
    assert shards.total(
        jobs, lambda _, block: len(block), lambda job, n_rows: job * n_rows
    ) == [1_000, None, 2_000]


def test_task_retries_do_not_double_count(spark):
    def flaky_count(_, block):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return len(block)

    assert Shards.of(spark.range(3_000).toDF("customer_id")).total(
        ["rows"], flaky_count
    ) == [3_000]


def test_regression_metrics_for_perfect_reversed_constant_and_single_predictions(spark):
    models = {
        "perfect": lambda y: y,
        "reversed": lambda y: -y,
        "constant": lambda y: 5.0,
    }
    rows = [
        (name, y, float(y), float(model(y)))
        for name, model in models.items()
        for y in range(1, 21)
    ]
    predictions_df = spark.createDataFrame(
        [*rows, ("single", 1, 4.0, 2.0)],
        "model string, customer_id long, actual double, predicted double",
    )
    metrics = {row.model: row for row in regression_scorecard(predictions_df).collect()}
    assert metrics["perfect"][2:] == pytest.approx(
        (1, 1, 39 / 210, 39 / 210, 0, 0, 1, 1, 0)
    )
    assert (
        metrics["reversed"].spearman,
        metrics["reversed"].norm_gini,
        metrics["reversed"].r2_log,
    ) == (-1, -1, None)
    assert (
        metrics["constant"].spearman is None
        and metrics["constant"].top_decile_capture == 3 / 210
    )
    assert (
        metrics["single"].norm_gini,
        metrics["single"].r2_raw,
        metrics["single"].decile_mape,
    ) == (None, None, 0.5)


def test_probability_metrics_require_exactly_two_classes(spark):
    rows = [
        ("tied", 0, 0, 0.5),
        ("tied", 1, 0, 0.5),
        ("one_class", 1, 1, 0.9),
        ("one_class", 0, 1, float("nan")),
    ]
    predictions_df = spark.createDataFrame(
        rows, "model string, actual int, predicted int, probability double"
    )
    metrics = {row.model: row for row in classifier_scorecard(predictions_df).collect()}
    assert (
        metrics["tied"].roc_auc,
        metrics["tied"].average_precision,
        metrics["tied"].f1_macro,
    ) == (0.5, 0.5, 1 / 3)
    assert metrics["one_class"].roc_auc is None and metrics["one_class"].accuracy == 0.5


@pytest.fixture(scope="module")
def fold_scores(spark):
    base = np.array([0.80, 0.82, 0.78, 0.81, 0.79])
    scores = {
        "simple": base,
        "twin": base,
        "steady": base + 0.005,
        "noisy": base + [0.05, -0.04, 0.03, -0.05, 0.02],
    }
    rows = [
        (model, fold, float(score))
        for model, values in scores.items()
        for fold, score in enumerate(values)
    ]
    return spark.createDataFrame(
        [*rows, ("brief", 0, 0.7)], "model string, fold int, score double"
    )


def test_paired_comparison_handles_degenerate_cases(fold_scores):
    kind = when(col("model") == "simple", "model").otherwise("advanced").alias("kind")
    pooled_df = fold_scores.groupBy("model", kind).agg(
        avg("score").alias("pooled"), lit(0.0).alias("fit_seconds")
    )
    actual = {
        row.model: row
        for row in paired_comparison(pooled_df, fold_scores, "pooled").collect()
    }
    assert {
        model: (row.p_value is None, row.verdict) for model, row in actual.items()
    } == {
        "twin": (True, "behind"),
        "steady": (False, "better"),
        "noisy": (False, "within_noise"),
        "brief": (True, "behind"),
    }
    assert (
        actual["steady"].p_value == 0
        and not actual["steady"].reliable
        and actual["steady"].fit_time_ratio is None
    )


def test_signed_rank_minimum_p_value_and_identical_models(fold_scores):
    actual = {
        (row.model_a, row.model_b): row[2:]
        for row in signed_rank_table(fold_scores).collect()
    }
    assert actual["simple", "steady"] == (5, 0.0, 0.0625, 0.0625)
    assert actual["simple", "twin"] == (0, 0.0, None, None)
    assert not any("brief" in pair for pair in actual)


def test_selects_simplest_model_within_one_standard_error(fold_scores):
    complexity = (
        when(col("model") == "brief", 0).when(col("model") == "simple", 1).otherwise(5)
    )
    selection_df = choose_within_one_se(
        fold_spread(fold_scores).withColumn("complexity", complexity)
    )
    assert [row.model for row in selection_df.where("chosen").collect()] == ["simple"]
