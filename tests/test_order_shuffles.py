"""Tests that the order log is pre-aggregated before reshuffling without changing results. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id, year

from tiercast.operators import orders, ranking
from tiercast.plans import order_log
from tiercast.schema import KEY
from tiercast.sources.tables import SCHEMAS

CUTOFF_DATES = (date(2023, 1, 1), date(2023, 7, 1))
END = date(2024, 7, 1)


@pytest.fixture
def guest_log(spark, monkeypatch):
    """Skewed order log: customer 0 is a hot key with 2,000 single-line orders, and 800 others have five each."""
    monkeypatch.setattr(orders, "LINES_PER_TASK", 1000)
    return spark.range(6000).selectExpr(
        "id AS line_id",
        "id AS order_id",
        f"if(id < 2000, 0, id % 800 + 1) AS {KEY}",
        "timestamp_ntz'2022-05-01 00:00:00' AS booked_at",
        "1.5 AS amount",
    )


@pytest.fixture
def odd_log(spark):
    """Order log with edge cases: duplicate rows, a reused ID, nulls, returns, and an order spanning a cutoff."""
    early = datetime(2022, 6, 1)
    middle = datetime(2023, 3, 1)
    late = datetime(2023, 9, 1)
    lines = [
        (1, 10, 1, early, 20),
        (1, 10, 1, early, 20),
        (2, 10, 1, middle, -5),
        (3, 11, 1, middle, 8),
        (3, 11, 1, middle, 1),
        (4, None, 2, early, 7),
        (5, 10, 2, late, 30),
        (6, 12, None, early, 9),
        (7, 13, 3, None, 9),
        (8, 13, 3, early, None),
        (9, 14, 3, early, -4),
        (10, 15, 4, early, 6),
        (11, 15, 4, late, -6),
        (12, 16, 5, early, 7),
    ]
    rows = [
        (line, order, cust, 1, ts, late, amount and Decimal(amount))
        for line, order, cust, ts, amount in lines
    ]
    return spark.createDataFrame(rows, SCHEMAS["purchase_lines"])


def count_partitions_per_customer(lines_df) -> dict[int, int]:
    partitions_df = orders.attributed_lines(lines_df, END).select(
        KEY, spark_partition_id().alias("task")
    )
    return partitions_df.toPandas().groupby(KEY)["task"].nunique().to_dict()


def test_only_hot_keys_are_split_across_partitions(guest_log):
    partition_counts = count_partitions_per_customer(guest_log)
    assert partition_counts.pop(0) == 6 and set(partition_counts.values()) == {1}


def test_partitions_by_order_when_hot_key_limit_is_exceeded(guest_log, monkeypatch):
    monkeypatch.setattr(orders, "MAX_BUSY_CUSTOMERS", 0)
    partition_counts = count_partitions_per_customer(guest_log)
    assert partition_counts.pop(0) == 6 and max(partition_counts.values()) > 1


@pytest.mark.parametrize(
    "lowest_id, listed, shuffles", [(0, 10, 2), (0, 0, 2), (1, 10, 1)]
)
def test_lines_are_shuffled_once(
    guest_log, monkeypatch, capsys, lowest_id, listed, shuffles
):
    monkeypatch.setattr(orders, "MAX_BUSY_CUSTOMERS", listed)
    orders.purchase_histories(
        orders.attributed_lines(guest_log.where(col(KEY) >= lowest_id), END),
        CUTOFF_DATES,
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles


@pytest.mark.parametrize(
    "lines_per_task, listed", [(2000, 10), (400, 10), (100, 10), (100, 0)]
)
def test_edge_case_histories_are_unaffected_by_skew_handling(
    odd_log, monkeypatch, lines_per_task, listed
):
    monkeypatch.setattr(orders, "LINES_PER_TASK", lines_per_task)
    monkeypatch.setattr(orders, "MAX_BUSY_CUSTOMERS", listed)
    histories_df = orders.purchase_histories(
        orders.attributed_lines(odd_log, END), CUTOFF_DATES
    ).orderBy(KEY, "cutoff")
    metric_columns = (
        "order_count",
        "first_order_value",
        "last_order_value",
        "past_year_spend",
        "holdout_spend",
    )
    assert [
        tuple(row) for row in histories_df.select(KEY, *metric_columns).collect()
    ] == [
        (1, 1, 20, 20, 20, 4),
        (1, 2, 15, 9, 4, 0),
        (2, 1, 7, 7, 7, 30),
        (2, 1, 7, 7, 0, 30),
        (4, 1, 6, 6, 6, -6),
        (4, 1, 6, 6, 0, -6),
        (5, 1, 7, 7, 7, 0),
        (5, 1, 7, 7, 0, 0),
    ]


def test_empty_log_has_no_histories(odd_log):
    assert orders.purchase_histories(
        orders.attributed_lines(odd_log.limit(0), END), CUTOFF_DATES
    ).isEmpty()


def compute_baseline_scores(lines_df, data_dir) -> dict[str, tuple]:
    lines_df.write.parquet(f"{data_dir}/purchase_lines.parquet")
    scores_df = order_log.evaluate_rolling_origin_baselines(
        lines_df.sparkSession, str(data_dir), CUTOFF_DATES
    )
    return {
        row.baseline: row[2:]
        for row in scores_df.collect()
        if row.cutoff == CUTOFF_DATES[0]
    }


def test_each_outcome_is_ranked_once_for_all_baselines(odd_log, monkeypatch, tmp_path):
    outcome_counts = []

    def with_ranks_spy(df, values, groups):
        outcome_counts.append(df.count() * values.count("actual"))
        return ranking.with_ranks(df, values, groups)

    monkeypatch.setattr(order_log, "with_ranks", with_ranks_spy)
    customer_count, *_ = compute_baseline_scores(odd_log, tmp_path)["persistence"]
    assert sum(outcome_counts) == customer_count * len(CUTOFF_DATES)


def test_baselines_rank_buyers_separately_from_zero_spend_and_returns(
    odd_log, tmp_path
):
    scores = compute_baseline_scores(odd_log, tmp_path)
    assert scores["first_order"] == pytest.approx((4, 2, 0.4**0.5, -1, 4 / 28, 14.5))


def test_baseline_correlations_are_null_without_buyers(odd_log, tmp_path):
    scores = compute_baseline_scores(odd_log.where(year("booked_at") == 2022), tmp_path)
    assert scores["last_order"] == (4, 0, None, None, None, 10)


def test_empty_log_has_no_baselines(odd_log, tmp_path):
    assert compute_baseline_scores(odd_log.limit(0), tmp_path) == {}
