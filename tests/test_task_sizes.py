"""Tests that task counts scale with row count, not the configured shuffle partitions. All data is synthetic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tiercast.operators import orders, ranking
from tiercast.schema import KEY


def collect_with_partition_id(df: DataFrame):
    return df.withColumn("task", spark_partition_id()).toPandas()


def test_order_line_aggregation_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 200)
    lines_df = spark.range(4000).selectExpr(
        "id AS line_id",
        "id DIV 2 AS order_id",
        f"id DIV 2000 AS {KEY}",
        "timestamp_ntz'2023-05-01 00:00:00' AS booked_at",
        "1.5 AS amount",
    )
    result = collect_with_partition_id(
        orders.attributed_lines(lines_df, date(2024, 1, 1))
    )
    assert len(result) == 4000 and result["task"].value_counts().max() < 400


def test_ranking_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(ranking, "RANKED_PER_TASK", 200)
    df = spark.range(4000).selectExpr(
        f"id AS {KEY}", "double(greatest(id * 7919 % 1000, 300)) AS value"
    )
    result = collect_with_partition_id(ranking.with_ranks(df, ["value"])).sort_values(
        KEY
    )
    assert list(result["value_rank"]) == list(result["value"].rank(method="first"))
    assert list(result["value_rank_avg"]) == list(result["value"].rank())
    assert result["task"].value_counts().max() < 800
