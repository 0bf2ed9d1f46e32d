"""Recency, frequency and spend metrics, updated incrementally from the order line stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tiercast.operators.orders import is_attributed
from tiercast.schema import KEY
from tiercast.sources.reports import Reports
from tiercast.streaming.runner import UpsertSink, process_new_data, deduplicate_stream


def running_summary(lines: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Aggregate the stream per customer, with fixed-size aggregation state regardless of order count.

    Each line is expanded into a line fact and, for purchases, an order fact. Both are deduplicated in a single step,
    which turns the distinct order count into a plain count.
    """
    line_fact = struct(lit(False).alias("is_order"), col("line_id").alias("fact_id"))
    order_fact = struct(lit(True).alias("is_order"), col("order_id").alias("fact_id"))
    fact_array = when(col("amount") > 0, array(line_fact, order_fact)).otherwise(
        array(line_fact)
    )
    facts = lines.where(is_attributed()).select(
        KEY, "amount", "booked_at", "arrived_at", inline(fact_array)
    )
    purchase_date = when(~col("is_order") & (col("amount") > 0), to_date("booked_at"))
    return (
        deduplicate_stream(facts, [KEY, "is_order", "fact_id"], watermark_delay)
        .groupBy(KEY)
        .agg(
            count_if("is_order").alias("order_count"),
            F.sum(when(~col("is_order"), col("amount")))
            .cast("double")
            .alias("net_spend"),
            F.min(purchase_date).alias("first_purchase"),
            F.max(purchase_date).alias("last_purchase"),
        )
    )


def stream_customer_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    parts: int = 3,
) -> DataFrame:
    """Stream the order log into a per-buyer summary table. Each line is counted once, however late it arrives."""
    reports = Reports(spark, "stream_customer_summary", output_dir)
    sink = UpsertSink(spark, reports.path("customer_summary"), [KEY])
    process_new_data(
        reports,
        data_dir,
        "purchase_lines",
        lambda lines: sink.writer(running_summary(lines)),
        source_dir,
        parts,
    )
    avg_order_value = (col("net_spend") / col("order_count")).alias(
        "average_order_value"
    )
    buyers = sink.read().where(col("order_count") > 0)
    return buyers.select(
        KEY,
        "order_count",
        "net_spend",
        avg_order_value,
        "first_purchase",
        "last_purchase",
    )
