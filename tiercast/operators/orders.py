"""Aggregate order lines into per-customer metrics as of a cut-off date.

Lines with a positive amount are purchases; returns count towards spend only. Aggregation is staged (lines, then
orders, then customers) to limit skew: the shared guest account is pre-aggregated before it reaches a single task.
Amounts stay decimal until the end, so sums are exact to the cent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    date_part,
    datediff,
    desc,
    hour,
    lit,
    max_by,
    min_by,
    minute,
    pmod,
    posexplode,
    struct,
    to_date,
    unix_date,
    when,
)

from tiercast.functions.columns import integer_division
from tiercast.operators.joins import join_lookup, latest_per_key
from tiercast.schema import (
    AOV,
    PURCHASE_COUNT,
    DIVERSITY,
    DAYS_SINCE_FIRST,
    KEY,
    DAYS_SINCE_LAST,
    MEMBERSHIP,
    NOT_ENROLLED,
    SEED,
)
from tiercast.session import get_bounded_partition_count

# A line takes a few bytes in a shuffle, but kilobytes once its order is aggregated for several cut-offs.
LINES_PER_TASK = 150_000

# A customer is a hot key if their lines fill this share of a task. Above MAX_BUSY_CUSTOMERS, all are treated as hot.
HOT_KEY_SHARE = 0.01
MAX_BUSY_CUSTOMERS = 1_000

_SAMPLED_PER_TASK = 2_000


def midnight(day: date | Column) -> Column:
    return lit(day).cast("timestamp_ntz")


def is_attributed() -> Column:
    """Return a predicate for lines with a non-null customer, booking time and amount."""
    return (
        col(KEY).isNotNull() & col("booked_at").isNotNull() & col("amount").isNotNull()
    )


def _estimate_size_and_hot_keys(lines: DataFrame) -> tuple[int, list[int]]:
    """Estimate the row count and hot keys from a sample. This affects partition balance only, never results."""
    fraction = min(1.0, _SAMPLED_PER_TASK / LINES_PER_TASK)
    counts = lines.select(KEY).sample(fraction, SEED).rollup(KEY).count()
    hot_counts = counts.where(col("count") >= fraction * HOT_KEY_SHARE * LINES_PER_TASK)
    # Take three extra rows: the rollup total, the null key, and one more customer to detect exceeding the limit.
    top_counts = hot_counts.orderBy(desc("count")).take(MAX_BUSY_CUSTOMERS + 3)
    row_count = round(top_counts[0]["count"] / fraction) if top_counts else 0
    return row_count, [row[KEY] for row in top_counts if row[KEY] is not None]


def attributed_lines(lines: DataFrame, before: date) -> DataFrame:
    """Return deduplicated attributed lines booked before a date, partitioned by customer for aggregation.

    Hot keys are salted by order: ``busy_order`` is the order id for their lines, and null for all others.
    """
    valid_lines = lines.where(is_attributed() & (col("booked_at") < midnight(before)))
    valid_lines = valid_lines.select("line_id", "order_id", KEY, "booked_at", "amount")
    row_count, hot_keys = _estimate_size_and_hot_keys(lines)
    is_hot_key = (
        col(KEY).isin(hot_keys) if len(hot_keys) <= MAX_BUSY_CUSTOMERS else lit(True)
    )
    valid_lines = valid_lines.withColumn(
        "busy_order", when(is_hot_key, col("order_id"))
    )
    keys = [KEY, "busy_order"] if hot_keys else [KEY]
    num_tasks = get_bounded_partition_count(
        lines.sparkSession, row_count, LINES_PER_TASK
    )
    return (
        valid_lines.repartition(num_tasks, *keys)
        if num_tasks
        else valid_lines.repartition(*keys)
    ).distinct()


def epoch_micros(timestamp: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds, independent of the session time zone."""
    minutes = (
        unix_date(to_date(timestamp)).cast("long") * 24 + hour(timestamp)
    ) * 60 + minute(timestamp)
    return minutes * 60_000_000 + (
        date_part(lit("SECOND"), timestamp) * 1_000_000
    ).cast("long")


def date_of_micros(micros: str) -> Column:
    day = 86_400_000_000
    return date_from_unix_date(
        integer_division(col(micros) - pmod(micros, lit(day)), day).cast("int")
    )


def add_years(day: date, years: int = 1) -> date:
    """Shift a date by whole years; 29 February becomes the 28th."""
    return day.replace(
        year=day.year + years, day=min(day.day, 28) if day.month == 2 else day.day
    )


def _order_as_of(cutoff: date) -> list[Column]:
    """Build order-level aggregates as of a cut-off and for the year before and the year after it."""
    booked_at = col("booked_at")
    amount = col("amount")
    before_cutoff = booked_at < midnight(cutoff)
    purchase_time = when(before_cutoff & (amount > 0), booked_at)
    aggregates = {
        "ordered_at": F.min(purchase_time),
        "last_line_at": F.max(purchase_time),
        "value": F.sum(when(before_cutoff, amount)),
        "past_year": F.sum(
            when(before_cutoff & (booked_at >= midnight(add_years(cutoff, -1))), amount)
        ),
        "next_year": F.sum(
            when(~before_cutoff & (booked_at < midnight(add_years(cutoff))), amount)
        ),
    }
    return [expr.alias(f"{name}_{cutoff:%Y%m%d}") for name, expr in aggregates.items()]


def _history_as_of(cutoff: date) -> dict[str, Column]:
    """Build customer-level aggregates over the ``_order_as_of`` columns for the same cut-off."""
    names = ("ordered_at", "last_line_at", "value", "past_year", "next_year")
    ordered_at, last_line_at, value, past_year, next_year = (
        col(f"{name}_{cutoff:%Y%m%d}") for name in names
    )
    sort_key = when(ordered_at.isNotNull(), struct(ordered_at, "order_id"))
    return {
        "order_count": count(ordered_at),
        "first_purchase": to_date(F.min(ordered_at)),
        "last_order": to_date(F.max(ordered_at)),
        "last_purchase": to_date(F.max(last_line_at)),
        "net_spend": F.sum(value),
        "ordered_spend": F.sum(when(ordered_at.isNotNull(), value)),
        "first_order_value": min_by(value, sort_key),
        "last_order_value": max_by(value, sort_key),
        "past_year_spend": coalesce(F.sum(past_year), lit(0)),
        "holdout_spend": coalesce(F.sum(next_year), lit(0)),
    }


def purchase_histories(lines: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Aggregate ``attributed_lines`` to one row per cut-off and customer with a purchase before it.

    Only ``holdout_spend``, the net spend in the twelve months from the cut-off, uses later lines. Aggregates that a
    caller doesn't select are pruned from the plan. Cut-offs are aggregated in wide format, then exploded into rows.
    """
    cutoffs = list(dict.fromkeys(cutoffs))
    # Grouping by ``busy_order`` never splits an order, and reuses the existing partitioning to avoid a shuffle.
    by_order = lines.groupBy(
        KEY, "order_id", *{"busy_order"}.intersection(lines.columns)
    )
    orders = by_order.agg(
        *[expr for cutoff in cutoffs for expr in _order_as_of(cutoff)]
    )
    cutoff_aggs = [_history_as_of(cutoff) for cutoff in cutoffs]
    names = list(cutoff_aggs[0])
    customers = orders.groupBy(KEY).agg(
        *[array([aggs[name] for aggs in cutoff_aggs]).alias(name) for name in names]
    )
    exploded = customers.select(
        "*", posexplode(lit(cutoffs)).alias("version", "cutoff")
    )
    histories = exploded.select(
        "cutoff", KEY, *[col(name)[col("version")].alias(name) for name in names]
    )
    return histories.where(col("order_count") > 0)


def behaviour_columns() -> dict[str, Column]:
    """Return the four model features derived from a purchase history."""
    return {
        PURCHASE_COUNT: col("order_count").cast("double"),
        AOV: col("net_spend").cast("double") / col("order_count"),
        DAYS_SINCE_FIRST: datediff("cutoff", "first_purchase").cast("double"),
        DAYS_SINCE_LAST: datediff("cutoff", "last_purchase").cast("double"),
    }


def _category_diversity(
    lines: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the share of categories each customer bought. Uses raw lines, as distinct counts ignore duplicates."""
    categories = catalog.where(col("category").isNotNull()).select(
        "product_id", "category"
    )
    num_categories = categories.agg(count_distinct("category")).first()[0]
    purchases = lines.where(
        is_attributed() & (col("amount") > 0) & (col("booked_at") < midnight(cutoff))
    )
    categorized = join_lookup(
        purchases.select(KEY, "product_id"), categories, ["product_id"]
    )
    return categorized.groupBy(KEY).agg(
        (count_distinct("category") / max(num_categories, 1)).alias(DIVERSITY)
    )


def _latest_membership(events: DataFrame, cutoff: date) -> DataFrame:
    valid_events = events.where(
        col("membership").isNotNull() & (col("changed_at") < midnight(cutoff))
    )
    latest_events = latest_per_key(
        valid_events.select(KEY, "changed_at", "event_id", "membership"),
        [KEY],
        ["changed_at", "event_id"],
    )
    return latest_events.select(KEY, col("membership").alias(MEMBERSHIP))


def with_model_inputs(
    histories: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    events: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Add the six model features to the purchase histories of one cut-off."""
    return (
        histories.withColumns(behaviour_columns())
        .join(_category_diversity(lines, catalog, cutoff), KEY, "left")
        .join(_latest_membership(events, cutoff), KEY, "left")
        .fillna({DIVERSITY: 0.0, MEMBERSHIP: NOT_ENROLLED})
    )
