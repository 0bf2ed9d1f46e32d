"""Joins and aggregations that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

BROADCAST_ROWS = 200_000
SALT_BUCKETS = 64


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Inner join ``rows`` to a ``lookup`` table that has few rows per join key.

    The lookup is counted unless ``lookup_count`` is given, so it should be materialized. It is broadcast if it has at
    most ``BROADCAST_ROWS`` rows; otherwise a salted join spreads hot keys across tasks.
    If ``join_keys`` is empty, the single lookup row is added as literal columns.
    """
    if not join_keys:
        lookup_row = lookup.first()
        return rows.withColumns(
            {
                field.name: lit(lookup_row[field.name]).cast(field.dataType)
                for field in lookup.schema
            }
        )
    if (lookup.count() if lookup_count is None else lookup_count) <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(join_keys))
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *rows.columns), lit(SALT_BUCKETS))
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), lit(SALT_BUCKETS - 1)))
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*join_keys, "_salt"]).drop(
        "_salt"
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by`` values.

    This uses an aggregation, so hot keys are partially reduced before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    )
    return latest.select(*key, "_newest.*").select(rows.columns)


def has_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key occurs more than once."""
    return not rows.groupBy(*key).count().where("count > 1").isEmpty()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
