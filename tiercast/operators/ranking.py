"""Exact ranks and running totals without sorting an entire group in a single task.

A bounded sample provides boundaries that split the values into ranges of similar size. Rows are sorted within each
range, and local positions are converted to global ones by adding the row counts of the preceding ranges. The sample
affects only load balancing, never the result.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, shiftright, when

from tiercast.functions.columns import seeded_hash, integer_division
from tiercast.schema import KEY, SEED
from tiercast.session import (
    get_bounded_partition_count,
    materialize,
    get_shuffle_partitions,
)

GROUP_ROWS = "group_rows"
RANKED_PER_TASK = 1_000_000

_RANGES_PER_TASK = 4
_MAX_RANGES = 32_768
_SAMPLE_PER_RANGE = 16


def get_range_count(rows: DataFrame, num_tasks: int | None = None) -> int:
    """Return the number of ranges needed to balance ``num_tasks`` tasks (default: the shuffle partition count)."""
    return min(
        _RANGES_PER_TASK * (num_tasks or get_shuffle_partitions(rows.sparkSession)),
        _MAX_RANGES,
    )


def _sample_range_boundaries(
    rows: DataFrame, size: int, columns: Sequence[str]
) -> list[dict[float, int]]:
    """Return ascending boundaries per column, each mapped to the number of ranges that its rows would fill."""
    num_ranges = get_range_count(
        rows, get_bounded_partition_count(rows.sparkSession, size, RANKED_PER_TASK)
    )
    fraction = min(1.0, _SAMPLE_PER_RANGE * num_ranges / max(size, 1))
    sample = rows.select(*columns).sample(fraction, SEED).collect() or [
        [0] * len(columns)
    ]

    def compute_boundaries(values: Sequence) -> dict[float, int]:
        ordered = sorted(float(value) + 0.0 for value in values)
        counts = Counter(
            ordered[step * len(ordered) // num_ranges] for step in range(1, num_ranges)
        )
        return {
            bound: count
            for bound, count in counts.items()
            if math.nextafter(bound, math.inf) not in counts
        }

    return list(map(compute_boundaries, zip(*sample)))


def _with_range_id(
    rows: DataFrame, column: str, splits: Sequence[float], name: str
) -> DataFrame:
    # Import lazily: every Python task loads this module, and importing pyspark.ml takes seconds.
    from pyspark.ml.feature import Bucketizer

    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=column, outputCol=name
    )
    return bucketizer.transform(rows).withColumn(name, col(name).cast("int"))


def _before(size: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(size).over(preceding_window), lit(0))


def _rank_column(
    rows: DataFrame,
    value: str,
    groups: Sequence[str],
    tiebreak: str,
    sizes: DataFrame,
    num_partitions: int | None,
) -> DataFrame:
    """Add the rank columns for ``value``. ``sizes`` holds the same rows before any shuffle and is cheaper to count."""
    range_col = f"_{value}_range"
    slice_col = f"_{value}_slice"
    partition_cols = [*groups, range_col, slice_col]
    group_window = Window.partitionBy(*groups)
    range_window = Window.partitionBy(*groups, range_col)
    offsets = (
        sizes.groupBy(*partition_cols)
        .agg(F.count("*").alias("_rows"))
        .select(
            *partition_cols,
            _before("_rows", group_window.orderBy(range_col, slice_col)).alias(
                "_before_cell"
            ),
            F.sum("_rows").over(range_window).alias("_range_rows"),
            F.sum("_rows").over(group_window).alias(GROUP_ROWS),
        )
        .withColumn("_before_range", F.min("_before_cell").over(range_window))
    )
    if num_partitions:
        rows, offsets = (
            df.repartition(num_partitions, *partition_cols) for df in (rows, offsets)
        )
    window = Window.partitionBy(*partition_cols)
    local_ranks = rows.drop(GROUP_ROWS).withColumn(
        "_row", row_number().over(window.orderBy(value, tiebreak))
    )
    local_ranks = local_ranks.withColumns(
        {
            "_first_tie": F.rank().over(window.orderBy(value)),
            "_last_tie": F.count("*").over(window.orderBy(value)),
        }
    )
    # The join reuses the window partitioning, so the rows are shuffled only once.
    joined = local_ranks.join(offsets.hint("shuffle_hash"), partition_cols)
    is_boundary = col(range_col) % 2 == 1
    num_below = col("_before_range") + col("_first_tie") - 1
    num_ties = when(is_boundary, col("_range_rows")).otherwise(
        col("_last_tie") - col("_first_tie") + 1
    )
    rank = col("_before_cell") + col("_row")
    ranks = {
        f"{value}_rank": rank,
        f"{value}_rank_desc": col(GROUP_ROWS) - num_ties - 2 * num_below + rank,
        f"{value}_rank_avg": num_below + (num_ties + 1) / 2,
    }
    temp_cols = (
        "_before_cell",
        "_before_range",
        "_range_rows",
        "_row",
        "_first_tie",
        "_last_tie",
    )
    return joined.withColumns(ranks).drop(range_col, slice_col, *temp_cols)


def with_ranks(
    rows: DataFrame,
    values: Sequence[str],
    groups: Sequence[str] = (),
    tiebreak: str = KEY,
) -> DataFrame:
    """Add 1-based ranks within ``groups`` for each finite numeric column in ``values``. Columns must be non-null.

    Adds ``group_rows`` and, per value, ``<value>_rank`` (ascending), ``<value>_rank_desc`` and ``<value>_rank_avg``.
    The first two break ties by ascending ``tiebreak``; the last gives tied rows their average rank.

    Each boundary value gets its own odd-numbered range, which is subdivided by ``tiebreak`` in proportion to its size.
    This prevents skew: even a constant column is distributed across all tasks.
    """
    rows = materialize(rows)
    size = rows.count()
    *value_bounds, key_bounds = _sample_range_boundaries(
        rows, size, [*values, tiebreak]
    )
    bucketed = _with_range_id(rows, tiebreak, list(key_bounds), "_key_range")
    for value, bounds in zip(values, value_bounds):
        splits = [
            edge
            for bound in bounds
            for edge in (bound, math.nextafter(bound, math.inf))
        ]
        bucketed = _with_range_id(bucketed, value, splits, f"_{value}_range")
        num_slices = expr(f"array(1, {', '.join(f'{n}, 1' for n in bounds.values())})")[
            col(f"_{value}_range")
        ]
        slice_id = integer_division(
            col("_key_range").cast("long") * num_slices, len(key_bounds) + 1
        )
        bucketed = bucketed.withColumn(f"_{value}_slice", slice_id.cast("int"))
    ranked = bucketed = bucketed.drop("_key_range")
    num_partitions = get_bounded_partition_count(
        rows.sparkSession, size, RANKED_PER_TASK
    )
    for value in values:
        ranked = _rank_column(ranked, value, groups, tiebreak, bucketed, num_partitions)
    return ranked


def with_running_totals(
    rows: DataFrame,
    order_col: str,
    totals: Mapping[str, str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each ``name: column`` entry in ``totals``.

    Values of ``order_col`` must be finite and unique within each group, as they are after grouping by that column.
    """
    rows = materialize(rows)
    (bounds,) = _sample_range_boundaries(rows, rows.count(), [order_col])
    rows = _with_range_id(rows, order_col, list(bounds), "_range")
    partition_cols = [*groups, "_range"]
    range_totals = rows.groupBy(*partition_cols).agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    group_window = Window.partitionBy(*groups).orderBy("_range")
    offsets = range_totals.select(
        *partition_cols, *[_before(name, group_window).alias(name) for name in totals]
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(column).over(window) for name, column in totals.items()
    }
    return (
        rows.join(offsets.hint("shuffle_hash"), partition_cols)
        .withColumns(running_totals)
        .drop("_range")
    )


def with_random_position(
    rows: DataFrame,
    seed: int = SEED,
    groups: Sequence[str] = (),
    strata: Sequence[str] = (),
    key: str = KEY,
) -> DataFrame:
    """Add ``position``, a seeded permutation of 1 to ``group_rows`` that differs between groups.

    With ``strata``, rows in the same stratum get consecutive positions. Rows are ordered by a hash of the unique
    ``key``. The leading bits of the hash define equal-sized ranges, so no sampling is needed.
    """
    range_bits = get_range_count(rows).bit_length()
    rows = rows.withColumn("_draw", seeded_hash(seed, *groups, key))
    rows = rows.withColumn("_range", shiftright("_draw", 64 - range_bits))
    partition_cols = [*groups, *strata, "_range"]
    group_window = Window.partitionBy(*groups)
    offsets = (
        rows.groupBy(*partition_cols)
        .agg(F.count("*").alias("_rows"))
        .select(
            *partition_cols,
            _before("_rows", group_window.orderBy(*strata, "_range")).alias("position"),
            F.sum("_rows").over(group_window).alias(GROUP_ROWS),
        )
    )
    position = col("position") + row_number().over(
        Window.partitionBy(*partition_cols).orderBy("_draw", key)
    )
    return (
        rows.join(offsets.hint("shuffle_hash"), partition_cols)
        .withColumn("position", position)
        .drop("_draw", "_range")
    )
