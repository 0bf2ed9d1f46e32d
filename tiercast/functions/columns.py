"""Row-level column expressions. In double columns, null, NaN and infinite values are all treated as missing."""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tiercast.schema import (
    FOLDS,
    KEY,
    LOYALTY_LEVELS,
    MEMBERSHIP,
    TIER_LABELS,
    TIER_PERCENTILES,
)

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def is_finite(column: ColumnLike) -> Column:
    """Check that a value is finite.

    Spark orders NaN above infinity, so the two comparisons also exclude NaN, and they support Parquet filter pushdown.
    """
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def is_positive(column: ColumnLike) -> Column:
    value = as_column(column)
    return (value > 0) & (value < math.inf)


def finite_or_null(column: ColumnLike) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(column).cast("double")
    return when(F.abs(value) < math.inf, value)


def category_code(column: str, levels: Sequence[tuple[str, int]]) -> Column:
    """Map each category level to its numeric code. Unknown levels map to null."""
    conditions, codes = zip(
        *[(col(column) == level, float(code)) for level, code in levels]
    )
    return first_matching_label(conditions, [*codes, None])


def loyalty(levels: Sequence[tuple[str, int]] = LOYALTY_LEVELS) -> Column:
    """Encode loyalty membership as 0 or 1."""
    return category_code(MEMBERSHIP, levels)


def integer_division(dividend: ColumnLike, divisor: Column | int) -> Column:
    return call_function(
        "div", as_column(dividend).cast("long"), lit(divisor).cast("long")
    )


def ceil_division(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers and round up, without converting to floating point."""
    return integer_division(dividend + divisor - 1, divisor)


def top_decile_size(row_count: ColumnLike) -> Column:
    return greatest(lit(1), integer_division(row_count, 10))


def seeded_hash(seed: int, *columns: ColumnLike) -> Column:
    """Return a pseudo-random value per row that is stable across row order, partitioning and task retries."""
    return xxhash64(lit(seed), *columns)


def id_fold(n_folds: int = FOLDS) -> Column:
    """Assign a zero-based fold by customer id. All non-stratified jobs use this assignment."""
    return pmod(KEY, lit(n_folds)).cast("int")


def rank_bucket(rank: ColumnLike, row_count: ColumnLike, n_buckets: int = 10) -> Column:
    """Map a rank to its equal-frequency bucket, both one-based. Unlike ``ntile``, edges interpolate between ranks."""
    rank_range = greatest(as_column(row_count) - 1, lit(1))
    return greatest(
        lit(1), ceil_division((as_column(rank) - 1) * n_buckets, rank_range)
    ).cast("int")


def first_matching_label(conditions: Sequence[Column], labels: Sequence) -> Column:
    """Return the label of the first true condition. ``labels`` has one extra final entry, used as the default."""
    first, *rest = zip(conditions, labels)
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first)).otherwise(
        labels[-1]
    )


def tier_by_rank(
    rank: ColumnLike,
    row_count: ColumnLike,
    percentiles: Sequence[float] = TIER_PERCENTILES,
    labels: Sequence[str] = TIER_LABELS,
) -> Column:
    """Assign a tier from an ascending rank among ``row_count`` customers."""
    scaled_rank = (as_column(rank) - 1) * 100
    rank_range = as_column(row_count) - 1
    return first_matching_label(
        [scaled_rank <= rank_range * percentile for percentile in percentiles], labels
    )


def tier_by_thresholds(
    value: ColumnLike, thresholds: Sequence[float], labels: Sequence = TIER_LABELS
) -> Column:
    """Assign a tier using fixed thresholds. A value equal to a threshold falls in the lower tier."""
    return first_matching_label(
        [as_column(value) <= threshold for threshold in thresholds], labels
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in order. The array is empty, never null, if none match."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def unpivot_columns(
    columns: Mapping[object, ColumnLike],
    name: str = "column_name",
    value: str = "value",
) -> Column:
    """Unpivot the given columns into one ``(name, value)`` row each."""
    pairs = [
        struct(lit(key).alias(name), as_column(column).alias(value))
        for key, column in columns.items()
    ]
    return inline(array(*pairs))
