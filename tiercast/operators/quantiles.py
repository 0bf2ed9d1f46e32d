"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here a first pass brackets each
quantile with a sketch. A second pass counts each distinct value inside the brackets and pre-aggregates all others,
before the shuffle, into one count per gap. The exact order statistics are then computed from that small histogram.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tiercast.functions.columns import top_decile_size
from tiercast.operators.joins import join_lookup
from tiercast.operators.ranking import with_running_totals
from tiercast.session import materialize

# The sketch's relative rank error is at most 1/_ACCURACY; a bracket extends five times as far on each side.
_ACCURACY = 2_000
_BRACKET_MARGIN = 5 / _ACCURACY

# Above this many bracketed rows, a group's running totals are distributed across tasks.
WINDOW_ROWS = 2_000_000


def _gap_key(value: str, num_brackets: int) -> Column:
    """Return the index of the gap between brackets that contains the value, or null if it must not be binned."""
    branches = (
        f"WHEN `{value}` < _bounds[{2 * index}] THEN {index} WHEN `{value}` <= _bounds[{2 * index + 1}] THEN NULL"
        for index in range(num_brackets)
    )
    return expr(
        f"CASE WHEN n <= {_ACCURACY} THEN NULL {' '.join(branches)} ELSE {num_brackets} END"
    )


def _order_statistic_sql(offset: str) -> str:
    """Build SQL for the value at zero-based rank ``offset``. The query fails if a sketch violates its error bound."""
    value_sql = "if(_gap IS NULL, _value, raise_error('a quantile missed its bracket'))"
    return f"min(CASE WHEN _upto - _rows <= {offset} AND {offset} < _upto THEN {value_sql} END)"


def _quantile(level: float) -> Column:
    """Build an interpolated quantile. Positions use integer arithmetic, so a quantile that falls on a value is exact."""
    numerator, denominator = Fraction(level).limit_denominator(10**6).as_integer_ratio()
    lower = _order_statistic_sql(f"(n - 1) * {numerator} div {denominator}")
    upper = _order_statistic_sql(
        f"((n - 1) * {numerator} + {denominator - 1}) div {denominator}"
    )
    return expr(
        f"{lower} + ({upper} - {lower}) * ((max(n) - 1) * {numerator} % {denominator} / {denominator})"
    )


def _top_decile_share() -> Column:
    top_rows = least(col("_rows"), col("_upto") - col("n") + top_decile_size("n"))
    return try_divide(
        F.sum(when(top_rows > 0, col("_sum") * (top_rows / col("_rows")))),
        F.sum("_sum"),
    )


def summarize(
    rows: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    quantiles: Mapping[str, float] | None = None,
    aggregates: Sequence[Column] = (),
    top_decile_share: bool = False,
) -> DataFrame:
    """Return one row per group with the non-null count ``n``, the ``aggregates``, and the named exact ``quantiles``.

    ``value`` must be finite or null, and ``groups`` must be non-null. Quantiles are interpolated linearly.
    ``top_decile_share`` adds the share of the total contributed by the top 10% of values.
    """
    quantiles = quantiles or {}
    levels = sorted({*quantiles.values(), *([0.9] if top_decile_share else [])})
    bracket_levels = [
        min(1.0, max(0.0, level + sign * _BRACKET_MARGIN))
        for level in levels
        for sign in (-1, 1)
    ]
    summary = materialize(
        rows.groupBy(*groups).agg(
            count(value).alias("n"),
            percentile_approx(value, bracket_levels, _ACCURACY).alias("_bounds"),
            *aggregates,
        )
    )
    group_count, max_group_size = summary.agg(
        count("*"), coalesce(F.max("n"), lit(0))
    ).first()
    histogram = (
        join_lookup(
            rows.select(*groups, value),
            summary.select(*groups, "n", "_bounds"),
            groups,
            group_count,
        )
        .withColumn("_gap", _gap_key(value, len(levels)))
        .groupBy(
            *groups, "n", "_gap", when(col("_gap").isNull(), col(value)).alias("_apart")
        )
        .agg(
            F.min(value).alias("_value"),
            count(value).alias("_rows"),
            F.sum(value).alias("_sum"),
        )
    )
    if max_group_size * 2 * _BRACKET_MARGIN * len(levels) > WINDOW_ROWS:
        with_sort_key = histogram.withColumn("_order", coalesce("_value", lit(0.0)))
        histogram = with_running_totals(
            with_sort_key, "_order", {"_upto": "_rows"}, groups
        )
    else:
        histogram = histogram.withColumn(
            "_upto", F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_value"))
        )

    agg_exprs = [_quantile(level).alias(name) for name, level in quantiles.items()]
    if top_decile_share:
        agg_exprs.append(_top_decile_share().alias("top_decile_share"))
    return join_lookup(
        histogram.groupBy(*groups).agg(*agg_exprs),
        summary.drop("_bounds"),
        groups,
        group_count,
    )


def quantile_values(
    rows: DataFrame, value: str, levels: Sequence[float]
) -> list[float]:
    """Return the interpolated quantiles of one column, or an empty list if it has no non-null values."""
    quantiles = {f"q{index}": level for index, level in enumerate(levels)}
    summary = summarize(rows, value, quantiles=quantiles).first()
    return [summary[name] for name in quantiles] if summary["n"] else []
