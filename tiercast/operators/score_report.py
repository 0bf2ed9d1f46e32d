"""Scoring run reports: predicted value summary, tier breakdown and top customers by value.

Scored rows need only a finite ``predicted_clv`` and its ``tier``. Results are computed separately for each group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from tiercast.operators.quantiles import summarize
from tiercast.schema import PREDICTED


def summarize_scores(
    scored: DataFrame, tiers: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Return the customer count, the median, mean and total predicted value, and each tier's count and value share.

    Rows without a prediction are counted as ``unscored``.
    """
    value = col(PREDICTED)
    tier_values = [when(col("tier") == tier, value) for tier in tiers]
    shares = [
        coalesce(try_divide(F.sum(tier_value), F.sum(value)), lit(0.0))
        for tier_value in tier_values
    ]
    metrics = {
        "mean_predicted": avg(value),
        "total_predicted": coalesce(F.sum(value), lit(0.0)),
        "tier_customers": array(*map(count, tier_values)),
        "tier_value_shares": array(*shares),
    }
    aggregates = [
        count_if(value.isNull()).alias("unscored"),
        *(expr.alias(name) for name, expr in metrics.items()),
    ]
    summary = summarize(
        scored, PREDICTED, groups, {"median_predicted": 0.5}, aggregates
    )
    return summary.select(
        *groups, col("n").alias("customers"), "unscored", "median_predicted", *metrics
    )


def get_top_scored_rows(
    scored: DataFrame, top_n: int, groups: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` rows per group by predicted value, with their rank in ``place``.

    Ties are broken by the ``ties`` columns in ascending order. Each task keeps only its local top rows.
    """
    rank = row_number().over(
        Window.partitionBy(*groups).orderBy(desc(PREDICTED), *ties)
    )
    return (
        scored.where(col(PREDICTED).isNotNull())
        .withColumn("place", rank)
        .where(col("place") <= top_n)
    )
