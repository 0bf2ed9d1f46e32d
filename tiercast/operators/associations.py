"""Exact Spearman correlations between many columns and one pre-ranked outcome.

Ranking a column shuffles one record per row. Ties share a rank, so low-cardinality columns are instead pre-aggregated
by value before the shuffle. Approximate distinct counts only select which columns to pre-aggregate; they never affect
the result.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from tiercast.functions.aggregates import correlation
from tiercast.functions.columns import unpivot_columns
from tiercast.operators.ranking import RANKED_PER_TASK, with_ranks, with_running_totals
from tiercast.schema import KEY
from tiercast.session import materialize, get_shuffle_partitions, spread

# Maximum total distinct values across pre-aggregated columns. A single task may receive all of them, and an
# aggregated record is larger than an unpivoted one.
POOLED_VALUES = RANKED_PER_TASK * 3 // 4

# Ranking columns of different scales together skews partitions, so batch them only while tasks have spare capacity.
CELLS_PER_TASK = RANKED_PER_TASK // 2

# Aggregated records are shuffled three times and unpivoted ones once, so pre-aggregation only pays off with at least
# three rows per distinct value.
_ROWS_PER_VALUE = 3


def _select_low_cardinality_columns(
    size: int, distinct_counts: Sequence[int]
) -> list[int]:
    """Return the indices of the columns to pre-aggregate.

    Columns are selected lowest cardinality first, up to ``POOLED_VALUES`` distinct values in total.
    """
    candidates = sorted(
        (count, idx)
        for idx, count in enumerate(distinct_counts)
        if 0 < count * _ROWS_PER_VALUE <= size
    )
    totals = accumulate(count for count, _ in candidates)
    return sorted(
        idx for (_, idx), total in zip(candidates, totals) if total <= POOLED_VALUES
    )


def _associations_from_cells(
    rows: DataFrame, columns: Mapping[int, Column], rank: str
) -> DataFrame:
    unpivoted_df = rows.select(KEY, rank, unpivot_columns(columns, "position"))
    return (
        with_ranks(unpivoted_df, ["value"], ["position"])
        .groupBy("position")
        .agg(
            avg((col("value") == 0).cast("int")).alias("share_zero"),
            correlation("value_rank_avg", rank).alias("spearman"),
        )
    )


def _associations_from_pools(
    rows: DataFrame,
    columns: Mapping[int, Column],
    rank: str,
    size: int,
    rank_std: float,
) -> DataFrame:
    """Compute associations by pre-aggregating equal values. Ranks are centered to have zero mean."""
    mean_rank = (size + 1) / 2
    tie_count = col("members")
    value_rank = col("own_rank")
    grouped_df = (
        rows.select(rank, unpivot_columns(columns, "position"))
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("members"),
            F.sum(col(rank) - mean_rank).alias("outcome_ranks"),
        )
    )
    cumulative_df = with_running_totals(
        spread(grouped_df, "value"), "value", {"last_tie": "members"}, ["position"]
    )
    ranked_df = cumulative_df.withColumn(
        "own_rank", col("last_tie") - (tie_count - 1) / 2 - mean_rank
    )
    covariance = F.sum(value_rank * col("outcome_ranks")) / size
    value_rank_std = sqrt(F.sum(tie_count * value_rank * value_rank) / size)
    return ranked_df.groupBy("position").agg(
        (F.sum(when(col("value") == 0, tie_count).otherwise(0)) / size).alias(
            "share_zero"
        ),
        try_divide(covariance, value_rank_std * rank_std).alias("spearman"),
    )


def rank_associations(
    rows: DataFrame, columns: Sequence[Column], rank: str
) -> dict[int, tuple]:
    """Return each column's fraction of zeros and Spearman correlation with the outcome, keyed by column index.

    ``columns`` must contain finite doubles. ``rank`` names the column holding the outcome's average rank within
    ``rows``. Empty input produces an empty result.
    """
    rows = materialize(rows)
    # Adding zero normalizes -0.0 to 0.0.
    columns = [column + 0.0 for column in columns]
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(xxhash64(column))) for column in columns
    ]
    size, rank_std, *distinct_counts = rows.agg(
        F.count("*"), stddev_pop(rank), *estimates
    ).first()
    low_cardinality = {
        idx: columns[idx]
        for idx in _select_low_cardinality_columns(size, distinct_counts)
    }
    remaining = [
        (idx, column)
        for idx, column in enumerate(columns)
        if idx not in low_cardinality
    ]
    batch_size = max(
        1, get_shuffle_partitions(rows.sparkSession) * CELLS_PER_TASK // max(size, 1)
    )
    parts = [
        _associations_from_cells(rows, dict(remaining[i : i + batch_size]), rank)
        for i in range(0, len(remaining), batch_size)
    ]
    if low_cardinality:
        parts.append(
            _associations_from_pools(rows, low_cardinality, rank, size, rank_std)
        )
    return {
        row.position: (row.share_zero, row.spearman)
        for part in parts
        for row in part.collect()
    }
