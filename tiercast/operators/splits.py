"""Train/test splits, folds and permutations.

All randomness comes from a seeded hash of the customer id, so results are deterministic regardless of input order,
partitioning or retries. Split sizes are exact rather than approximate.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    first,
    greatest,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from tiercast.functions.columns import (
    ceil_division,
    id_fold,
    rank_bucket,
    seeded_hash,
    integer_division,
)
from tiercast.operators.comparison import over_leaderboard
from tiercast.operators.quantiles import quantile_values, summarize
from tiercast.operators.ranking import (
    GROUP_ROWS,
    RANKED_PER_TASK,
    get_range_count,
    with_random_position,
    with_ranks,
)
from tiercast.schema import FOLDS, KEY, SEED, TARGET
from tiercast.session import (
    get_bounded_partition_count,
    materialize,
    get_shuffle_partitions,
)

TRAIN, TEST = "train", "test"

# Folds have an imbalanced customer mix if their top-decile shares differ by at least this much.
TAIL_TOLERANCE = 0.15


def count_edges_below(value: Column, edges: Sequence[float]) -> Column:
    """Count the bin edges strictly below ``value``, so that equal values always fall in the same bin."""
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


def _round_robin_fold(num_folds: int) -> Column:
    return ((col("position") - 1) % num_folds + 1).cast("int")


def with_stratified_split(
    rows: DataFrame,
    test_fraction: float = 0.2,
    strata: int = 10,
    seed: int = SEED,
    target: str = TARGET,
) -> DataFrame:
    """Add ``stratum`` (the target's quantile bin) and ``split``, with the same test fraction in every stratum.

    Uses systematic sampling: rows are ordered by stratum, randomly within each, and a row goes to the test set
    whenever ``ceil(position * test_fraction)`` increases. The total test size is therefore rounded up, while each
    stratum's may be rounded up or down.
    """
    edges = sorted(
        set(
            quantile_values(rows, target, [step / strata for step in range(strata + 1)])
        )
    )
    binned = rows.withColumn(
        "stratum", greatest(lit(1), count_edges_below(col(target), edges))
    )
    fraction = Fraction(test_fraction).limit_denominator(10**4)

    def count_test_rows(position: Column) -> Column:
        return ceil_division(position * fraction.numerator, fraction.denominator)

    is_test = count_test_rows(col("position")) > count_test_rows(col("position") - 1)
    positioned = with_random_position(binned, seed, strata=["stratum"])
    return positioned.select(
        *binned.columns, when(is_test, TEST).otherwise(TRAIN).alias("split")
    )


def with_id_split(rows: DataFrame) -> DataFrame:
    """Add a ``split`` that holds out every fifth customer id, so assignments are stable across runs."""
    return rows.withColumn("split", when(id_fold() == 0, TEST).otherwise(TRAIN))


def with_folds(
    rows: DataFrame,
    num_folds: int = FOLDS,
    seed: int = SEED,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most one, both overall and within each stratum."""
    return with_random_position(rows, seed, strata=strata).select(
        *rows.columns, _round_robin_fold(num_folds).alias("fold")
    )


def with_target_stratified_folds(
    rows: DataFrame, num_folds: int = FOLDS, seed: int = SEED, target: str = TARGET
) -> DataFrame:
    """Add ``stratum`` (the target's rank decile, coarser at low cardinality) and a ``fold`` stratified by it."""
    num_distinct = rows.select(target).distinct().count()
    stratum = rank_bucket(
        f"{target}_rank", GROUP_ROWS, min(10, max(2, num_distinct // num_folds))
    )
    binned = with_ranks(rows, [target]).select(*rows.columns, stratum.alias("stratum"))
    return with_folds(binned, num_folds, seed, ["stratum"])


def _repeated_positions(rows: DataFrame, num_repeats: int, seed: int) -> DataFrame:
    replicated = rows.withColumn(
        "repeat_no", explode(sequence(lit(1), lit(num_repeats)))
    )
    return with_random_position(replicated, seed, groups=["repeat_no"])


def repeated_folds(
    rows: DataFrame, num_repeats: int = 3, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each row once per ``repeat_no``, with an independent k-fold assignment in ``fold`` for each repeat."""
    return _repeated_positions(rows, num_repeats, seed).select(
        *rows.columns, "repeat_no", _round_robin_fold(num_folds).alias("fold")
    )


def shuffle_splits(
    rows: DataFrame,
    num_repeats: int = FOLDS,
    holdout_divisor: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row once per ``repeat_no``, with a new random holdout set for each repeat.

    ``fold`` is 1 for ``1 / holdout_divisor`` of the rows, rounded up, and 0 for the rest.
    """
    is_holdout = col("position") <= ceil_division(col(GROUP_ROWS), holdout_divisor)
    return _repeated_positions(rows, num_repeats, seed).select(
        *rows.columns, "repeat_no", is_holdout.cast("int").alias("fold")
    )


def with_time_folds(
    rows: DataFrame, time_col: str, key: str = KEY, num_folds: int = FOLDS
) -> DataFrame:
    """Add a time-series ``fold``, ordered by the numeric ``time_col``.

    The latest rows form equal-sized consecutive folds 1 to ``num_folds``; earlier rows get fold 0. Each fold
    validates a model trained on all lower-numbered folds.
    """
    fold_size = integer_division(GROUP_ROWS, num_folds + 1)
    validation_rank = col(f"{time_col}_rank") - (
        col(GROUP_ROWS) - num_folds * fold_size
    )
    fold = when(
        validation_rank > 0, ceil_division(validation_rank, fold_size)
    ).otherwise(0)
    return with_ranks(rows, [time_col], tiebreak=key).select(
        *rows.columns, fold.cast("int").alias("fold")
    )


def with_permuted_columns(
    rows: DataFrame, columns: Sequence[str], num_repeats: int = 1, seed: int = SEED
) -> DataFrame:
    """Return each row once per ``repeat_no``, with ``permuted_<column>`` taken from a uniform permutation of all rows.

    Each receiver row has a fixed random position and takes its values from the donor row at that position in each
    repeat. A donor hash range covers nearly the same positions in every repeat, so receivers are co-partitioned with
    the matching ranges and the replicated rows are shuffled only once.
    """
    spark, num_rows = rows.sparkSession, rows.count()
    num_tasks = get_bounded_partition_count(
        spark, num_rows * num_repeats, RANKED_PER_TASK
    ) or get_shuffle_partitions(spark)
    range_bits = get_range_count(rows, num_tasks).bit_length()
    row_hash = seeded_hash(seed, "repeat_no", KEY)
    donors = (
        rows.select(KEY, *[col(name).alias(f"permuted_{name}") for name in columns])
        .withColumn("repeat_no", explode(sequence(lit(1), lit(num_repeats))))
        .withColumn("_range", shiftright(row_hash, 64 - range_bits).cast("int"))
    )
    partition_cols = ["_range", "repeat_no"]
    end = F.sum("count").over(Window.partitionBy("repeat_no").orderBy("_range"))
    counts = donors.groupBy(partition_cols).count()
    offsets = materialize(
        counts.select(
            *partition_cols, (end - col("count")).alias("_before"), end.alias("_last")
        )
    )

    def get_bucket(position_col: str) -> Column:
        return integer_division(position_col, (num_rows >> range_bits) + 1)

    range_bounds = offsets.groupBy("_range").agg(
        (F.min("_before") + 1).alias("_first"), F.max("_last").alias("_last")
    )
    range_bounds = range_bounds.withColumn(
        "_stretch", explode(sequence(get_bucket("_first"), get_bucket("_last")))
    )
    receiver_struct = struct(*rows.drop("position", GROUP_ROWS).columns).alias(
        "_receiver"
    )
    receivers = (
        with_random_position(rows, seed)
        .select("position", get_bucket("position").alias("_stretch"), receiver_struct)
        .join(broadcast(range_bounds), "_stretch")
        .where(col("position").between(col("_first"), col("_last")))
        .select("_range", "position", "_receiver")
    )
    combined = donors.unionByName(receivers, allowMissingColumns=True).repartition(
        num_tasks, "_range"
    )
    donor_position = col("_before") + row_number().over(
        Window.partitionBy(partition_cols).orderBy(row_hash, KEY)
    )
    paired = (
        combined.join(broadcast(offsets), partition_cols, "left")
        .withColumn("position", coalesce("position", donor_position))
        .withColumn(
            "_receiver",
            first("_receiver", ignorenulls=True).over(
                Window.partitionBy("_range", "position")
            ),
        )
        .where(col("repeat_no").isNotNull())
    )
    return paired.select(
        "repeat_no", *[f"permuted_{name}" for name in columns], "_receiver.*"
    )


def majority_shares(rows: DataFrame, label: str) -> DataFrame:
    """Return the labelled row count and majority class share for each ``fold``."""
    counts = rows.where(col(label).isNotNull()).groupBy("fold", label).count()
    return counts.groupBy("fold").agg(
        F.sum("count").alias("val_rows"),
        (F.max("count") / F.sum("count")).alias("majority_share"),
    )


def value_shares(rows: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the row count, median value and top decile's share of total value for each ``fold``."""
    fold_stats = summarize(
        rows, target, ["fold"], {"median_value": 0.5}, top_decile_share=True
    )
    spread = over_leaderboard(F.max("top_decile_share")) - over_leaderboard(
        F.min("top_decile_share")
    )
    return fold_stats.withColumnRenamed("n", "val_rows").withColumn(
        "tail_balanced", spread < TAIL_TOLERANCE
    )


def with_fold_sizes(fold_stats: DataFrame) -> DataFrame:
    """Add ``train_rows`` and a ``sizes_even`` flag to a table with ``val_rows`` per fold."""
    return fold_stats.withColumns(
        {
            "train_rows": over_leaderboard(F.sum("val_rows")) - col("val_rows"),
            "sizes_even": over_leaderboard(F.max("val_rows"))
            - over_leaderboard(F.min("val_rows"))
            <= 1,
        }
    )
