"""Skew-aware joins for corpus tables, where one key may account for a third of the rows and both sides may be large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tiercast.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from tiercast.session import get_shuffle_partitions, materialize_as_parquet

BROADCAST_ROWS_SETTING = "spark.tiercast.llm.broadcastRows"

_BROADCAST_ROWS = 200_000
_ROWS_PER_SALT = 128
_HOT_KEYS_PER_TASK = 4


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame is within the broadcast row limit."""
    return df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
):
    """Join ``df`` to ``lookup_df``, which has one row per ``join_key``, salting hot keys to spread them across tasks.

    Only a few keys per task are salted, which bounds the size of the hot key broadcast. Any other key has fewer rows
    than an average partition. ``sizes`` optionally provides precomputed row counts, as the join key and ``count``.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sizes = df.groupBy(join_key).count() if sizes is None else sizes
    hot_keys_df = (
        sizes.where(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), join_key)
        .limit(_HOT_KEYS_PER_TASK * num_partitions)
    )
    hot_keys_df = broadcast(
        hot_keys_df.select(
            join_key,
            least(ceil(col("count") / _ROWS_PER_SALT), lit(num_partitions)).alias(
                "_salt"
            ),
        )
    )
    num_salts = coalesce("_salt", lit(1))
    hashable_cols = [
        df[i]
        for i, (_, dtype) in enumerate(df.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed_df = df.withColumn("_draw", xxhash64(*hashable_cols))
    salted_df = (
        hashed_df.join(hot_keys_df, join_key, "left")
        .withColumn("_salt", pmod("_draw", num_salts))
        .drop("_draw")
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )


def join_broadcast_or_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
):
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise fall back to ``join_salted``.

    ``lookup_df`` should be narrow and materialized, because its size is checked by counting its rows.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    return join_salted(df, lookup_df, join_key, how, sizes)


def row_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null IDs. Sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def anti_join_on_row_key(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in the ``row`` column of ``excluded_df``."""
    key_counts_df = materialize_as_parquet(excluded_df.groupBy("row").count())
    return unpack_passthrough_columns(
        join_broadcast_or_salted(
            pack_passthrough_columns(docs_df, row=row_key()),
            key_counts_df.select("row"),
            "row",
            "left_anti",
            sizes=key_counts_df,
        )
    )
