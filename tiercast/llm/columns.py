"""Column helpers that prevent name collisions between a caller's columns and an operator's working columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct, transform

PASSTHROUGH_COLUMN = "carried"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def pack_passthrough_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into one struct to avoid name collisions, and add ``working_cols`` alongside it."""
    return df.select(
        struct("*").alias(PASSTHROUGH_COLUMN),
        *[col.alias(name) for name, col in working_cols.items()]
    )


def unpack_passthrough_columns(df: DataFrame, *new_cols: str) -> DataFrame:
    """Undo ``pack_passthrough_columns`` and append the columns or fields ``new_cols``, replacing same-named columns."""
    new_names = {name.lower() for name in df.select(*new_cols).columns}
    passthrough_names = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in new_names
    ]
    return df.select(
        *[F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough_names],
        *new_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing same-named columns."""
    return unpack_passthrough_columns(
        pack_passthrough_columns(df, fields=struct_col), "fields.*"
    )
