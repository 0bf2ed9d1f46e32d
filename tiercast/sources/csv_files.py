"""Parse raw customer CSV files using each file's own header.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. This module instead reads
files as a table of lines ``(file_name, line_no, line_text)``, joins each line to its file's header, and splits and
validates it with regular expressions in the JVM. Multiline records are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    row_number,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from tiercast.functions.columns import all_of
from tiercast.operators.joins import join_lookup
from tiercast.schema import MEMBERSHIP
from tiercast.session import materialize

OK = "ok"
BAD_ROW = "bad_row"
REJECTED_FILE = "rejected_file"
LAYOUT_COLUMNS = ("fields", "positions", "others")
MAX_EXTRA_COLUMNS = 500

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, numbering the lines of large files in parallel."""
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = blocks.select(
        "file_name", "block", (cumulative_lines - col("last")).alias("offset")
    )
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name",
        (col("serial") + col("offset")).cast("int").alias("line_no"),
        "line_text",
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_QUOTING_PATTERN), transform(quoted_fields, unquote)
    )


def parse_headers(
    lines: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return one row per file with its ``missing_columns`` (null if there are none) and its layout.

    The layout consists of ``width`` (the column count), ``positions`` (the first index of each required and optional
    column) and ``others`` (the names and indices of any extra columns).
    """
    first_line = when(col("line_no") == 1, col("line_text")).alias("first_line")
    by_file = lines.select("file_name", first_line).distinct().groupBy("file_name")
    known_cols = (*required, *optional)
    missing_cols = array_except(lit(sorted(required)), coalesce("header", array()))
    entries = transform(
        "header",
        lambda name, index: struct(name.alias("name"), index.alias("position")),
    )
    positions = [
        (array_position("header", name) - 1).cast("int").alias(name)
        for name in known_cols
    ]
    return materialize(
        by_file.agg(_fields(F.max("first_line")).alias("header")).select(
            "file_name",
            nullif(array_join(missing_cols, ","), lit("")).alias("missing_columns"),
            size("header").alias("width"),
            struct(positions).alias("positions"),
            F.filter(entries, lambda entry: ~entry["name"].isin(*known_cols)).alias(
                "others"
            ),
        )
    )


def get_field(name: str) -> Column:
    """Return a parsed record's raw value for a required or optional column, or null if its file lacks the column."""
    return get("fields", col("positions")[name])


def extra_columns(
    headers: DataFrame, reserved: Sequence[str], limit: int = MAX_EXTRA_COLUMNS
) -> dict[str, Column]:
    """Map each extra column name in the accepted files to an expression for its raw value in a parsed record.

    Duplicate or ``reserved`` names (case-insensitive) are suffixed with underscores. Only the ``limit`` most common
    columns are returned individually; the remaining fields are stored as JSON in ``other_fields``.
    """
    entries = headers.where(col("missing_columns").isNull()).select(
        "file_name", inline("others")
    )
    occurrence = (
        row_number().over(Window.partitionBy("file_name", "name").orderBy("position"))
        - 1
    )
    column_counts = (
        entries.withColumn("turn", occurrence).groupBy("name", "turn").count()
    )
    top_columns = column_counts.orderBy("turn", desc("count"), "name").take(limit + 1)

    def get_position(name: str, occurrence: int) -> Column:
        return get(F.filter("others", lambda entry: entry["name"] == name), occurrence)[
            "position"
        ]

    def to_named_field(entry: Column) -> Column:
        return struct(
            entry["name"].alias("name"), get("fields", entry["position"]).alias("text")
        )

    positions = [
        get_position(name, occurrence) for name, occurrence, _ in top_columns[:limit]
    ]
    named_exprs = [
        (row.name, get("fields", position))
        for row, position in zip(top_columns, positions)
    ]
    if len(top_columns) > limit:
        selected_positions = array_compact(array(*positions))
        overflow = F.filter(
            "others",
            lambda entry: ~array_contains(selected_positions, entry["position"]),
        )
        named_exprs.append(
            (
                "other_fields",
                when(size(overflow) > 0, to_json(transform(overflow, to_named_field))),
            )
        )
    columns = {}
    for name, expr in named_exprs:
        while not name or name.lower() in map(str.lower, [*reserved, *columns]):
            name += "_"
        columns[name] = expr
    return columns


def parse_records(
    lines: DataFrame, headers: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Parse each non-empty line after the header into a row with its ``status``, rejection ``reason`` and values.

    The ``required`` columns hold typed values if the status is ok. Otherwise they are null and ``line_text`` retains
    the raw line. ``LAYOUT_COLUMNS`` are included for use by ``get_field`` and ``extra_columns``.
    """
    data_lines = lines.where((col("line_no") > 1) & (col("line_text") != ""))
    records = (
        join_lookup(data_lines, headers, ["file_name"])
        .withColumn("fields", _fields(col("line_text")))
        .withColumns({name: get_field(name) for name in required})
        .withColumns(
            {name: when(~col(name).isin(*NULL_TOKENS), col(name)) for name in required}
        )
    )
    numeric_cols = [name for name in required if name != MEMBERSHIP]
    has_valid_numbers = all_of(
        col(name).isNull() | col(name).rlike(_DECIMAL_PATTERN) for name in numeric_cols
    )
    is_file_rejected = col("missing_columns").isNotNull()
    reason = (
        when(is_file_rejected, "required columns are absent")
        .when(col("fields").isNull(), "broken quoting")
        .when(size("fields") != col("width"), "wrong number of fields")
        .when(~has_valid_numbers, "unreadable number")
    )
    is_valid = col("reason").isNull()
    values = {
        name: col(name).try_cast("double") if name in numeric_cols else col(name)
        for name in required
    }
    return records.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        when(is_valid, OK)
        .when(is_file_rejected, REJECTED_FILE)
        .otherwise(BAD_ROW)
        .alias("status"),
        "missing_columns",
        *[when(is_valid, value).alias(name) for name, value in values.items()],
        "reason",
        when(~is_valid, col("line_text")).alias("line_text"),
        *LAYOUT_COLUMNS,
    )


def rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files that lack required columns, with the missing column names."""
    return headers.where(col("missing_columns").isNotNull()).select(
        "file_name", "missing_columns"
    )


def bad_rows(records: DataFrame) -> DataFrame:
    """Return the malformed lines of accepted files, with their raw text and rejection reason."""
    return records.where(col("status") == BAD_ROW).select(
        "file_name", "line_no", "reason", "line_text"
    )
