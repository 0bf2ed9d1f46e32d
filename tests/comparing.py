"""Helpers for comparing result tables, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tiercast.sources.tables import SCHEMAS


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table)
        return pa.table(connection.sql(sql))


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [
            str(value) for value in row if not isinstance(value, (float, list))
        ],
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} should be {expected_row}"
