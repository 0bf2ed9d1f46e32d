from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tiercast.llm import queries


@pytest.mark.parametrize(
    "job", [queries.benchmark_overlap, queries.near_duplicate_components]
)
def test_job_output_matches_duckdb_query(spark, sample_root, job):
    sf_dir = sample_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(Path(sf_dir, f"{table}.parquet")))
        expected = pa.table(connection.sql(queries.duckdb_statement(job.__name__)))
    assert_same_rows(job(spark, str(sf_dir)).toArrow(), expected)
