"""Ingestion of raw customer files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiercast.schema import DATA_COLUMNS
from tiercast.session import run_concurrently, materialize
from tiercast.sources.csv_files import (
    LAYOUT_COLUMNS,
    OK,
    bad_rows,
    parse_headers,
    parse_records,
    rejected_files,
)
from tiercast.sources.reports import Reports
from tiercast.sources.tables import read_table


def ingest_lines(lines: DataFrame, reports: Reports) -> DataFrame:
    """Validate training CSV lines and write typed rows, bad rows and rejected files to separate tables."""
    headers = parse_headers(lines, DATA_COLUMNS)
    records = materialize(
        parse_records(lines, headers, DATA_COLUMNS).drop(*LAYOUT_COLUMNS)
    )
    valid_records = records.where(col("status") == OK).select(
        "file_name", "line_no", *DATA_COLUMNS
    )
    run_concurrently(
        lines.sparkSession,
        lambda: reports.table("customers", valid_records),
        lambda: reports.table("bad_rows", bad_rows(records)),
        lambda: reports.table("rejected_files", rejected_files(headers)),
    )
    return records.select(
        "file_name", "line_no", "status", "missing_columns", *DATA_COLUMNS
    )


def ingest_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded training files, parsing each according to its own header.

    Returns one row per non-empty line after the header. A file missing a required column is rejected entirely. Lines
    with malformed quoting, the wrong field count or an unparseable number are marked as bad rows. Data columns are
    populated only for rows with status ``OK``.
    """
    return ingest_lines(
        read_table(spark, data_dir, "upload_lines"),
        Reports(spark, "ingest_customer_files", output_dir),
    )
