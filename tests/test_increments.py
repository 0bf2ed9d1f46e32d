"""Tests that incremental loads produce the same tables regardless of batching, ordering, replays or failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from tests.comparing import assert_same_rows, run_duckdb
from tiercast.jobs import load_duckdb_queries
from tiercast.models.bundle import read_live_bundle
from tiercast.operators.drift import schema_changes
from tiercast.plans.scoring import current_values, nightly_score_upsert, upsert_scores
from tiercast.schema import AOV, PURCHASE_COUNT, KEY, MissingColumnsError
from tiercast.sources import files
from tiercast.sources.arrivals import split_into_increments, iter_pending_increments
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.tables import read_table
from tiercast.streaming.customer_summary import running_summary
from tiercast.streaming.runner import (
    BYTES_PER_TRIGGER_SETTING,
    UpsertSink,
    run_available_now,
    read_stream,
    backfill_stream,
)
from tiercast.streaming.scoring import aggregate_hourly_drift, stream_scoring


def test_score_upsert_handles_late_duplicate_and_invalid_increments(
    spark, data_dir, tmp_path
):
    bundle = read_live_bundle(spark, data_dir)
    table = current_values(spark, str(tmp_path))
    earlier_df, later_df = split_into_increments(
        read_table(spark, data_dir, "scoring_batches"), 2
    )
    with pytest.raises(MissingColumnsError, match=AOV):
        upsert_scores([later_df, earlier_df.drop(AOV)], bundle, table)
    assert len(table.live_folders()) == 1
    upsert_scores([later_df, earlier_df], bundle, table)
    expected = run_duckdb(load_duckdb_queries()["nightly_score_upsert"], data_dir)
    assert_same_rows(table.read().select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("job", [nightly_score_upsert, stream_scoring])
def test_rerun_is_idempotent_and_writes_no_new_files(run, spark, data_dir, job):
    first_run = run(job)
    written_paths = set(first_run.folder.rglob("*"))
    assert_same_rows(
        job(spark, data_dir, str(first_run.folder)).toArrow(), first_run.table
    )
    assert set(first_run.folder.rglob("*")) == written_paths


def test_pending_increments_skip_processed_rows_unless_late_data_arrives(
    spark, tmp_path
):
    def consume_pending_days(*days: int) -> list[int]:
        log_df = spark.createDataFrame([[day] for day in days], "day int")
        log_df = log_df.withColumn(
            "arrived_at", expr("make_timestamp_ntz(2025, 1, day, 0, 0, 0.000001)")
        )
        increments = iter_pending_increments(
            log_df, 2, files.Journal(spark, str(tmp_path))
        )
        return sorted(
            row.day for increment_df in increments for row in increment_df.collect()
        )

    actual = [
        consume_pending_days(*days)
        for days in ((), (1, 3), (1, 3), (1, 3, 4, 5), (1, 2, 3, 4, 5), (1, 2, 3, 4, 5))
    ]
    assert actual == [[], [1, 3], [], [4, 5], [1, 2, 3, 4, 5], []]


def test_stream_reads_new_files_in_bounded_micro_batches(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(BYTES_PER_TRIGGER_SETTING, "1")
    for increment_df in split_into_increments(
        read_table(spark, data_dir, "scoring_batches"), 2
    ):
        increment_df.repartition(2).write.mode("append").parquet(str(tmp_path / "live"))
        result_df = stream_scoring(
            session, data_dir, str(tmp_path / "run"), source_dir=str(tmp_path / "live")
        )
    assert_same_rows(
        result_df.toArrow(),
        run_duckdb(load_duckdb_queries()["stream_scoring"], data_dir),
    )
    assert len(list((tmp_path / "run" / "checkpoint" / "commits").glob("[0-9]*"))) == 4


def test_keyed_table_compacts_and_ignores_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], max_folders=2)
    for version in (2, 3, 1):
        table.upsert(spark.range(4 - version).withColumn("version", lit(version)))
    spark.range(9).withColumn("version", lit(9)).write.parquet(
        str(tmp_path / "rows-never-committed")
    )
    assert len(table.live_folders()) == 1
    assert sorted(table.read().collect()) == [(0, 3), (1, 2), (2, 1)]


def test_stream_counts_lines_exactly_once_after_post_write_failure(
    spark, data_dir, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    sink = UpsertSink(spark, str(tmp_path / "summary"), [KEY])
    lines_df = read_table(spark, data_dir, "purchase_lines")
    original_upsert = KeyedTable.upsert

    def append_and_process(df) -> None:
        df.write.mode("append").parquet(landing_dir)
        run_available_now(
            sink.writer(
                running_summary(read_stream(spark, landing_dir, "purchase_lines"))
            ),
            str(tmp_path / "checkpoint"),
        )

    def upsert_then_fail(table, changes):
        original_upsert(table, changes)
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        append_and_process(
            lines_df.where((col("amount") < 0) | (col("line_id") % 2 == 0))
        )
    append_and_process(lines_df)
    expected = run_duckdb(
        load_duckdb_queries()["stream_customer_summary"], data_dir
    ).drop_columns("average_order_value")
    assert_same_rows(sink.read().where("order_count > 0").toArrow(), expected)


def test_watermark_covering_all_duplicates_does_not_change_results(
    spark, data_dir, tmp_path
):
    bundle = read_live_bundle(spark, data_dir)
    sink = UpsertSink(spark, str(tmp_path / "windows"), ["window_date", "window_hour"])
    log_df = read_table(spark, data_dir, "scoring_batches")
    backfill_stream(
        log_df,
        "scoring_batches",
        lambda df: sink.writer(aggregate_hourly_drift(df, bundle, "7 days")),
        str(tmp_path),
        2,
    )
    assert_same_rows(
        sink.read().toArrow(),
        run_duckdb(load_duckdb_queries()["stream_drift_windows"], data_dir),
    )


def test_read_stream_raises_on_missing_input_column(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "scoring_batches").drop(PURCHASE_COUNT).write.parquet(
        str(tmp_path / "landing")
    )
    with pytest.raises(MissingColumnsError, match=PURCHASE_COUNT):
        read_stream(spark, str(tmp_path / "landing"), "scoring_batches")


def test_schema_changes_reports_missing_columns_and_type_mismatches(spark, data_dir):
    input_df = read_table(spark, data_dir, "scoring_batches")
    cleaner = read_live_bundle(spark, data_dir).cleaner
    assert schema_changes(input_df, cleaner) == []
    drifted_df = input_df.drop(PURCHASE_COUNT).withColumn(AOV, col(AOV).cast("string"))
    assert schema_changes(drifted_df, cleaner) == [
        f"{PURCHASE_COUNT} is absent, not double",
        f"{AOV} is string, not double",
    ]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "report.json")
    files.write_json(spark, path, {"share": float("nan")})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"share": None}
