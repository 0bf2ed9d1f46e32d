"""Scoring and drift monitoring for the customer snapshot stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, hour, lit, to_date

from tiercast.models.bundle import Bundle, read_live_bundle
from tiercast.operators import drift
from tiercast.schema import KEY, PREDICTED
from tiercast.sources.reports import Reports
from tiercast.streaming.runner import (
    UpsertSink,
    build_append_writer,
    process_new_data,
    deduplicate_stream,
)

_SOURCE_TABLE = "scoring_batches"
_WINDOW_COLUMNS = ("window_date", "window_hour")


def deduplicate_and_score(
    snapshots: DataFrame, bundle: Bundle, watermark_delay: str | None = None
) -> DataFrame:
    """Score and deduplicate a snapshot stream, using the same expressions as batch scoring."""
    scored = bundle.score(snapshots).select(
        "snapshot_id", KEY, "batch_date", PREDICTED, "tier", "arrived_at"
    )
    return deduplicate_stream(scored, ["snapshot_id"], watermark_delay).withColumn(
        "bundle_id", lit(bundle.bundle_id).cast("long")
    )


def aggregate_hourly_drift(
    snapshots: DataFrame, bundle: Bundle, watermark_delay: str | None = None
) -> DataFrame:
    """Aggregate a stream's drift indicators into hourly windows of extraction time. Late rows update their window."""
    indicators = bundle.score(snapshots).select(
        "snapshot_id",
        "arrived_at",
        to_date("extracted_at").alias("window_date"),
        hour("extracted_at").alias("window_hour"),
        drift.is_clipped(bundle.cleaner).alias("clipped"),
        drift.is_newly_missing(bundle.cleaner).alias("newly_missing"),
        drift.has_unseen_level().alias("unseen"),
        PREDICTED,
    )
    windows = (
        deduplicate_stream(indicators, ["snapshot_id"], watermark_delay)
        .groupBy(*_WINDOW_COLUMNS)
        .agg(
            count("*").alias("n"),
            count_if("clipped").alias("clipped_rows"),
            count_if("newly_missing").alias("newly_missing_rows"),
            count_if("unseen").alias("unseen_rows"),
            avg(PREDICTED).alias("mean_predicted"),
            count_if(bundle.tier_number() == len(bundle.tier_labels)).alias("vip_rows"),
        )
    )
    exceeds_clip_limit = col("clipped_rows") / col("n") > drift.CLIPPED_SHARE
    return windows.withColumn(
        "alert",
        exceeds_clip_limit | (col("newly_missing_rows") > 0) | (col("unseen_rows") > 0),
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    parts: int = 3,
) -> DataFrame:
    """Score snapshots as they arrive and append each to the output table exactly once."""
    reports = Reports(spark, "stream_scoring", output_dir)
    bundle = read_live_bundle(spark, data_dir)
    sink_path = reports.path("scored_snapshots")
    process_new_data(
        reports,
        data_dir,
        _SOURCE_TABLE,
        lambda stream: build_append_writer(
            deduplicate_and_score(stream, bundle), sink_path
        ),
        source_dir,
        parts,
    )
    return spark.read.parquet(sink_path)


def stream_drift_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    parts: int = 3,
) -> DataFrame:
    """Monitor input and prediction drift in hourly event-time windows, upserting each window that changes."""
    reports = Reports(spark, "stream_drift_windows", output_dir)
    bundle = read_live_bundle(spark, data_dir)
    sink = UpsertSink(spark, reports.path("drift_windows"), _WINDOW_COLUMNS)
    process_new_data(
        reports,
        data_dir,
        _SOURCE_TABLE,
        lambda stream: sink.writer(aggregate_hourly_drift(stream, bundle)),
        source_dir,
        parts,
    )
    return sink.read()
