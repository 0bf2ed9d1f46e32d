"""Streaming helpers: the file source, append and upsert sinks, and backfill from a stored log.

Duplicates can arrive arbitrarily late, so by default every ID stays in the deduplication state. Use the RocksDB state
store, as ``build_session`` does, to keep that state off-heap, or set a watermark delay to expire old IDs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tiercast.schema import require_columns
from tiercast.sources.arrivals import iter_pending_increments
from tiercast.sources.files import Journal
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.reports import Reports
from tiercast.sources.tables import get_declared_schema, read_table

BYTES_PER_TRIGGER_SETTING = "spark.tiercast.maxBytesPerTrigger"

_BYTES_PER_TRIGGER = 8 << 30
_BATCH = "micro_batch"


def read_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream a directory of Parquet files with the table's declared schema, in micro-batches of bounded size.

    Existing files are validated first, because an explicit schema would silently read missing columns as null.
    """
    schema = get_declared_schema(table)
    require_columns(spark.read.parquet(landing_dir), schema.names)
    max_bytes = spark.conf.get(BYTES_PER_TRIGGER_SETTING, str(_BYTES_PER_TRIGGER))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(landing_dir)
    )


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key`` and drop its ``arrived_at`` column.

    A ``watermark_delay`` such as '30 days' bounds the state, for sources that guarantee duplicates arrive within that
    delay. The watermark uses arrival time, so rows are never dropped for having an old event time.
    """
    if watermark_delay is None:
        return stream.drop("arrived_at").dropDuplicates(list(key))
    cast_df = stream.withColumn("arrived_at", col("arrived_at").cast("timestamp"))
    return (
        cast_df.withWatermark("arrived_at", watermark_delay)
        .dropDuplicatesWithinWatermark(list(key))
        .drop("arrived_at")
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer for Spark's Parquet file sink, whose metadata log provides exactly-once output."""
    return stream.writeStream.format("parquet").option("path", path)


class UpsertSink:
    """Upserts the changed rows of a streaming aggregate by key. Replaying a micro-batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._table = KeyedTable(spark, path, key, [_BATCH])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(batch_df.withColumn(_BATCH, lit(batch_id).cast("long")))

        return stream.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self._table.read().drop(_BATCH)


def backfill_stream(
    log: DataFrame,
    table: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    work_dir: str,
    parts: int,
) -> None:
    """Backfill a stream by replaying a stored log in arrival order, running the query after each increment.

    Each run restarts from the checkpoint in ``work_dir``. Increments committed by earlier calls are skipped.
    """
    landing_dir = f"{work_dir}/landing"
    for increment in iter_pending_increments(
        log, parts, Journal(log.sparkSession, f"{work_dir}/delivered")
    ):
        increment.select(get_declared_schema(table).names).write.mode("append").parquet(
            landing_dir
        )
        run_available_now(
            build_writer(read_stream(log.sparkSession, landing_dir, table)),
            f"{work_dir}/checkpoint",
        )


def process_new_data(
    reports: Reports,
    data_dir: str,
    table: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    source_dir: str | None,
    parts: int,
) -> None:
    """Run a streaming query on new data in ``source_dir`` if given, otherwise backfill from the stored ``table``."""
    if source_dir:
        run_available_now(
            build_writer(read_stream(reports.spark, source_dir, table)),
            reports.path("checkpoint"),
        )
    else:
        backfill_stream(
            read_table(reports.spark, data_dir, table),
            table,
            build_writer,
            reports.folder,
            parts,
        )
