"""Spark session setup and the shared checkpoint directory that jobs use to truncate lineage."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tiercast.schema import KEY
from tiercast.sources import files

LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_shipped_to: set[str] = set()
_shipping_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    builder = SparkSession.builder.appName("tiercast").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may do without that setting. It then works in a folder of
    Spark's own, which is removed when the session stops.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/tiercast/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, large_values: bool = False) -> DataFrame:
    """Materialize ``df`` by writing it to Parquet in the shared directory and reading it back.

    A checkpoint retains its plan's size estimate, which grows without bound in iterative joins. Set
    ``large_values`` for megabyte-sized values, so the writer checks the row group size after every row.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.options(**(LARGE_VALUE_PARQUET_OPTIONS if large_values else {})).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_bounded_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int | None:
    """Return a partition count that caps tasks at about ``rows_per_task`` rows, or ``None`` if the default suffices.

    Spark sizes partitions by compressed bytes and never exceeds the configured shuffle partition count, regardless of
    how much the rows expand downstream.
    """
    required = math.ceil(row_count / rows_per_task)
    configured = get_shuffle_partitions(spark)
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def spread(df: DataFrame, key: str = KEY) -> DataFrame:
    """Repartition narrow rows by ``key`` across all shuffle partitions, ahead of a step that explodes them."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to:
            return
        root = Path(__file__).parent
        if root.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in root.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(root.parent).as_posix(), module.read_bytes()
                    )
            path = new_scratch_path(spark, "code") + ".zip"
            files.write_atomically(spark, path, buffer.getvalue())
            sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent Spark steps on ``max_workers`` threads (default: one per step) and return results in order."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
