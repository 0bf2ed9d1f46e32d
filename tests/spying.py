"""Test helpers for tracking a job's checkpoints and memory usage."""

import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def capture_checkpoints(spark: SparkSession, monkeypatch) -> list[DataFrame]:
    """Patch ``DataFrame.checkpoint`` to append each checkpointed DataFrame to the returned list."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    checkpoints = []

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpoints.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpoints


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
