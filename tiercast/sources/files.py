"""Read and write small files (reports, models, commit records) on any Hadoop-compatible file system."""

import json
import math
import uuid
from dataclasses import dataclass, fields, is_dataclass

import numpy as np
from pyspark.sql import Row, SparkSession


@dataclass(frozen=True)
class StoredTable:
    """A reference to a Parquet table that is saved and loaded with the fitted object that owns it."""

    path: str


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a temporary file and rename it to ``path``, so readers never see a partial write. Never overwrites."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, payload) -> None:
    write_atomically(
        spark,
        path,
        json.dumps(to_json_compatible(payload), indent=1, default=str).encode(),
    )


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def to_json_compatible(value):
    """Recursively convert rows, dataclasses and arrays to lists and dicts. NaN and infinity become ``None``."""
    if isinstance(value, Row):
        return to_json_compatible(value.asDict())
    if is_dataclass(value):
        return {
            field.name: to_json_compatible(getattr(value, field.name))
            for field in fields(value)
        }
    if isinstance(value, (np.ndarray, np.generic)):
        return to_json_compatible(value.tolist())
    if isinstance(value, dict):
        return {str(key): to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [to_json_compatible(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value


class Journal:
    """A single-writer commit log of numbered JSON records, where the latest record is the current state.

    The log is append-only, so a crash at any point leaves either the old state or the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _records(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]

    def latest(self) -> dict | None:
        records = self._records()
        return (
            read_json(self.spark, f"{self.folder}/{records[-1]}") if records else None
        )

    def append(self, record: dict) -> None:
        last_version = max(
            (int(name.removesuffix(".json")) for name in self._records()), default=0
        )
        write_json(self.spark, f"{self.folder}/{last_version + 1:010d}.json", record)
