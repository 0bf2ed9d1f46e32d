"""A merge-on-read Parquet table that exposes the latest row for each key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators.joins import latest_per_key
from tiercast.sources.files import Journal


class KeyedTable:
    """Supports upserts by key, at a cost proportional to the size of the changes rather than the table.

    Each upsert is written to a new folder and committed with a single journal record. Reads keep the row with the
    highest ``version`` per key, so upserts are idempotent and can be applied out of order. Once ``max_folders``
    folders are active, the next upsert compacts them into one. Cleanup of obsolete folders is left to the storage
    retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str],
        max_folders: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.version = version
        self.max_folders = max_folders
        self._journal = Journal(spark, f"{path}/journal")

    def live_folders(self) -> list[str]:
        commit = self._journal.latest()
        return commit["folders"] if commit else []

    def _stored_rows(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def upsert(self, changes: DataFrame) -> None:
        active_folders = self.live_folders()
        if len(active_folders) >= self.max_folders:
            changes = latest_per_key(
                changes.unionByName(self._stored_rows(active_folders)),
                self.key,
                self.version,
            )
            active_folders = []
        folder = f"rows-{uuid.uuid4().hex}"
        changes.write.parquet(f"{self.path}/{folder}")
        self._journal.append({"folders": [*active_folders, folder]})

    def read(self) -> DataFrame:
        active_folders = self.live_folders()
        if not active_folders:
            raise FileNotFoundError(f"nothing has been stored in {self.path} yet")
        return latest_per_key(self._stored_rows(active_folders), self.key, self.version)
