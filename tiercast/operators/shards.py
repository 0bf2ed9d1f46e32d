"""Table scans shared by multiple model fits.

Every trainer in this package expresses a training step as statistics that are additive over rows: cross products,
gradients or split histograms. A pass runs every *job* (e.g. one model on one fold) on each block of rows, sums the
results across the cluster and returns one total per job. Seventy-five fits therefore need no more scans than one,
and only the totals leave the executors. Their size depends on the model, not on the data.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.operators.blocks import Block, add, record_batch
from tiercast.operators.workers import exclude_loaded_modules_from_gc
from tiercast.schema import KEY
from tiercast.session import materialize, ship_package, get_shuffle_partitions

# Shards hold up to about MAX_SHARD_ROWS rows, or fewer to use all cores. Both size limits can be set per session.
MAX_SHARD_ROWS = 200_000
MAX_SHARD_ROWS_SETTING = "spark.tiercast.maxShardRows"
MIN_SHARD_ROWS_SETTING = "spark.tiercast.minShardRows"
BLOCK_ROWS = 8_192

_MIN_SHARD_ROWS = 10_000
_MAX_LANES = 32
_JOBS_IN_MEMORY = 16
_PARTIALS_SCHEMA = "job int, part int, payload binary"

# Tree aggregation: executors merge this many partial results at a time until few enough remain per job to collect.
_MERGE_FAN_IN = 32
_MAX_COLLECTED_PARTS = 8


def _serialize_partial(job_id: int, part_id: int, value) -> pa.RecordBatch:
    columns = [
        pa.array([job_id], pa.int32()),
        pa.array([part_id], pa.int32()),
        pa.array([pickle.dumps(value)], pa.binary()),
    ]
    return pa.record_batch(columns, names=["job", "part", "payload"])


def _sum_payloads(payloads: Iterable[bytes]):
    return reduce(add, map(pickle.loads, payloads), None)


def _merge_level(
    partials: DataFrame, num_jobs: int, num_parts: int, finalize: Callable | None = None
) -> DataFrame:
    """Reduce each job's partial results to ``num_parts`` sums on the executors, in a deterministic order."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (job_id, part_id), group in groupby(
            rows, lambda row: (row["job"], row["target"])
        ):
            total = _sum_payloads(record["payload"] for record in group)
            yield _serialize_partial(
                job_id, part_id, finalize(job_id, total) if finalize else total
            )

    num_partitions = min(
        num_jobs * num_parts, get_shuffle_partitions(partials.sparkSession)
    )
    partitioned = partials.withColumn("target", col("part") % num_parts).repartition(
        num_partitions, "job", "target"
    )
    return partitioned.sortWithinPartitions("job", "target", "part").mapInArrow(
        merge, _PARTIALS_SCHEMA
    )


def _collect_totals(partials: DataFrame) -> dict[int, object]:
    rows = sorted(partials.collect(), key=lambda row: (row.job, row.part))
    return {
        job_id: _sum_payloads(row.payload for row in group)
        for job_id, group in groupby(rows, lambda row: row.job)
    }


def sum_blocks(rows: DataFrame, compute_partial: Callable[[Block], object]):
    """Sum ``compute_partial`` over all blocks in one scan, without shuffling rows. Return ``None`` for empty input."""
    ship_package(rows.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
        )
        total = reduce(
            add, (compute_partial(Block.of(chunk)) for chunk in chunks), None
        )
        if total is not None:
            yield _serialize_partial(0, TaskContext.get().partitionId(), total)

    return _collect_totals(
        _merge_level(rows.mapInArrow(scan, _PARTIALS_SCHEMA), 1, _MAX_COLLECTED_PARTS)
    ).get(0)


@dataclass(frozen=True)
class TableScanner:
    """Scans a table without repartitioning it, for workloads with too few passes to justify building ``Shards``."""

    rows: DataFrame

    def total(self, jobs: Sequence, compute_partial: Callable) -> list:
        totals = sum_blocks(
            self.rows, lambda block: tuple(compute_partial(job, block) for job in jobs)
        )
        return list(totals or [None] * len(jobs))


class JobAssignments:
    """Jobs assigned to lanes round-robin and serialized per lane, so each task deserializes only its own jobs."""

    def __init__(self, jobs: Sequence, lanes: int):
        active_jobs = [
            (index, job) for index, job in enumerate(jobs) if job is not None
        ]
        self.lanes = lanes
        self._packed = [
            pickle.dumps({i: job for i, job in active_jobs if i % lanes == lane})
            for lane in range(lanes)
        ]
        self._unpacked: dict[int, dict] = {}

    def of_lane(self, lane: int) -> dict[int, object]:
        if lane not in self._unpacked:
            self._unpacked[lane] = pickle.loads(self._packed[lane])
        return self._unpacked[lane]

    def __getitem__(self, index: int):
        return self.of_lane(index % self.lanes)[index]

    def open(
        self, batches: Iterator[pa.RecordBatch], block_rows: int
    ) -> tuple[dict[int, object], Iterator[pa.Table]]:
        """Return the jobs for this task's lane and an iterator over its rows in chunks of at most ``block_rows``."""
        exclude_loaded_modules_from_gc()
        chunks = _pieces(batches, block_rows)
        first = next(chunks, None)
        return (
            ({}, chunks)
            if first is None
            else (self.of_lane(first["lane"][0].as_py()), chain([first], chunks))
        )


def _pieces(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        remainder_start = len(table) - len(table) % chunk_size
        yield from (
            table.slice(start, chunk_size)
            for start in range(0, remainder_start, chunk_size)
        )
        buffered = list(filter(len, table.slice(remainder_start).to_batches()))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _compute_shard_layout(
    num_rows: int, num_cores: int, min_rows: int, max_rows: int
) -> tuple[int, int]:
    """Return the shard and lane counts. The shard count is rounded up to avoid idle cores in the last task wave."""
    min_shards = max(
        1, math.ceil(num_rows / max_rows), min(num_cores, num_rows // min_rows)
    )
    lanes = min(max(1, num_cores // min_shards), _MAX_LANES)
    shards_per_wave = num_cores // lanes
    return (
        min(math.ceil(min_shards / shards_per_wave) * shards_per_wave, 2 * min_shards),
        lanes,
    )


@dataclass(frozen=True)
class Shards:
    """A table prepared for repeated passes: hash-partitioned by customer into bounded-size shards and checkpointed.

    If there are fewer shards than cores, the table is replicated. Each replica, or *lane*, serves a subset of the
    jobs. A large table has a single lane.
    """

    frame: DataFrame
    size: int
    count: int
    lanes: int
    fits_one_task: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Shards":
        spark = rows.sparkSession
        ship_package(spark)
        num_rows = rows.count()
        min_rows = int(spark.conf.get(MIN_SHARD_ROWS_SETTING, str(_MIN_SHARD_ROWS)))
        max_rows = int(spark.conf.get(MAX_SHARD_ROWS_SETTING, str(MAX_SHARD_ROWS)))
        num_shards, lanes = _compute_shard_layout(
            num_rows, spark.sparkContext.defaultParallelism, min_rows, max_rows
        )
        replicated = rows.withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
        partition_id = pmod(xxhash64(KEY), lit(num_shards)).cast("int") * lanes + col(
            "lane"
        )
        sharded = materialize(
            replicated.repartitionById(
                num_shards * lanes, partition_id
            ).sortWithinPartitions(KEY)
        )
        return cls(sharded, num_rows, num_shards, lanes, num_rows <= max_rows)

    @property
    def rows(self) -> DataFrame:
        return self.frame.where(col("lane") == 0).drop("lane")

    def total(
        self,
        jobs: Sequence,
        compute_partial: Callable,
        finish: Callable | None = None,
        block_rows: int = BLOCK_ROWS,
        small_sums: bool = False,
    ) -> list:
        """Sum ``compute_partial(job, block)`` over all blocks for each job, skipping jobs that are ``None``.

        With ``finish``, the final sum is computed on an executor and only ``finish(job, sum)`` is collected. If all
        jobs' sums fit in memory, each task streams multiple shards, so the number of partial results scales with the
        core count. Set ``small_sums`` if the sums fit in memory regardless of the number of jobs.
        """
        assignments = JobAssignments(jobs, self.lanes)
        df = self.frame
        num_parts = self.count
        job_batch_size = max(len(jobs) if small_sums else 0, _JOBS_IN_MEMORY)
        can_stream = len(jobs) <= job_batch_size
        if can_stream and num_parts > (
            num_cores := df.sparkSession.sparkContext.defaultParallelism
        ):
            df, num_parts = df.coalesce(num_cores), num_cores
        finalize = finish and (lambda index, total: finish(assignments[index], total))
        finalize_in_scan = finalize if num_parts == 1 else None

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lane_jobs, chunks = assignments.open(batches, block_rows)
            part_id = TaskContext.get().partitionId() // assignments.lanes
            chunks = chunks if can_stream else list(chunks)
            indices = list(lane_jobs)
            for start in range(0, len(indices), job_batch_size):
                totals = dict.fromkeys(indices[start : start + job_batch_size])
                for chunk in chunks:
                    block = Block.of(chunk)
                    for index in totals:
                        totals[index] = add(
                            totals[index], compute_partial(lane_jobs[index], block)
                        )
                for index, total in totals.items():
                    yield _serialize_partial(
                        index,
                        part_id,
                        finalize_in_scan(index, total) if finalize_in_scan else total,
                    )

        partials = df.mapInArrow(scan, _PARTIALS_SCHEMA)
        while num_parts > (1 if finish else _MAX_COLLECTED_PARTS):
            num_parts = math.ceil(num_parts / _MERGE_FAN_IN)
            partials = _merge_level(
                partials, len(jobs), num_parts, finalize if num_parts == 1 else None
            )
        totals = _collect_totals(partials)
        return [totals.get(index) for index in range(len(jobs))]

    def emit(
        self,
        jobs: Sequence,
        transform: Callable,
        schema: str,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Build a DataFrame from the named columns that ``transform(job, block)`` returns for every job and block."""
        assignments = JobAssignments(jobs, self.lanes)
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lane_jobs, chunks = assignments.open(batches, block_rows)
            for chunk in chunks:
                block = Block.of(chunk)
                yield from (
                    record_batch(transform(job, block), arrow_schema)
                    for job in lane_jobs.values()
                )

        return self.frame.mapInArrow(scan, spark_schema)


PassRunner = TableScanner | Shards
