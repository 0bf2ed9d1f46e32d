"""Run repeated passes over per-job data that is preprocessed and cached on the executors.

A fit with thousands of passes can't afford to plan a query and recompute its features in each. Every chunk of the
table is therefore prepared once and cached, and a pass is a single stage over that cache. It holds one uncompressed
record per chunk and job, because unpacking all jobs of a chunk at once takes longer than most passes' computation.
"""

import copy
import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from tiercast.operators.blocks import Block, add
from tiercast.operators.shards import Shards
from tiercast.operators.workers import exclude_loaded_modules_from_gc
from tiercast.schema import KEY

# Partial sums whose combined size would exceed this are reduced on the executors before being collected.
FETCHED_BYTES = 64 << 20

_TASK_ROWS = 500_000


def _compress_totals(totals: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
    """Serialize, byte-shuffle and compress a partition's totals.

    Quantized sums have many zero bytes, which compress well once bytes of equal significance are adjacent. A result
    too large for a single socket write adds more latency than a short pass takes.
    """
    serialized = pickle.dumps(list(totals))
    byte_planes = (
        np.frombuffer(serialized + bytes(-len(serialized) % 8), np.uint8)
        .reshape(-1, 8)
        .T.copy()
    )
    yield byte_planes.size, pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def _decompress_totals(size: int, compressed: bytes) -> list[tuple]:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, size, "zstd"), np.uint8
    ).reshape(8, -1)
    return pickle.loads(np.column_stack(byte_planes).ravel())


def _packed(jobs: Sequence) -> dict[int, bytes]:
    """Serialize each job separately, so that a task deserializes only the jobs it runs."""
    return {
        index: pickle.dumps(job) for index, job in enumerate(jobs) if job is not None
    }


def _deduplicate_fields(records: Iterator[tuple]) -> Iterator[tuple]:
    """Null out the fields that a named tuple shares with the previous record, such as the features of a fold."""
    previous_fields = {}
    for index, state in records:
        fields = state._asdict() if hasattr(state, "_asdict") else {}
        shared_fields = [
            name
            for name in fields.keys() & previous_fields.keys()
            if fields[name] is previous_fields[name]
        ]
        yield index, (
            state._replace(**dict.fromkeys(shared_fields)) if shared_fields else state
        ), shared_fields
        previous_fields = fields


def _apply_jobs(
    job_fn: Callable, serialized_jobs: dict[int, bytes], records: Iterator[tuple]
) -> Iterator[tuple]:
    """Undo ``_deduplicate_fields`` and apply ``job_fn(job, prepared)`` to each record that has a job."""
    exclude_loaded_modules_from_gc()
    restored = None
    for index, state, shared_fields in records:
        restored = (
            state._replace(**{name: getattr(restored, name) for name in shared_fields})
            if shared_fields
            else state
        )
        if index in serialized_jobs:
            yield index, job_fn(pickle.loads(serialized_jobs[index]), restored)


class Prepared:
    """A cache of ``prepare_fn(job, rows)`` for every job and each of ``count`` chunks, hash-partitioned by key.

    Jobs are split into ``lanes`` groups, each with its own copy of the chunks, so that a few chunks can still use
    many cores. Use it as a context manager to release the cache on exit.
    """

    def __init__(
        self,
        shards: Shards,
        count: int,
        jobs: Sequence,
        prepare_fn: Callable,
        lanes: int = 1,
    ):
        self._context = shards.frame.sparkSession.sparkContext
        self._cores = self._context.defaultParallelism
        self._count = count
        self._tasks = min(
            count * lanes,
            self._cores * math.ceil(shards.size / (self._cores * _TASK_ROWS)),
        )
        self._broadcasts: list[Broadcast] = []
        broadcast = self._shared(jobs)
        job_groups = [
            indices.tolist() for indices in np.array_split(range(len(jobs)), lanes)
        ]

        def prepare_chunk(chunk: pa.Table) -> pa.Table:
            block = Block.of(chunk.sort_by(KEY))
            indices = job_groups[chunk["_piece"][0].as_py() // count]
            return pa.table(
                {
                    "payload": [
                        pickle.dumps(
                            {
                                index: prepare_fn(broadcast.value[index], block)
                                for index in indices
                            }
                        )
                    ]
                }
            )

        chunk_id = pmod(xxhash64(KEY), lit(count)).cast("int")
        replicated = shards.rows.withColumn(
            "_piece", explode(sequence(chunk_id, lit(count * lanes - 1), lit(count)))
        )
        payloads = (
            replicated.repartitionById(self._tasks, "_piece")
            .groupBy("_piece")
            .applyInArrow(prepare_chunk, "payload binary")
        )
        self._keep(
            payloads.rdd.flatMap(lambda row: pickle.loads(row.payload).items())
        ).count()

    def _shared(self, jobs: Sequence) -> Broadcast:
        """Broadcast the jobs to keep them out of the cache's lineage, which is sent to the executors on every pass."""
        self._broadcasts.append(self._context.broadcast(jobs))
        return self._broadcasts[-1]

    def _keep(self, records: RDD) -> RDD:
        """Persist the chunks and coalesce them so that a pass runs at most one task per core."""
        self._pieces = records.mapPartitions(_deduplicate_fields).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._streams = (
            self._pieces.coalesce(self._cores)
            if self._tasks > self._cores
            else self._pieces
        )
        return self._pieces

    def _changed(self, jobs: Sequence, transform_fn: Callable) -> RDD:
        broadcast = self._shared(_packed(jobs))
        return self._pieces.mapPartitions(
            lambda records: _apply_jobs(transform_fn, broadcast.value, records)
        )

    def __enter__(self) -> "Prepared":
        return self

    def __exit__(self, *_) -> None:
        self._pieces.unpersist()
        for broadcast in self._broadcasts:
            broadcast.destroy()

    def total(self, jobs: Sequence, partial_sum_fn: Callable, sum_bytes: int) -> list:
        """Sum ``partial_sum_fn(job, prepared)`` over all chunks for each job, skipping ``None`` jobs.

        ``sum_bytes`` is the estimated combined size of all jobs' sums.
        """
        serialized_jobs = _packed(jobs)

        def sum_partition(records: Iterator[tuple]) -> Iterator[tuple]:
            totals = {}
            for index, partial_sum in _apply_jobs(
                partial_sum_fn, serialized_jobs, records
            ):
                totals[index] = add(totals.get(index), partial_sum)
            yield from totals.items()

        partial_sums = self._streams.mapPartitions(sum_partition)
        if min(self._count, self._cores) * sum_bytes > FETCHED_BYTES:
            partial_sums = partial_sums.reduceByKey(
                add, min(len(jobs), self._cores), int
            )
        job_totals = [None] * len(jobs)
        for compressed in partial_sums.mapPartitions(_compress_totals).collect():
            for index, total in _decompress_totals(*compressed):
                job_totals[index] = add(job_totals[index], total)
        return job_totals

    def update(self, jobs: Sequence, transform_fn: Callable) -> None:
        """Replace each job's cached state with ``transform_fn(job, prepared)``. Permanently drop ``None`` jobs."""
        previous_cache = self._pieces
        self._keep(self._changed(jobs, transform_fn)).count()
        previous_cache.unpersist()

    def derived(self, jobs: Sequence, transform_fn: Callable) -> "Prepared":
        """Return a new cache of ``transform_fn(job, prepared)`` for non-``None`` jobs, populated on its first pass."""
        new_cache = copy.copy(self)
        new_cache._broadcasts = []
        new_cache._keep(new_cache._changed(jobs, transform_fn))
        return new_cache
