"""Iterative fits with thousands of sequential steps, each of which aggregates over all rows.

On a large table, each step is one pass shared by a group of jobs. A table that fits in one task is instead replicated
to several tasks, each of which runs its assigned jobs to completion without a round trip to the driver. Both
strategies compute the same statistics.
"""

import pickle
import warnings
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from tiercast.operators.blocks import Block
from tiercast.operators.shards import JobAssignments, Shards
from tiercast.schema import KEY
from tiercast.session import new_scratch_path, materialize_as_parquet

JOBS_PER_GROUP = 16

_RESULTS_SCHEMA = "job int, payload binary"
_TASKS_PER_CORE = 4
_PASS_BLOCK_ROWS = 16_384


class ConvergenceWarning(UserWarning):
    """A fit reached its maximum number of passes before converging."""


def report_unconverged(method: str, fits: int, limit: int) -> None:
    if fits:
        warnings.warn(
            f"{fits} {method} fits had not converged after {limit} passes",
            ConvergenceWarning,
            stacklevel=2,
        )


class Iteration(ABC):
    """The state of an iterative fit between steps."""

    @property
    @abstractmethod
    def is_done(self) -> bool: ...

    @abstractmethod
    def open(self, block: Block):
        """Prepare a block's task-local data for this step. The result may be reused in later steps."""

    @abstractmethod
    def statistics(self, local_data):
        """Compute this step's partial sums over the data returned by ``open``."""

    @abstractmethod
    def advance(self, total) -> "Iteration":
        """Return the next state, given the statistics summed over all rows."""

    @abstractmethod
    def result(self): ...

    def finished(self, block: Block):
        """Run to completion on a single block containing all rows and return the ``result``."""
        job, local_data = self, self.open(block)
        while not job.is_done:
            job = job.advance(job.statistics(local_data))
        return job.result()


def group_jobs(shards: Shards, jobs: Sequence, lanes: int = 1) -> list[Sequence]:
    """Split jobs into groups that can share passes, bounding each lane's state and the data stored with its rows."""
    group_size = len(jobs) if shards.fits_one_task else lanes * JOBS_PER_GROUP
    return [
        jobs[start : start + group_size] for start in range(0, len(jobs), group_size)
    ]


def _iterate_in_tasks(shards: Shards, jobs: Sequence[Iteration]) -> DataFrame:
    n_tasks = min(
        len(jobs),
        _TASKS_PER_CORE * shards.frame.sparkSession.sparkContext.defaultParallelism,
    )
    assignments = JobAssignments(jobs, n_tasks)

    def run_jobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        block = Block.of(table)
        for job_id, job in assignments.of_lane(table["lane"][0].as_py()).items():
            payload = pickle.dumps(job.finished(block))
            yield pa.record_batch(
                {"job": pa.array([job_id], pa.int32()), "payload": [payload]}
            )

    replicated = shards.rows.withColumn(
        "lane", explode(sequence(lit(0), lit(n_tasks - 1)))
    )
    return (
        replicated.repartitionById(n_tasks, "lane")
        .sortWithinPartitions(KEY)
        .mapInArrow(run_jobs, _RESULTS_SCHEMA)
    )


def _iterate_distributed(shards: Shards, jobs: Sequence[Iteration]) -> list:
    while any(active_jobs := [None if job.is_done else job for job in jobs]):
        next_states = shards.total(
            active_jobs,
            lambda job, block: job.statistics(job.open(block)),
            finish=lambda job, total: job.advance(total),
            block_rows=_PASS_BLOCK_ROWS,
        )
        jobs = [next_state or state for state, next_state in zip(jobs, next_states)]
    return [job.result() for job in jobs]


def iterate(shards: Shards, jobs: Sequence[Iteration]) -> list:
    """Run all jobs to completion and return their results in job order."""
    if shards.fits_one_task:
        return [
            pickle.loads(row.payload)
            for row in sorted(_iterate_in_tasks(shards, jobs).collect())
        ]
    return [
        result
        for group in group_jobs(shards, jobs)
        for result in _iterate_distributed(shards, group)
    ]


def iterate_to_table(shards: Shards, jobs: Sequence[Iteration]) -> DataFrame:
    """Run all jobs to completion and return a Parquet-backed table of ``job`` and pickled ``payload``.

    Use this instead of ``iterate`` when the results are too large to hold in memory at once.
    """
    if shards.fits_one_task:
        return materialize_as_parquet(
            _iterate_in_tasks(shards, jobs), large_values=True
        )
    spark = shards.frame.sparkSession
    path = new_scratch_path(spark, "results")
    for group in group_jobs(shards, list(enumerate(jobs))):
        job_ids, jobs_in_group = zip(*group)
        results = zip(
            job_ids, map(pickle.dumps, _iterate_distributed(shards, jobs_in_group))
        )
        spark.createDataFrame(results, _RESULTS_SCHEMA).write.mode("append").parquet(
            path
        )
    return spark.read.parquet(path)
