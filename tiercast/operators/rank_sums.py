"""Exact rank correlations of many fits against precomputed ranks, without materializing a row per fit and customer.

Each fit's values are range-partitioned using sampled boundaries. Each block emits one packed batch per range,
pre-aggregated by value. A task ranks one range, and the row counts of the preceding ranges convert its local rank
sums into global ones.
"""

import math
import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from tiercast.operators.blocks import Block, Sample
from tiercast.operators.shards import Shards
from tiercast.schema import SEED
from tiercast.session import get_shuffle_partitions

RANGE_ROWS = 500_000

_SAMPLE_PER_RANGE = 32
_RANGES_PER_TASK = 8
_SHUFFLE_BATCH_ROWS = 32_768
_RANGE_SUMS_SCHEMA = "job int, span int, rows double, known double, known_squares double, squares double, products double"


def _sum_by_value(values: np.ndarray, *weights: np.ndarray) -> list[np.ndarray]:
    """Return the distinct values in ascending order and the per-value sums of each weight array."""
    distinct, inverse = np.unique(values, return_inverse=True)
    return [distinct, *(np.bincount(inverse, weight) for weight in weights)]


def _sum_range(parcels: pa.Table) -> pa.Table:
    """Compute the rank sums for one range, with ranks centred on its midpoint and doubled."""
    columns = zip(*(pickle.loads(payload.as_py()) for payload in parcels["payload"]))
    _, counts, known_ranks = _sum_by_value(*map(np.concatenate, columns))
    ranks = 2 * np.cumsum(counts) - counts - counts.sum()
    terms = {
        "rows": counts,
        "known": known_ranks,
        "known_squares": parcels["known_squares"].to_numpy(),
        "squares": counts * ranks * ranks,
        "products": known_ranks * ranks,
    }
    return pa.table(
        {"job": parcels["job"][:1], "span": parcels["span"][:1]}
        | {n: [v.sum()] for n, v in terms.items()}
    )


def spearman_by_job(
    shards: Shards, jobs: Sequence, pairs_fn: Callable, range_rows: int = RANGE_ROWS
) -> dict[int, float]:
    """Compute Spearman's correlation by job index, omitting jobs for which it is undefined.

    ``pairs_fn(job, block)`` returns a subset of rows, their values, and their known average ranks among the job's rows.
    """
    num_ranges = max(1, math.ceil(shards.size / range_rows))

    def sample_block(job, block: Block) -> tuple:
        rows, values, _ = pairs_fn(job, block)
        draws = rows.draws(SEED)
        is_candidate = draws / 2.0**64 <= 2 * _SAMPLE_PER_RANGE / range_rows
        return len(rows), Sample.of(
            _SAMPLE_PER_RANGE * num_ranges, draws[is_candidate], values[is_candidate]
        )

    def compute_boundaries(_, total: tuple) -> tuple:
        row_count, sample = total or (0, None)
        if row_count <= range_rows:
            return row_count, np.empty(0)
        step = max(1, len(sample.rows) * range_rows // row_count)
        return row_count, np.sort(sample.rows)[step::step]

    def partition_block(job_plan: tuple, block: Block) -> dict:
        job_idx, (job, (row_count, boundaries)) = job_plan
        _, values, ranks = pairs_fn(job, block)
        known_ranks = 2.0 * ranks - row_count - 1
        values, counts, known_ranks, squares = _sum_by_value(
            values, np.ones(len(values)), known_ranks, known_ranks * known_ranks
        )
        counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        known_ranks = known_ranks.astype(
            np.min_scalar_type(-int(np.abs(known_ranks).max(initial=0)) - 1)
        )
        offsets = np.array([0, *np.searchsorted(values, boundaries), len(values)])
        (range_ids,) = np.diff(offsets).nonzero()
        slices = [
            slice(offsets[range_id], offsets[range_id + 1]) for range_id in range_ids
        ]
        payloads = np.array(
            [pickle.dumps((values[s], counts[s], known_ranks[s])) for s in slices],
            object,
        )
        known_squares = np.array([squares[s].sum() for s in slices], float)
        return {
            "job": job_idx,
            "span": range_ids,
            "known_squares": known_squares,
            "payload": payloads,
        }

    job_plans = list(
        enumerate(zip(jobs, shards.total(jobs, sample_block, compute_boundaries)))
    )
    batches = shards.emit(
        job_plans,
        partition_block,
        "job int, span int, known_squares double, payload binary",
        _SHUFFLE_BATCH_ROWS,
    )
    num_tasks = max(
        get_shuffle_partitions(batches.sparkSession),
        len(jobs) * num_ranges // _RANGES_PER_TASK,
    )
    sums = (
        batches.repartition(num_tasks, "job", "span")
        .groupBy("job", "span")
        .applyInArrow(_sum_range, _RANGE_SUMS_SCHEMA)
    )

    job_window = Window.partitionBy("job")
    rows = col("rows")
    shift = col("shift")
    with_shift = sums.withColumn(
        "shift",
        2 * F.sum(rows).over(job_window.orderBy("span"))
        - rows
        - F.sum(rows).over(job_window),
    )
    products = F.sum(col("products") + shift * col("known"))
    squares = F.sum(col("squares") + rows * shift * shift)
    scores = with_shift.groupBy("job").agg(
        try_divide(products, sqrt(squares * F.sum("known_squares"))).alias("score")
    )
    return dict(scores.dropna().collect())
