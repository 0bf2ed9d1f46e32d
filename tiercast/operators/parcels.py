"""Distributed exact k-nearest-neighbour search over packed batches of rows.

Shuffling, sorting and storing points row by row costs more than searching them, so each task serializes the rows for
the same cell into a *packed batch*. Queries first search their home cell and are then forwarded to the other cells
within their search radius. Results are merged by ``party``, the id of the originating query group.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from tiercast.functions.geometry import Boxes, rank_duplicate_points
from tiercast.operators.blocks import Block, to_numpy
from tiercast.operators.cells import SAMPLE_PER_CELL, cell_sizes
from tiercast.operators.joins import join_lookup
from tiercast.operators.shortlists import (
    NEIGHBOURS_COLUMN,
    select_k_nearest,
    find_nearest_pairs,
    build_neighbour_lists,
)
from tiercast.schema import KEY, SEED
from tiercast.session import materialize, ship_package
from tiercast.sources.reports import create_report_table

# Approximate limit on the neighbours (queries times k) that a task computes at once.
NEIGHBOURS_AT_ONCE = 500_000

_PACKED_BATCH_ROWS = 8_192
_ROUTED_ROWS = 250_000
_CELL_KEYS = ["space", "cell"]
_PACKED_BATCH_SCHEMA = (
    "space bigint, cell bigint, party bigint, rows bigint, payload binary"
)
_PACKED_BATCH_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*_CELL_KEYS, "party", "rows")),
        ("payload", pa.binary()),
    ]
)
# Sentinel cell id for batches that hold search results.
_RESULTS_CELL = -1

# Space, cell, query group id, and columns of equal length.
_PackedBatch = tuple[int, int, int, Sequence[np.ndarray]]


def _table(packed_batches: Iterable[_PackedBatch]) -> pa.Table:
    rows = [
        (*keys, len(columns[0]), pickle.dumps(columns))
        for *keys, columns in packed_batches
    ]
    return pa.Table.from_pylist(
        [dict(zip(_PACKED_BATCH_ARROW_SCHEMA.names, row)) for row in rows],
        _PACKED_BATCH_ARROW_SCHEMA,
    )


def _columns(payloads: Iterable[bytes]) -> list[np.ndarray]:
    return list(map(np.concatenate, zip(*map(pickle.loads, payloads))))


def _take_rows(columns: Sequence[np.ndarray], indices: np.ndarray) -> list[np.ndarray]:
    return [column.take(indices, axis=0) for column in columns]


def _limit_duplicate_points(
    columns: Sequence[np.ndarray], k: int | None
) -> Sequence[np.ndarray]:
    """Keep the k lowest ids per duplicate point, as no others can be selected. Hashing finds candidate duplicates."""
    if k is None:
        return columns
    ids, points = columns[:2]
    multipliers = (
        np.random.default_rng(SEED).integers(
            2**64, size=points.shape[1], dtype=np.uint64
        )
        | 1
    )
    hashes = points.view(np.uint64) @ multipliers
    sorted_hashes = np.sort(hashes)
    (candidates,) = np.isin(
        hashes, np.unique(sorted_hashes[k:][sorted_hashes[k:] == sorted_hashes[:-k]])
    ).nonzero()
    if not len(candidates):
        return columns
    _, ranks = rank_duplicate_points(points[candidates], ids[candidates])
    return _take_rows(columns, np.delete(np.arange(len(ids)), candidates[ranks >= k]))


def _pack(
    batches: Iterator[pa.RecordBatch], k: int | None = None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces = to_numpy(batch["space"])
        for space in np.unique(spaces).tolist():
            columns = list(map(to_numpy, batch.filter(spaces == space).columns[1:]))
            yield from _table(
                [(space, 0, 0, _limit_duplicate_points(columns, k))]
            ).to_batches()


def _route(
    batches: Iterator[pa.RecordBatch], boxes: Broadcast, k: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Repack batches by the cell that contains each point."""
    buffers, buffered_rows = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for space in list(buffers):
            columns = _limit_duplicate_points(_columns(buffers.pop(space)), k)
            yield from _table(
                (
                    space,
                    cell,
                    0,
                    _take_rows(columns, indices[start : start + _PACKED_BATCH_ROWS]),
                )
                for cell, indices in boxes.value[space].homes(columns[1])
                for start in range(0, len(indices), _PACKED_BATCH_ROWS)
            ).to_batches()

    for batch in batches:
        for space, size, payload in zip(
            batch["space"].to_pylist(), batch["rows"].to_pylist(), batch["payload"]
        ):
            if space in boxes.value:
                buffers[space].append(payload.as_py())
                buffered_rows += size
            if buffered_rows >= _ROUTED_ROWS:
                yield from flush()
                buffered_rows = 0
    yield from flush()


def _partition_spaces(
    packed_points: DataFrame, sizes: dict[int, int], cell_rows: int
) -> dict[int, Boxes]:
    """Partition each space with more than ``cell_rows`` points into cells, based on a sample of its points."""

    def sample_payload(space: pa.Scalar, payload: pa.Scalar) -> _PackedBatch:
        ids, points, _ = pickle.loads(payload.as_py())
        is_sampled = (
            Block({KEY: ids}.get, len(ids)).draws(SEED) % cell_rows < SAMPLE_PER_CELL
        )
        return space.as_py(), 0, 0, [points[is_sampled]]

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _table(
                map(sample_payload, batch["space"], batch["payload"])
            ).to_batches()

    samples = defaultdict(list)
    if large_spaces := [space for space, size in sizes.items() if size > cell_rows]:
        for row in (
            packed_points.where(col("space").isin(large_spaces))
            .mapInArrow(sample_batches, _PACKED_BATCH_SCHEMA)
            .where("rows > 0")
            .collect()
        ):
            samples[row.space].append(row.payload)
    default_boxes = dict.fromkeys(sizes, Boxes(np.empty((0, 0)), SAMPLE_PER_CELL))
    return default_boxes | {
        space: Boxes(*_columns(payloads), SAMPLE_PER_CELL)
        for space, payloads in samples.items()
    }


def _find_local_neighbours(
    queries: np.ndarray, sq_radii: np.ndarray, residents: pa.Table, k: int
) -> list[np.ndarray]:
    """Return the query index, distance, id and value of each query's k nearest points within its search radius."""
    ids, points, values = _limit_duplicate_points(
        _columns(residents["payload"].to_pylist()), k
    )
    query_idx, point_idx, distances = find_nearest_pairs(
        queries, sq_radii, points, ids, k, 1.0
    )
    return [query_idx, distances, ids[point_idx], values[point_idx]]


def _ask_at_home(
    visitors: pa.Table, residents: pa.Table, boxes: Broadcast, k: int
) -> Iterator[_PackedBatch]:
    """Yield each query group's home-cell results and its requests to other cells. Both include the query ids."""
    space, cell, salt = (visitors[name][0].as_py() for name in (*_CELL_KEYS, "slice"))
    ids, queries = _columns(visitors["payload"].to_pylist())
    sq_radii = np.full(len(ids), math.inf)
    query_idx, *matches = _find_local_neighbours(queries, sq_radii, residents, k)
    offsets = np.searchsorted(query_idx, np.arange(len(ids) + 1))
    (full_idx,) = (np.diff(offsets) == k).nonzero()
    sq_radii[full_idx] = matches[0][offsets[full_idx] + k - 1] ** 2 * (1 + 1e-12)
    for chunk_idx, start in enumerate(range(0, len(ids), _PACKED_BATCH_ROWS)):
        group_id = cell << 44 | salt << 16 | chunk_idx
        chunk = slice(start, min(start + _PACKED_BATCH_ROWS, len(ids)))
        match_idx = np.arange(offsets[chunk.start], offsets[chunk.stop])
        yield space, _RESULTS_CELL, group_id, [
            ids[query_idx[match_idx]],
            *_take_rows(matches, match_idx),
        ]
        for remote_cell, indices in boxes.value[space].within_reach(
            queries[chunk], sq_radii[chunk]
        ):
            yield space, remote_cell, group_id, _take_rows(
                [ids, queries, sq_radii], start + indices
            )


def _search_remote_cell(
    visitors: pa.Table, residents: pa.Table, k: int
) -> Iterator[_PackedBatch]:
    ids, queries, sq_radii = _columns(visitors["payload"].to_pylist())
    query_idx, *matches = _find_local_neighbours(queries, sq_radii, residents, k)
    ends = np.searchsorted(query_idx, np.cumsum(to_numpy(visitors["rows"])))
    for group_id, match_idx in zip(
        visitors["party"].to_pylist(), np.split(np.arange(len(query_idx)), ends)
    ):
        if len(match_idx):
            yield visitors["space"][0].as_py(), _RESULTS_CELL, group_id, [
                ids[query_idx[match_idx]],
                *_take_rows(matches, match_idx),
            ]


def _merge_neighbours(packed_results: pa.Table, k: int) -> pa.Table:
    query_ids, *matches = _columns(packed_results["payload"].to_pylist())
    ids, query_idx = np.unique(query_ids, return_inverse=True)
    neighbours = build_neighbour_lists(
        len(ids),
        *_take_rows(
            [query_idx, *matches], select_k_nearest(query_idx, *matches[:2], k)
        ),
    )
    space = np.full(len(ids), packed_results["space"][0].as_py(), np.int32)
    return pa.table({"space": space, "id": ids, "neighbours": neighbours})


def _cogroup_by_cell(
    visitors: DataFrame, residents: DataFrame, search_fn: Callable, task_rows: int
) -> tuple[DataFrame, int]:
    """Apply ``search_fn`` to each cell's queries (``visitors``) and reference points (``residents``).

    Return the packed output batches and the task count. Cells with many queries are salted into slices.
    """
    spark = visitors.sparkSession
    query_counts = visitors.groupBy(_CELL_KEYS).agg(F.sum("rows")).collect()
    slice_counts = [
        (space, cell, math.ceil(rows / task_rows)) for space, cell, rows in query_counts
    ]
    slice_lookup = create_report_table(
        spark, slice_counts, "space bigint, cell bigint, slice bigint"
    )
    num_cogroups = max(1, sum(count for *_, count in slice_counts))
    num_tasks = max(
        min(num_cogroups, 4 * spark.sparkContext.defaultParallelism), num_cogroups // 4
    )
    query_salt = pmod(xxhash64("payload"), "slice")
    all_salts = explode(sequence(lit(0).cast("long"), col("slice") - 1))
    left, right = (
        join_lookup(packed_batches, slice_lookup, _CELL_KEYS, len(slice_counts))
        .select(
            *[col(name).alias(name) for name in _PACKED_BATCH_ARROW_SCHEMA.names],
            salt.alias("slice"),
        )
        .repartition(num_tasks, *_CELL_KEYS, "slice")
        .groupBy(*_CELL_KEYS, "slice")
        for packed_batches, salt in ((visitors, query_salt), (residents, all_salts))
    )
    output = left.cogroup(right).applyInArrow(
        lambda queries, points: _table(
            search_fn(queries, points) if len(queries) else []
        ),
        _PACKED_BATCH_SCHEMA,
    )
    return output, num_tasks


def search_in_batches(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return ``space``, ``id`` and ``neighbours`` for every query. Duplicate query ids may produce several rows."""
    spark = points.sparkSession
    ship_package(spark)
    point_columns = [
        "space",
        col("id").cast("long"),
        col("point").cast("array<double>"),
    ]
    reference_points = points.select(*point_columns, col("value").cast("double"))
    packed_points = materialize(
        reference_points.mapInArrow(partial(_pack, k=k), _PACKED_BATCH_SCHEMA)
    )
    sizes = dict(packed_points.groupBy("space").agg(F.sum("rows")).collect())
    task_rows, cell_rows = cell_sizes(spark, sum(sizes.values()))
    task_rows = min(task_rows, math.ceil(NEIGHBOURS_AT_ONCE / k))
    boxes = spark.sparkContext.broadcast(
        _partition_spaces(packed_points, sizes, cell_rows)
    )
    routed_points = packed_points.mapInArrow(
        partial(_route, boxes=boxes, k=k), _PACKED_BATCH_SCHEMA
    )
    routed_queries = materialize(
        queries.select(point_columns).mapInArrow(
            lambda batches: _route(_pack(batches), boxes), _PACKED_BATCH_SCHEMA
        )
    )
    results, num_tasks = _cogroup_by_cell(
        routed_queries,
        routed_points,
        partial(_ask_at_home, boxes=boxes, k=k),
        task_rows,
    )
    if max(sizes.values(), default=0) > cell_rows:
        home_output = materialize(results)
        is_result = col("cell") == _RESULTS_CELL
        remote_results, _ = _cogroup_by_cell(
            home_output.where(~is_result),
            routed_points,
            partial(_search_remote_cell, k=k),
            task_rows,
        )
        results = home_output.where(is_result).unionByName(remote_results)
    query_groups = results.repartition(num_tasks, "space", "party").groupBy(
        "space", "party"
    )
    return query_groups.applyInArrow(
        lambda group: _merge_neighbours(group, k),
        f"space int, id bigint, {NEIGHBOURS_COLUMN}",
    )
