"""Spatial co-partitioning that colocates nearby points in one task without shuffling point pairs.

Point tables have a ``space`` (so independent problems can share Spark jobs), an ``id`` and a ``point`` array. Each
space is partitioned into cells with roughly equal point counts. Reference points (``residents``) stay in their cell;
query points are routed to their own cell and replicated to every cell that intersects their search radius.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from tiercast.functions.columns import seeded_hash
from tiercast.functions.geometry import Boxes
from tiercast.operators.blocks import Block, to_numpy
from tiercast.operators.joins import BROADCAST_ROWS, join_lookup
from tiercast.schema import SEED
from tiercast.session import materialize, ship_package, get_shuffle_partitions
from tiercast.sources.reports import create_report_table

# A task processes at most MAX_CELL_ROWS reference points and as many query points. Cells shrink to increase
# parallelism, down to the configured minimum. The cell count is capped, which also bounds the sample used to compute
# cell boundaries.
MAX_CELL_ROWS = 200_000
MIN_CELL_ROWS_SETTING = "spark.tiercast.minCellRows"
SAMPLE_PER_CELL = 64

_MIN_CELL_ROWS = 16_000
_MAX_CELLS = 32_768
_CELL_KEYS = ["space", "cell"]


def _rows_per_cell(df: DataFrame) -> dict[tuple[int, int], int]:
    return {
        (space, cell): count
        for space, cell, count in df.groupBy(_CELL_KEYS).count().collect()
    }


def _iter_cell_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """Yield ``(cell key, table)`` chunks of consecutive rows from one cell. ``limit`` is a soft cap on chunk rows."""
    current_cell, buffer, n_rows = None, [], 0
    for batch in filter(len, batches):
        cells = np.column_stack([to_numpy(batch[name]) for name in _CELL_KEYS])
        starts = np.flatnonzero(
            np.append(True, (cells[1:] != cells[:-1]).any(axis=1))
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            cell = tuple(cells[start].tolist())
            if buffer and (cell != current_cell or n_rows >= limit):
                yield current_cell, pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
            buffer.append(batch[start:stop])
            current_cell, n_rows = cell, n_rows + stop - start
    if buffer:
        yield current_cell, pa.Table.from_batches(buffer)


def cell_sizes(spark: SparkSession, n_points: int) -> tuple[int, int]:
    """Return the maximum rows per task and the target maximum rows per cell for ``n_points`` total points."""
    min_cell_rows = int(spark.conf.get(MIN_CELL_ROWS_SETTING, str(_MIN_CELL_ROWS)))
    task_rows = min(
        MAX_CELL_ROWS,
        2 * max(min_cell_rows, n_points // spark.sparkContext.defaultParallelism),
    )
    return task_rows, max(task_rows // 2, math.ceil(n_points / _MAX_CELLS))


def _partition_spaces(
    points: DataFrame, sizes: dict[int, int], cell_rows: int
) -> tuple[dict[int, Boxes], dict]:
    """Use a sample to partition spaces with more than ``cell_rows`` points and estimate each cell's row count."""
    boxes = dict.fromkeys(sizes, Boxes(np.empty((0, 0)), SAMPLE_PER_CELL))
    counts = {(space, 0): size for space, size in sizes.items()}
    if large_spaces := [space for space, size in sizes.items() if size > cell_rows]:
        is_sampled = (
            pmod(seeded_hash(SEED, "space", "id"), lit(cell_rows)) < SAMPLE_PER_CELL
        )
        sample_df = points.where(is_sampled & col("space").isin(large_spaces)).select(
            "space", "id", "point"
        )
        sample = Block.of(sample_df.toArrow().sort_by("id"))
        for space in np.unique(sample["space"]).tolist():
            coords = sample["point"][sample["space"] == space]
            boxes[space] = Boxes(coords, SAMPLE_PER_CELL)
            counts |= {
                (space, cell): sizes[space] * len(idx) // len(coords)
                for cell, idx in boxes[space].homes(coords)
            }
    return boxes, counts


class Cells:
    """A spatial partitioning of ``points``, which is scanned more than once and should be cheap to recompute.

    ``residents`` holds the points with their assigned ``cell``. It is materialized if any space has multiple cells,
    unless ``read_once`` is set.
    """

    def __init__(self, points: DataFrame, read_once: bool = False):
        spark = points.sparkSession
        ship_package(spark)
        sizes = dict(points.groupBy("space").count().collect())
        self._cores = spark.sparkContext.defaultParallelism
        self._task_rows, cell_rows = cell_sizes(spark, sum(sizes.values()))
        boxes, self._hosts = _partition_spaces(points, sizes, cell_rows)
        self.is_divided = any(space_boxes.count > 1 for space_boxes in boxes.values())
        self._boxes = spark.sparkContext.broadcast(boxes)
        self._gathered = False
        self.residents = self.at_home(points)
        if self.is_divided and not read_once:
            self.residents = materialize(self.residents)
            self._hosts = _rows_per_cell(self.residents)

    def hosting(self, references: DataFrame, colocated: bool = False) -> "Cells":
        """Return a copy with the same cells and a subset of the reference points, which may have extra columns.

        Set ``colocated`` if the rows are already grouped by cell, as in the output of ``inside``, so that small
        query sets can be broadcast to them.
        """
        clone = copy(self)
        clone.residents = references
        clone._gathered = colocated
        return clone

    def inside(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each cell's reference points, salting oversized cells into separate slices."""
        spark = self.residents.sparkSession
        slices = [
            (*cell, math.ceil(count / self._task_rows))
            for cell, count in self._hosts.items()
        ]
        slices_df = create_report_table(
            spark, slices, "space int, cell int, slice bigint"
        )
        salted_df = join_lookup(
            self.residents, slices_df, _CELL_KEYS, len(slices)
        ).withColumn("slice", pmod(xxhash64("id"), "slice"))
        n_partitions = max(
            1,
            2 * min(sum(count for *_, count in slices), get_shuffle_partitions(spark)),
        )
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)
        groups = salted_df.repartition(n_partitions, *_CELL_KEYS, "slice").groupBy(
            *_CELL_KEYS, "slice"
        )
        return groups.applyInArrow(
            lambda table: func(table).cast(arrow_schema), spark_schema
        )

    def _route(
        self, df: DataFrame, find_cells: Callable[[int, Boxes, Block], Iterator]
    ) -> DataFrame:
        """Replicate rows to the cells that ``find_cells(space, boxes, block)`` yields as ``(cell, row indices)``."""
        broadcast_boxes = self._boxes

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spaces = to_numpy(batch["space"])
                for space in broadcast_boxes.value.keys() & set(
                    np.unique(spaces).tolist()
                ):
                    rows = batch.filter(spaces == space)
                    if routes := dict(
                        find_cells(space, broadcast_boxes.value[space], Block.of(rows))
                    ):
                        cells = np.repeat(
                            np.array(list(routes), np.int32),
                            list(map(len, routes.values())),
                        )
                        yield rows.take(
                            np.concatenate(list(routes.values()))
                        ).append_column("cell", pa.array(cells))

        return df.mapInArrow(
            route_batches, StructType([*df.schema, StructField("cell", IntegerType())])
        )

    def at_home(self, df: DataFrame) -> DataFrame:
        """Add a ``cell`` column identifying the cell that contains each row's point."""
        if not self.is_divided:
            return df.withColumn("cell", lit(0))
        return self._route(df, lambda _, boxes, block: boxes.homes(block["point"]))

    def abroad(self, df: DataFrame, label_col: str | None = None) -> DataFrame:
        """Replicate each row to every other ``cell`` within its search radius; ``ball`` holds the squared radius.

        If ``label_col`` is given, skip cells whose reference points all have the same label as the row.
        """
        if label_col is None:
            return self._route(
                df,
                lambda _, boxes, block: boxes.within_reach(
                    block["point"], block["ball"]
                ),
            )
        label_ranges = {
            space: np.zeros((boxes.count, 2), np.int64)
            for space, boxes in self._boxes.value.items()
        }
        bounds_df = self.residents.groupBy(_CELL_KEYS).agg(
            F.min(label_col), F.max(label_col)
        )
        for space, cell, *bounds in bounds_df.collect():
            label_ranges[space][cell] = bounds

        def find_cells(space: int, boxes: Boxes, block: Block) -> Iterator:
            def has_other_labels(indices: np.ndarray, cells: slice) -> np.ndarray:
                labels = block[label_col][indices]
                return (labels != label_ranges[space][cells].min()) | (
                    labels != label_ranges[space][cells].max()
                )

            return boxes.within_reach(block["point"], block["ball"], has_other_labels)

        return self._route(df, find_cells)

    def _meet_in_place(
        self, queries: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        """Broadcast the queries and apply ``func`` to each cell's chunks without shuffling the reference points."""
        query_table = queries.toArrow().sort_by(
            [(name, "ascending") for name in _CELL_KEYS]
        )
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_table)
        task_rows = self._task_rows

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries_by_cell = defaultdict(list)
            for cell, query_chunk in _iter_cell_chunks(
                broadcast_queries.value.to_batches(task_rows), task_rows
            ):
                queries_by_cell[cell].append(query_chunk)
            for cell, reference_chunk in _iter_cell_chunks(batches, task_rows):
                for query_chunk in queries_by_cell[cell]:
                    yield from func(query_chunk, reference_chunk).to_batches()

        has_queries = col("cell").isin(query_table["cell"].unique().to_pylist())
        return (
            self.residents.where(has_queries)
            .coalesce(2 * self._cores)
            .mapInArrow(process_partition, schema)
        )

    def meet(
        self,
        queries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(queries, references)`` to the query and reference points of each cell.

        Both sides of an oversized cell are split into slices of bounded size, and every query slice is paired with
        every reference slice. A query point may therefore appear in the output of several tasks.
        """
        queries = materialize(queries)
        query_counts = {
            cell: count
            for cell, count in _rows_per_cell(queries).items()
            if cell in self._hosts
        }
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)

        def apply_if_nonempty(left: pa.Table, right: pa.Table) -> pa.Table:
            return (
                func(left, right).cast(arrow_schema)
                if len(left) and len(right)
                else arrow_schema.empty_table()
            )

        if self._gathered and sum(query_counts.values()) <= BROADCAST_ROWS:
            return self._meet_in_place(queries, apply_if_nonempty, spark_schema)
        queries_per_slice = min(
            self._task_rows, sum(query_counts.values()) // self._cores + 1_000
        )
        slices = [
            (
                *cell,
                math.ceil(count / queries_per_slice),
                math.ceil(self._hosts[cell] / self._task_rows),
            )
            for cell, count in query_counts.items()
        ]
        slices_schema = (
            "space int, cell int, visitor_slices bigint, resident_slices bigint"
        )
        slices_df = create_report_table(queries.sparkSession, slices, slices_schema)
        keys = [*_CELL_KEYS, "visitor_slice", "resident_slice"]
        n_slice_pairs = sum(left * right for *_, left, right in slices)
        n_partitions = max(
            1, 2 * min(n_slice_pairs, get_shuffle_partitions(queries.sparkSession))
        )

        def salt_and_group(df: DataFrame, salt_col: str, other_col: str) -> GroupedData:
            salted_df = join_lookup(df, slices_df, _CELL_KEYS, len(slices)).withColumn(
                salt_col, pmod(xxhash64("id"), col(f"{salt_col}s"))
            )
            replicated_df = salted_df.withColumn(
                other_col,
                explode(sequence(lit(0).cast("long"), col(f"{other_col}s") - 1)),
            )
            aliased_cols = [
                col(name).alias(name)
                for name in (*df.columns, "visitor_slice", "resident_slice")
            ]
            return (
                replicated_df.select(aliased_cols)
                .repartition(n_partitions, *keys)
                .groupBy(*keys)
            )

        left = salt_and_group(queries, "visitor_slice", "resident_slice")
        return left.cogroup(
            salt_and_group(self.residents, "resident_slice", "visitor_slice")
        ).applyInArrow(apply_if_nonempty, spark_schema)
