"""Exact k-nearest-neighbour search without an all-pairs comparison.

Each query first searches its own cell, which gives an upper bound on the distance to its neighbours. It then searches
only the other cells within that bound. Inside each task, the same two steps are repeated on small bounding boxes.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    flatten,
    get,
    least,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from tiercast.functions.columns import seeded_hash
from tiercast.operators.blocks import to_numpy
from tiercast.operators.cells import Cells
from tiercast.operators.joins import has_duplicate_keys
from tiercast.operators.parcels import search_in_batches
from tiercast.operators.shortlists import (
    NEIGHBOURS_COLUMN,
    find_nearest_pairs,
    build_neighbour_lists,
)
from tiercast.session import materialize

_SEARCH_RESULT_SCHEMA = (
    f"space int, id bigint, point array<double>, {NEIGHBOURS_COLUMN}"
)


def _search_cell(
    visitors: pa.Table,
    residents: pa.Table,
    k: int,
    scales: Sequence[float],
    reach: float,
) -> pa.Table:
    """For each query in ``visitors``, find the k nearest points in ``residents`` within squared distance ``limit``."""
    points, ids, values = (
        to_numpy(residents[name]) for name in ("point", "id", "value")
    )
    queries, limits = (to_numpy(visitors[name]) for name in ("point", "limit"))
    scale = scales[residents["space"][0].as_py()] if scales else 1.0
    query_idx, point_idx, distances = find_nearest_pairs(
        queries, limits, points, ids, k, scale, reach
    )
    neighbours = build_neighbour_lists(
        len(visitors), query_idx, distances, ids[point_idx], values[point_idx]
    )
    return visitors.select(["space", "id", "point"]).append_column(
        "neighbours", neighbours
    )


def merged_neighbours(k: int) -> Column:
    """Return an aggregate that merges ``neighbours`` arrays and keeps the k nearest."""
    return F.slice(sort_array(flatten(collect_list("neighbours"))), 1, k).alias(
        "neighbours"
    )


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    scales: Sequence[float] = (),
    radius: float = math.inf,
    reach: float = 1.0,
) -> DataFrame:
    """For each query ``(space, id, point)``, find the nearest ``points`` ``(space, id, point, value)`` in its space.

    Returns ``space``, ``id`` and ``neighbours``: up to k ``(distance, id, value)`` structs, sorted by distance and
    then id. Queries whose space has no points are omitted. ``scales`` multiplies each space's squared distances.
    Points beyond ``radius`` may be omitted. A ``reach`` below 1 makes the search approximate: it prunes cells and
    boxes farther away than this fraction of the distance bound found in the query's own cell or box.
    """
    if reach == 1 and radius == math.inf and not scales:
        matches = search_in_batches(queries, points, k)
        return (
            matches.groupBy("space", "id").agg(merged_neighbours(k))
            if has_duplicate_keys(queries, ["space", "id"])
            else matches
        )
    # Among duplicate points, only the k lowest ids can be selected. Spark applies this limit before the shuffle.
    # Partition by a 128-bit hash, since sorting by the arrays themselves is many times slower.
    hash_keys = [seeded_hash(seed, "space", "point") for seed in (1, 2)]
    duplicate_rank = row_number().over(Window.partitionBy(*hash_keys).orderBy("id"))
    candidates = points.withColumn("_place", duplicate_rank).where(col("_place") <= k)
    cells = Cells(materialize(candidates.select("space", "id", "point", "value")))
    return nearest_neighbours_in_cells(queries, cells, k, scales, radius, reach)


def nearest_neighbours_in_cells(
    queries: DataFrame,
    cells: Cells,
    k: int,
    scales: Sequence[float] = (),
    radius: float = math.inf,
    reach: float = 1.0,
) -> DataFrame:
    """Run the ``nearest_neighbours`` search on points already partitioned into cells. Assumes few duplicate points."""
    search = partial(_search_cell, k=k, scales=scales, reach=reach)

    def to_squared_limit(distance: Column) -> Column:
        scale = lit(list(scales))[col("space")] if scales else 1.0
        return distance * distance * (1 + 1e-12) / scale

    bounded_queries = queries.select(
        "space", "id", "point", to_squared_limit(lit(radius)).alias("limit")
    )
    matches = cells.meet(cells.at_home(bounded_queries), search, _SEARCH_RESULT_SCHEMA)
    if cells.is_divided:
        matches = materialize(
            matches.groupBy("space", "id").agg(
                first("point").alias("point"), merged_neighbours(k)
            )
        )
        limit = to_squared_limit(
            least(get("neighbours", k - 1)["distance"], lit(radius))
        )
        bounded_queries = matches.select(
            "space",
            "id",
            "point",
            limit.alias("limit"),
            (limit * reach**2).alias("ball"),
        )
        matches = matches.unionByName(
            cells.meet(cells.abroad(bounded_queries), search, _SEARCH_RESULT_SCHEMA)
        )
    return matches.groupBy("space", "id").agg(merged_neighbours(k))


def mean_value(neighbours: Column) -> Column:
    return try_divide(
        aggregate(neighbours["value"], lit(0.0), lambda acc, x: acc + x),
        size(neighbours),
    )


def distance_weighted_value(neighbours: Column) -> Column:
    """Return the inverse-distance-weighted mean, or the mean of the zero-distance neighbours if there are any."""
    weighted_sum = aggregate(
        neighbours, lit(0.0), lambda acc, x: acc + x["value"] / x["distance"]
    )
    total_weight = aggregate(
        neighbours, lit(0.0), lambda acc, x: acc + 1 / x["distance"]
    )
    exact_matches = F.filter(neighbours, lambda x: x["distance"] == 0)
    return when(
        get(neighbours, 0)["distance"] > 0, weighted_sum / total_weight
    ).otherwise(mean_value(exact_matches))
