"""KNN imputation of missing numeric values from the most similar customers."""

import math
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bit_count,
    coalesce,
    col,
    first,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from tiercast.config import CleaningConfig
from tiercast.features.cleaning import (
    Cleaner,
    apply_numeric_floor,
    neighbour_fill_name,
    neighbour_fill_names,
)
from tiercast.functions.columns import finite_or_null
from tiercast.functions.geometry import rank_duplicate_points
from tiercast.operators.blocks import to_numpy
from tiercast.operators.cells import Cells
from tiercast.operators.joins import join_lookup
from tiercast.operators.neighbours import mean_value, merged_neighbours
from tiercast.operators.shortlists import (
    NEIGHBOURS_COLUMN,
    find_nearest_pairs,
    build_neighbour_lists,
)
from tiercast.schema import KEY, require_columns
from tiercast.session import new_scratch_path, materialize, materialize_as_parquet
from tiercast.sources.files import StoredTable
from tiercast.sources.reports import create_report_table

_MISSING_CELL_KEYS = ["id", "position", "pattern"]
_NEIGHBOURS_SCHEMA = (
    f"id bigint, position int, pattern int, point array<double>, {NEIGHBOURS_COLUMN}"
)


def _encode_missing_patterns(
    df: DataFrame, config: CleaningConfig, key: str
) -> DataFrame:
    """Return ``id``, the floored ``values``, and a ``pattern`` bitmask marking the non-null values."""
    values = apply_numeric_floor(
        {name: finite_or_null(name) for name in config.numerics}, config
    ).values()
    pattern = sum(
        value.isNotNull().cast("int") * 2**position
        for position, value in enumerate(values)
    )
    return df.select(
        col(key).alias("id"), array(*values).alias("values"), pattern.alias("pattern")
    )


def _point_column(n_cols: int, fill_value: float) -> Column:
    return array(
        *[coalesce(col("values")[i], lit(fill_value)) for i in range(n_cols)]
    ).alias("point")


def _search_donors(gaps: pa.Table, donors: pa.Table, k: int) -> pa.Table:
    """Find the k nearest donors in one spatial cell for each missing value.

    Distances use the columns present in both rows. The search is limited to the squared radius in ``ball``.
    """
    values = to_numpy(donors["point"])
    ids = to_numpy(donors["id"])
    n_cols = values.shape[1]
    shared_masks = to_numpy(gaps["pattern"]) & donors["space"][0].as_py()
    results = []
    for shared_mask in np.unique(shared_masks).tolist():
        axes = [axis for axis in range(n_cols) if shared_mask >> axis & 1]
        batch = gaps.filter(shared_masks == shared_mask)
        queries, sq_radii, positions = (
            to_numpy(batch[name]) for name in ("point", "ball", "position")
        )
        eligible = np.flatnonzero(rank_duplicate_points(values[:, axes], ids)[1] < k)
        candidates = (values[np.ix_(eligible, axes)], ids[eligible])
        query, point, distance = find_nearest_pairs(
            queries[:, axes], sq_radii, *candidates, k, n_cols / len(axes)
        )
        donor = eligible[point]
        neighbours = build_neighbour_lists(
            len(batch), query, distance, ids[donor], values[donor, positions[query]]
        )
        results.append(
            batch.select([*_MISSING_CELL_KEYS, "point"]).append_column(
                "neighbours", neighbours
            )
        )
    return pa.concat_tables(results)


def _find_nearest_donors(
    recipients: DataFrame, donors: DataFrame, n_cols: int, k: int
) -> DataFrame:
    """Return the ``neighbours`` of each missing value ``(id, position)`` that has at least one donor.

    Donors are spatially partitioned once, with one search space per missingness pattern. A query is assigned to every
    cell that matches its non-null columns. Its cells in the largest eligible space are searched first, which bounds
    the search radius for all other cells.
    """
    counts = dict(donors.groupBy("pattern").count().collect())
    by_size = sorted(counts, key=lambda pattern: (-counts[pattern], pattern))
    routes = [
        (pattern, position, donor_pattern, rank == 0)
        for (pattern,), position in product(
            recipients.select("pattern").distinct().collect(), range(n_cols)
        )
        for rank, donor_pattern in enumerate(
            p for p in by_size if pattern & p and (p & ~pattern) >> position & 1
        )
    ]
    routes_df = create_report_table(
        recipients.sparkSession,
        routes,
        "pattern int, position int, space int, largest boolean",
    )
    cells = Cells(
        materialize(
            donors.select(
                col("pattern").alias("space"), "id", _point_column(n_cols, 0.0)
            )
        )
    )
    search = partial(_search_donors, k=k)

    queries = recipients.select(
        "id", "pattern", _point_column(n_cols, math.nan), lit(math.inf).alias("ball")
    )
    queries = join_lookup(queries, routes_df.where("largest"), ["pattern"], len(routes))
    matches = cells.meet(cells.at_home(queries), search, _NEIGHBOURS_SCHEMA)
    matches = materialize(
        matches.groupBy(_MISSING_CELL_KEYS).agg(
            first("point").alias("point"), merged_neighbours(k)
        )
    )

    radius = coalesce(get("neighbours", k - 1)["distance"], lit(math.inf))
    shared_fraction = bit_count(col("pattern").bitwiseAND(col("space"))) / n_cols
    queries = join_lookup(matches, routes_df, ["pattern", "position"], len(routes))
    queries = queries.withColumn(
        "ball", radius * radius * shared_fraction * (1 + 1e-12)
    ).drop("neighbours")
    probes = cells.at_home(queries.where("NOT largest"))
    if cells.is_divided:
        probes = probes.unionByName(cells.abroad(queries))
    extra_matches = cells.meet(probes, search, _NEIGHBOURS_SCHEMA).where(
        size("neighbours") > 0
    )
    return (
        matches.unionByName(extra_matches)
        .groupBy("id", "position")
        .agg(merged_neighbours(k))
    )


def compute_neighbour_fills(
    df: DataFrame,
    donors: DataFrame,
    config: CleaningConfig = CleaningConfig(),
    key: str = KEY,
) -> DataFrame:
    """Return one row per missing value in ``df``, imputed as the mean of the nearest ``donors`` that have a value.

    Two rows are compared on the columns present in both, and the squared distance is scaled up to the full column
    count. This is not a true metric, but it is Euclidean for each pair of missingness patterns, so each pair is
    searched exactly and the nearest results are merged. Values with no donor fall back to the column mean.
    """
    n_cols = len(config.numerics)
    k = config.fill_neighbours
    recipients = _encode_missing_patterns(df, config, key).where(
        col("pattern") != 2**n_cols - 1
    )
    encoded_donors = _encode_missing_patterns(donors, config, KEY)
    nearest = _find_nearest_donors(recipients, encoded_donors, n_cols, k)

    means = encoded_donors.agg(
        *[avg(col("values")[position]) for position in range(n_cols)]
    ).first()
    fallback = array(*[lit(mean).cast("double") for mean in means])[col("position")]
    missing = recipients.select(
        "id", posexplode("values").alias("position", "value")
    ).where(col("value").isNull())
    return missing.join(nearest.hint("merge"), ["id", "position"], "left").select(
        col("id").alias(key),
        lit(list(config.numerics))[col("position")].alias("column_name"),
        coalesce(mean_value(col("neighbours")), fallback).alias("imputed"),
        coalesce(array_size("neighbours"), lit(0)).alias("donors"),
    )


def with_neighbour_fills(
    df: DataFrame, donors: DataFrame, config: CleaningConfig, key: str = KEY
) -> DataFrame:
    """Add the fill columns read by a cleaner with ``numeric_fill='knn'``. ``key`` must be unique in ``df``."""
    fill_exprs = {
        name: F.max(when(col("column_name") == name, col("imputed")))
        for name in config.numerics
    }
    grouped_fills = compute_neighbour_fills(df, donors, config, key).groupBy(key)
    pivoted_df = grouped_fills.agg(
        *[expr.alias(neighbour_fill_name(name)) for name, expr in fill_exprs.items()]
    )
    return df.join(pivoted_df.hint("merge"), key, "left")


def get_missing_fill_columns(df: DataFrame, config: CleaningConfig) -> list[str]:
    return [name for name in neighbour_fill_names(config) if name not in df.columns]


def store_donors(df: DataFrame, config: CleaningConfig) -> StoredTable:
    donors = StoredTable(new_scratch_path(df.sparkSession, "donors"))
    df.select(KEY, *config.numerics).write.parquet(donors.path)
    return donors


def ensure_neighbour_fills(cleaner: Cleaner, df: DataFrame) -> DataFrame:
    """Add KNN fill columns from the cleaner's stored donors if they are required and not already present."""
    if not get_missing_fill_columns(
        require_columns(df, cleaner.config.input_columns), cleaner.config
    ):
        return df
    if df.isStreaming:
        raise ValueError(
            "filling from neighbours is a join, so score each micro-batch in foreachBatch"
        )
    indexed_df = materialize_as_parquet(
        df.withColumn("_row", monotonically_increasing_id())
    )
    donors = df.sparkSession.read.parquet(cleaner.donors.path)
    return with_neighbour_fills(indexed_df, donors, cleaner.config, "_row").drop("_row")
