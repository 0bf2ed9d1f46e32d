"""Cluster validity indices using Euclidean distance: silhouette, Calinski-Harabasz and Davies-Bouldin."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.functions.columns import finite_or_null, seeded_hash
from tiercast.functions.geometry import paired_squared_distances, squared_distances
from tiercast.operators.blocks import to_numpy
from tiercast.operators.joins import join_lookup
from tiercast.schema import KEY, NUMERIC_COLUMNS, SEED
from tiercast.segments.points import squared_distance
from tiercast.session import materialize, ship_package

# Number of points (anchors) sampled to represent a large segment, and the limit on anchors or centroids per task.
NUM_ANCHORS = 512
MAX_BROADCAST_POINTS = 250_000

_SEGMENT_KEYS = ["labelling", "segment"]
_MATRIX_CELLS = 2_000_000
_ANCHORED_ROWS = 256


def _calibrate_weights(
    anchors: list[dict], centroid: list[float], totals: list[float]
) -> list[float]:
    """Calibrate sampling weights so that the anchors reproduce the exact statistics of their segment.

    The targets are the centroid and ``totals``: the count and the sums of distances and squared distances to it. This
    regression estimator removes most of the sampling error from mean distances. Anchors sampled with probability 1
    keep weight 1 before normalisation.
    """
    weights = np.array([anchor["weight"] for anchor in anchors])
    offsets = np.array([anchor["point"] for anchor in anchors]) - centroid
    design_matrix = np.column_stack(
        [np.linalg.norm(offsets, axis=1)[:, None] ** [0, 1, 2], offsets]
    )
    weighted_design = design_matrix.T * weights * (weights - 1)
    residuals = (
        np.concatenate([totals, np.zeros(len(centroid))]) - weights @ design_matrix
    )
    return (
        (
            weights
            + np.linalg.lstsq(weighted_design @ design_matrix, residuals)[0]
            @ weighted_design
        )
        / totals[0]
    ).tolist()


def _calibrate_batch(*columns: pa.Array) -> pa.Array:
    weights = map(_calibrate_weights, *(column.to_pylist() for column in columns))
    return pa.array(list(weights), pa.list_(pa.float64()))


def _compute_silhouette_distances(
    rows: pa.RecordBatch, segments: pa.Table
) -> list[np.ndarray]:
    """Return each point's mean distance to its own segment and to the nearest other one, among ``segments``.

    The mean distance is bounded by the centroid distance and the RMS distance, so most segments can be pruned.
    """
    points = to_numpy(rows["point"])
    is_own_segment = to_numpy(pc.index_in(rows["segment"], segments["segment"]))[
        :, None
    ] == np.arange(len(segments))
    lower_bounds = squared_distances(points, to_numpy(segments["centroid"]))
    upper_bounds = lower_bounds + to_numpy(segments["variance"])
    is_candidate = is_own_segment | (
        lower_bounds
        <= np.where(is_own_segment, np.inf, upper_bounds).min(axis=1, keepdims=True)
    )
    mean_distances = np.full(lower_bounds.shape, np.inf)
    for segment in np.flatnonzero(is_candidate.any(axis=0)):
        (row_indices,) = is_candidate[:, segment].nonzero()
        anchors, weights = (
            to_numpy(segments[name][segment].values) for name in ("anchors", "weights")
        )
        for chunk_indices in np.split(
            row_indices, range(_ANCHORED_ROWS, len(row_indices), _ANCHORED_ROWS)
        ):
            sq_distances = squared_distances(points[chunk_indices], anchors)
            mean_distances[chunk_indices, segment] = (
                np.sqrt(sq_distances, out=sq_distances) @ weights
            )
    return [
        np.where(is_own_segment, mean_distances, np.inf).min(axis=1),
        np.where(is_own_segment, np.inf, mean_distances).min(axis=1),
    ]


def _max_davies_bouldin_ratio(
    rows: pa.RecordBatch, segments: pa.Table
) -> list[np.ndarray]:
    centroids = to_numpy(segments["centroid"])
    scatters = to_numpy(segments["scatter"])
    max_ratios = np.empty(len(rows))
    for row_index, (centroid, scatter) in enumerate(
        zip(to_numpy(rows["centroid"]), to_numpy(rows["scatter"]))
    ):
        centroid_distances = np.sqrt(paired_squared_distances(centroids, centroid))
        is_distinct = centroid_distances > 1e-12
        max_ratios[row_index] = (
            (scatter + scatters[is_distinct]) / centroid_distances[is_distinct]
        ).max(initial=-np.inf)
    return [max_ratios]


def _compute_against_segments(
    rows: DataFrame,
    segments: DataFrame,
    num_buckets: int,
    compute_fn: Callable,
    passthrough_columns: list[str],
    result_ddl: str,
) -> DataFrame:
    """Apply ``compute_fn`` to all rows and the segments of the same labelling, once per segment bucket.

    A single bucket is broadcast. Otherwise, rows are also bucketed to bound their size, and each pair is cogrouped.
    """
    schema = StructType(
        [*rows.select(passthrough_columns).schema, *StructType.fromDDL(result_ddl)]
    )

    def process_batches(
        batches: Iterator[pa.RecordBatch], segment_table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labelling in pc.unique(batch["labelling"]):
                matching_rows, matching_segments = (
                    side.filter(pc.equal(side["labelling"], labelling))
                    for side in (batch, segment_table)
                )
                chunk_size = math.ceil(
                    _MATRIX_CELLS / max(len(matching_segments), NUM_ANCHORS)
                )
                for start in range(
                    0, len(matching_rows) if len(matching_segments) else 0, chunk_size
                ):
                    chunk = matching_rows.slice(start, chunk_size)
                    yield pa.record_batch(
                        [
                            *chunk.select(passthrough_columns).columns,
                            *compute_fn(chunk, matching_segments),
                        ],
                        schema.names,
                    )

    if num_buckets == 1:
        broadcast_segments = rows.sparkSession.sparkContext.broadcast(
            segments.toArrow()
        )
        return rows.mapInArrow(
            lambda batches: process_batches(batches, broadcast_segments.value), schema
        )

    def process_cogroup(row_table: pa.Table, segment_table: pa.Table) -> pa.Table:
        result_batches = list(process_batches(row_table.to_batches(), segment_table))
        return (
            pa.Table.from_batches(result_batches)
            if result_batches
            else to_arrow_schema(schema).empty_table()
        )

    def bucket_and_replicate(
        df: DataFrame,
        hash_columns: list[str],
        bucket_spec: tuple[str, int],
        replica_spec: tuple[str, int],
    ) -> GroupedData:
        bucket_columns = [
            pmod(F.hash(*hash_columns), lit(bucket_spec[1])).alias(bucket_spec[0]),
            explode(sequence(lit(0), lit(replica_spec[1] - 1))).alias(replica_spec[0]),
        ]
        return df.select(
            *[col(name).alias(name) for name in df.columns], *bucket_columns
        ).groupBy("piece", "part")

    row_bucket_spec = ("piece", rows.count() // MAX_BROADCAST_POINTS + 1)
    cogrouped = bucket_and_replicate(
        rows, passthrough_columns, row_bucket_spec, ("part", num_buckets)
    ).cogroup(
        bucket_and_replicate(
            segments, _SEGMENT_KEYS, ("part", num_buckets), row_bucket_spec
        )
    )
    return cogrouped.applyInArrow(process_cogroup, schema)


class Segmentations:
    """Evaluates labelled points ``(labelling, customer_id, segment, point)``, treating each labelling independently.

    Indices are null for a labelling with fewer than two segments or with one segment per point. The input is read
    several times without being persisted, because relabelling is cheaper than storing a copy per labelling.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        dimensions: int = len(NUMERIC_COLUMNS),
        broadcast_points: int = MAX_BROADCAST_POINTS,
    ):
        ship_package(labelled_df.sparkSession)
        self._axes = range(dimensions)
        self._broadcast_points = broadcast_points
        self.labelled = labelled_df = labelled_df.select(*_SEGMENT_KEYS, KEY, "point")
        coordinates = [col("point")[axis] for axis in self._axes]
        self.profiles = materialize(
            labelled_df.groupBy(_SEGMENT_KEYS).agg(
                count("*").alias("customers"),
                F.min(KEY).alias("lowest_id"),
                array(*map(avg, coordinates)).alias("centroid"),
                sum(map(var_pop, coordinates)).alias("variance"),
            )
        )
        self.members = join_lookup(
            labelled_df, self.profiles, _SEGMENT_KEYS
        ).withColumn(
            "squared_distance", squared_distance("point", "centroid", dimensions)
        )

    def _parts(self, num_points: int) -> int:
        return max(1, math.ceil(num_points / self._broadcast_points))

    def _with_overall(self, segments: DataFrame, **metrics) -> DataFrame:
        """Add per-labelling aggregates to each segment. Metrics are null where the indices are undefined."""
        segments = materialize(segments)
        is_defined = (count("*") >= 2) & (count("*") < F.sum("customers"))
        overall_df = segments.groupBy("labelling").agg(
            F.sum("customers").alias("n"),
            count("*").cast("int").alias("n_clusters"),
            is_defined.alias("defined"),
            *[when(is_defined, metric).alias(name) for name, metric in metrics.items()],
        )
        return join_lookup(segments, overall_df, ["labelling"])

    def _anchored(self, anchors: int) -> DataFrame:
        """Sample approximately ``anchors`` points per segment, with calibrated ``weights`` that sum to 1."""
        segment_size = col("customers")
        sq_distance = col("squared_distance")
        importance = (1 + coalesce(try_divide(sq_distance, "variance"), lit(1.0))) / 2
        inclusion_prob = when(segment_size <= anchors, 1.0).otherwise(
            least(anchors * importance / segment_size, lit(1.0))
        )
        is_sampled = (
            shiftrightunsigned(seeded_hash(SEED, KEY), 11) / 2.0**53 < inclusion_prob
        )
        segments = self.members.groupBy(_SEGMENT_KEYS).agg(
            sort_array(
                collect_list(
                    when(
                        is_sampled,
                        struct((1 / inclusion_prob).alias("weight"), "point"),
                    )
                )
            ).alias("drawn"),
            array(count("*"), F.sum(sqrt(sq_distance)), F.sum(sq_distance)).alias(
                "totals"
            ),
            first("centroid").alias("centroid"),
            first("variance").alias("variance"),
        )
        weights = arrow_udf(_calibrate_batch, "array<double>")(
            "drawn", "centroid", "totals"
        )
        return segments.withColumns(
            {"weights": weights, "anchors": col("drawn.point")}
        ).drop("drawn", "totals")

    def silhouettes(self, anchors: int = NUM_ANCHORS) -> DataFrame:
        """Return each segment's mean ``silhouette`` and the ``overall_silhouette`` of its labelling.

        Every point is scored. Distances to segments of up to ``anchors`` points are exact. Larger segments use an
        importance sample of about that size, which oversamples outliers and is reweighted to correct the bias.
        """
        segment_size = col("customers")
        anchors_df = materialize(self._anchored(anchors))
        passthrough_columns = [*_SEGMENT_KEYS, KEY, "customers"]
        num_buckets = self._parts(
            anchors_df.agg(F.sum(size("anchors"))).first()[0] or 0
        )
        points_df = self.members.select(*passthrough_columns, "point")
        distances_df = _compute_against_segments(
            points_df,
            anchors_df,
            num_buckets,
            _compute_silhouette_distances,
            passthrough_columns,
            "own double, next double",
        )
        if num_buckets > 1:
            distances_df = distances_df.groupBy(passthrough_columns).agg(
                F.min("own").alias("own"), F.min("next").alias("next")
            )

        intra_distance = try_divide(col("own") * segment_size, segment_size - 1)
        nearest_distance = col("next")
        silhouette = coalesce(
            try_divide(
                nearest_distance - intra_distance,
                greatest(intra_distance, nearest_distance),
            ),
            lit(0.0),
        )
        segments = distances_df.groupBy(*_SEGMENT_KEYS, "customers").agg(
            avg(silhouette).alias("silhouette")
        )
        metrics_df = self._with_overall(
            segments,
            overall_silhouette=F.sum(segment_size * col("silhouette"))
            / F.sum(segment_size),
        )
        return metrics_df.withColumn(
            "silhouette", when(col("defined"), col("silhouette"))
        ).drop("defined")

    def dispersion(self) -> DataFrame:
        """Return per-segment ``scatter`` and ``worst_ratio``, and per-labelling Davies-Bouldin and Calinski-Harabasz."""
        scatter_df = self.members.groupBy(_SEGMENT_KEYS).agg(
            avg(sqrt("squared_distance")).alias("scatter")
        )
        segments = materialize(self.profiles.join(scatter_df, _SEGMENT_KEYS))
        ratios_df = _compute_against_segments(
            segments,
            segments,
            self._parts(segments.count()),
            _max_davies_bouldin_ratio,
            _SEGMENT_KEYS,
            "ratio double",
        )
        max_ratios_df = ratios_df.groupBy(_SEGMENT_KEYS).agg(
            F.max(finite_or_null("ratio")).alias("worst_ratio")
        )

        segment_size = col("customers")
        k = count("*")
        n = F.sum("customers")
        centroid_coords = [col("centroid")[axis] for axis in self._axes]
        between_ss = sum(
            F.sum(segment_size * coord * coord)
            - F.pow(F.sum(segment_size * coord), 2) / n
            for coord in centroid_coords
        )
        within_ss = F.sum(segment_size * col("variance"))
        metrics_df = self._with_overall(
            segments.join(max_ratios_df, _SEGMENT_KEYS),
            davies_bouldin=avg("worst_ratio"),
            calinski_harabasz=try_divide(between_ss * (n - k), within_ss * (k - 1)),
        )
        return metrics_df.withColumn(
            "worst_ratio", when(col("defined"), col("worst_ratio"))
        ).drop("defined")

    def overall_silhouettes(self, anchors: int = NUM_ANCHORS) -> DataFrame:
        """Return one row per labelling with ``n``, ``n_clusters`` and ``silhouette``."""
        overall_silhouette = F.round("overall_silhouette", 10).alias("silhouette")
        return (
            self.silhouettes(anchors)
            .select("labelling", "n", "n_clusters", overall_silhouette)
            .distinct()
        )
