"""Tests for per-task memory usage when fitting and evaluating segments. All data is synthetic."""

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark import TaskContext

from tests import brute_force, spying
from tests.large_tables import make_nonlinear_training_set
from tiercast.operators.blocks import to_arrow
from tiercast.segments.indices import _compute_silhouette_distances


def test_anchor_distances_are_computed_in_small_batches():
    points = np.random.default_rng(2).normal(size=(3900, 5))
    anchors = points[:512] + 0.1
    batch = pa.record_batch(
        {"segment": np.zeros(len(points), int), "point": to_arrow(points)}
    )
    segment_summary = {
        "centroid": [[0.0] * 5],
        "variance": [5.0],
        "anchors": [anchors.tolist()],
    }
    segments = pa.table(
        {"segment": [0], "weights": [[1 / 512] * 512], **segment_summary}
    )
    assert_allclose(
        _compute_silhouette_distances(batch, segments)[0],
        brute_force.distances(points, anchors).mean(axis=1),
    )
    assert (
        spying.measure_peak_bytes(
            lambda: _compute_silhouette_distances(batch, segments)
        )
        < 4 << 20
    )


def test_many_small_aggregations_use_one_task_per_core(spark):
    shards = make_nonlinear_training_set(spark, shard_rows=100).shards
    totals = shards.total(
        range(50),
        lambda _, block: (len(block), [TaskContext.get().partitionId()]),
        small_sums=True,
    )
    assert {(count, len(set(ids))) for count, ids in totals} == {
        (shards.size, spark.sparkContext.defaultParallelism)
    }
