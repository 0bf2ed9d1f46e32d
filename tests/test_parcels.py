"""Tests for checkpoint sizes and edge cases in exact nearest-neighbour search. All data is synthetic."""

import numpy as np
from numpy.testing import assert_array_equal

from tests import brute_force, spying
from tiercast.operators.neighbours import nearest_neighbours

POINTS_SCHEMA = "space int, id long, point array<double>, value double"


def test_does_not_checkpoint_one_row_per_point(spark, monkeypatch):
    x = (
        np.r_[
            np.random.default_rng(9).integers(40, size=(1500, 2)), np.full((700, 2), 20)
        ]
        * 1.0
    )
    points_df = spark.createDataFrame(
        [(0, i, point, 1.0) for i, point in enumerate(x.tolist())], POINTS_SCHEMA
    )
    checkpoints = spying.capture_checkpoints(spark, monkeypatch)
    actual = sorted(
        nearest_neighbours(points_df, points_df, 6)
        .select("id", "neighbours.id")
        .collect()
    )
    assert_array_equal(
        [ids for _, ids in actual],
        np.argsort(brute_force.distances(x, x), kind="stable")[:, :6],
    )
    assert max(df.count() for df in checkpoints) < len(x) / 10


def test_merges_duplicate_query_ids_and_drops_unmatched_queries(spark):
    points_df = spark.createDataFrame([(0, 5, [1.0], 2.0)], POINTS_SCHEMA)
    queries_df = spark.createDataFrame(
        [(0, 1, [0.0], 0.0), (0, 1, [3.0], 0.0), (1, 2, [0.0], 0.0)], POINTS_SCHEMA
    )
    assert nearest_neighbours(queries_df, points_df, 3).collect() == [
        (0, 1, [(1.0, 5, 2.0), (2.0, 5, 2.0)])
    ]
    assert nearest_neighbours(queries_df, points_df.limit(0), 3).isEmpty()
