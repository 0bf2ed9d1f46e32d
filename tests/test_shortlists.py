"""Tests for nearest-neighbour search within a single task. All data is synthetic."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from tiercast.functions.geometry import paired_squared_distances
from tiercast.operators.neighbours import find_nearest_pairs


@pytest.mark.parametrize(
    ("unit", "shift", "limit"),
    [(1, 0, np.inf), (1, 1e7, 0.05), (1e25, 0, np.inf), (1e-30, 0, 1)],
)
def test_nearest_pairs_are_exact_with_ties_at_any_scale(unit, shift, limit):
    rng = np.random.default_rng(3)
    points = np.round(rng.standard_t(3, (4000, 3)) * 8) / 8 * unit + shift
    ids = rng.permutation(len(points))
    queries = points[:600]
    query_idx, point_idx, _ = find_nearest_pairs(
        queries, np.full(len(queries), float(limit)), points, ids, 7, 1.0
    )
    for i, query in enumerate(queries):
        squared_distances = paired_squared_distances(points, query)
        nearest = np.lexsort((ids, np.sqrt(squared_distances)))[:7]
        assert_array_equal(
            point_idx[query_idx == i], nearest[squared_distances[nearest] <= limit]
        )


def test_partial_sort_processes_few_distances_per_query(monkeypatch):
    points = np.random.default_rng(3).normal(size=(20_000, 4))
    original_partition, input_sizes = np.partition, []

    def partition_spy(values: np.ndarray, *args, **kwargs) -> np.ndarray:
        input_sizes.append(values.size)
        return original_partition(values, *args, **kwargs)

    monkeypatch.setattr(np, "partition", partition_spy)
    find_nearest_pairs(
        points[:5000], np.full(5000, np.inf), points, np.arange(len(points)), 10, 1.0
    )
    assert sum(input_sizes) < 5000 * 450
