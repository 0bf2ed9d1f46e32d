"""Tests for assigning points to centroids or bounding boxes at scale, using synthetic data."""

import numpy as np
from numpy.testing import assert_array_equal

from tests import brute_force, spying
from tiercast.functions.geometry import Boxes
from tiercast.segments.kmeans import Centres


def test_finds_nearest_centroids_without_full_distance_matrix():
    points = np.random.default_rng(1).normal(size=(4000, 3))
    centres = Centres(points[:1024] + 0.01)
    assert_array_equal(
        centres.labels(points),
        brute_force.distances(points, centres.positions).argmin(axis=1),
    )
    assert spying.measure_peak_bytes(lambda: centres.tally(points)) < 8 << 20


def test_boxes_built_from_sample_are_non_empty_and_balanced():
    points = np.sort(np.random.default_rng(1).lognormal(size=(20_000, 3)), axis=0)
    boxes = Boxes.roughly(points, 200)
    sizes = [len(point_indices) for _, point_indices in boxes.homes(points)]
    assert len(sizes) == boxes.count and sum(sizes) == len(points) and max(sizes) < 400
