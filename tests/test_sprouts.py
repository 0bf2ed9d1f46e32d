"""Tests for growing a boosted tree with a reduced number of histogram aggregations."""

import numpy as np
import pytest

from tiercast.models.sprouts import PartialTree, node_histograms, rows_on_paths
from tiercast.models.trees import Growth, GrowthRules, Trees, quantize

NUM_ROWS = 6000
THRESHOLD_COUNTS = [255, 255, 6, 1, 0]


def count_aggregated_rows_per_pass(rules: GrowthRules) -> list[int]:
    """Grow a tree and return the row count of each pass, asserting that it matches aggregating every open node."""
    rng = np.random.default_rng(8)
    columns = rng.integers(np.add(THRESHOLD_COUNTS, 1), size=(NUM_ROWS, 5)).T.astype(
        np.uint8
    )
    weight = rng.integers(3, size=NUM_ROWS) * 1.0
    weighted_target = weight * quantize(
        np.sin(columns[0] / 30)
        + columns[1] / 99
        + columns[3]
        + rng.normal(size=NUM_ROWS) / 9
    )
    expected = Growth.start(1, 5, rules, (3,))
    partial_tree = PartialTree(expected, THRESHOLD_COUNTS)
    row_counts = []
    while len(expected.open):
        expected = expected.split(
            *expected.sums_by_column(columns, weighted_target, weight)
        )
    while len(partial_tree.growth.open):
        if paths := partial_tree.wanted:
            rows, node_indices = rows_on_paths(paths, columns)
            partial_tree.learn(
                node_histograms(
                    len(paths),
                    node_indices,
                    columns[:, rows],
                    THRESHOLD_COUNTS,
                    [weighted_target[rows], weight[rows]],
                )
            )
        else:
            partial_tree.learn(
                partial_tree.growth.sums_by_column(columns, weighted_target, weight)
            )
        row_counts.append(len(rows) if paths else NUM_ROWS)
    np.testing.assert_equal(vars(partial_tree.growth.trees), vars(expected.trees))
    return row_counts


def test_passes_below_root_aggregate_at_most_about_half_the_rows():
    root_count, *deeper_counts = count_aggregated_rows_per_pass(
        GrowthRules(4, 1, penalty=1)
    )
    assert (
        root_count == NUM_ROWS
        and len(deeper_counts) == 3
        and max(deeper_counts) < 0.52 * NUM_ROWS
    )


def test_leaf_wise_growth_takes_far_fewer_passes_than_leaves():
    assert len(count_aggregated_rows_per_pass(GrowthRules(30, 20, max_leaves=31))) <= 10


@pytest.mark.parametrize(
    "rules",
    [
        GrowthRules(30, 1),
        GrowthRules(14, 2, 0.4),
        GrowthRules(30, 1, 0.4, max_leaves=150),
    ],
)
def test_wide_trees_and_feature_subsampling_match_full_aggregation(rules):
    assert count_aggregated_rows_per_pass(rules)


def test_tree_traversal_averages_at_most_three_ufunc_calls_per_split():
    ufunc_calls = []

    class CountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, out=None):
            ufunc_calls.append(ufunc)
            return ufunc(*map(np.asarray, inputs)).view(CountingArray)

    rng = np.random.default_rng(9)
    nodes = np.arange(255)
    features = rng.integers(3, size=255)
    thresholds = np.where(nodes < 127, rng.integers(255, size=255), 255)
    tree = Trees(
        1,
        7,
        features,
        thresholds.astype(np.uint8),
        np.where(nodes < 127, 2 * nodes + 1, nodes),
        nodes * 1.0,
    )
    bin_indices = rng.integers(256, size=(NUM_ROWS, 3), dtype=np.uint8)
    assert (
        tree.leaves_by_column(bin_indices.T.view(CountingArray)).tolist()
        == tree.leaves(bin_indices)[0].tolist()
    )
    assert len(ufunc_calls) <= 3 * 127
