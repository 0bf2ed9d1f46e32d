"""Grow complete trees within a single task, on a bounded number of in-memory rows.

Produces the same splits as ``Growth.split``. No statistics are aggregated across tasks, so features are searched one
at a time, and a row is dropped as soon as its node can't be split any further.
"""

from dataclasses import dataclass, replace

import numpy as np

from tiercast.models.trees import Growth, Splits, Trees, quantize, run_starts


@dataclass(frozen=True, eq=False)
class Drawn:
    """Training samples, one per sampled (tree, row) pair, with their current nodes and per-feature bin indices."""

    nodes: np.ndarray
    columns: np.ndarray
    pull: np.ndarray
    weight: np.ndarray

    @classmethod
    def at_roots(
        cls, columns: np.ndarray, weighted_target: np.ndarray, weight: np.ndarray
    ) -> "Drawn":
        """Assign sampled rows to their trees' root nodes. ``weighted_target`` and ``weight`` have one row per tree."""
        indices = np.flatnonzero(weight > 0)
        tree_ids = indices // max(columns.shape[1], 1)
        return cls(
            tree_ids,
            columns.take(indices - tree_ids * columns.shape[1], axis=1),
            weighted_target.take(indices),
            weight.take(indices),
        )

    def take(self, indices: np.ndarray) -> "Drawn":
        return Drawn(*(array.take(indices, axis=-1) for array in vars(self).values()))

    def descended(self, trees: Trees, levels: int) -> "Drawn":
        nodes = self.nodes
        row_idx = np.arange(len(self.nodes))
        for _ in range(levels):
            bins = self.columns.take(
                trees.feature.take(nodes) * np.int64(len(row_idx)) + row_idx
            )
            nodes = np.add(
                trees.left.take(nodes), bins > trees.cut.take(nodes), dtype=np.int64
            )
        return replace(self, nodes=nodes)


def _sort_by_cell(
    cells: np.ndarray, stats: np.ndarray, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``stats`` by histogram cell, summing them per cell if ``max_cells`` is small relative to the input."""
    if max_cells < 3 * len(cells):
        weights = np.bincount(cells, stats.imag)
        occupied = np.flatnonzero(weights > 0)
        return occupied, np.bincount(cells, stats.real).take(
            occupied
        ) + 1j * weights.take(occupied)
    index_bits = len(cells).bit_length()
    sort_keys = cells << index_bits | np.arange(len(cells))
    sort_keys.sort()
    return sort_keys >> index_bits, stats.take(sort_keys & (1 << index_bits) - 1)


def _best_splits(
    growth: Growth, samples: Drawn, target_sums: np.ndarray, weight_sums: np.ndarray
) -> Splits:
    """Find the best valid split, if any, for each open node.

    The weighted target and the weight are packed into one complex number, which halves the lookups and cumulative sums.
    """
    rules, num_open = growth.rules, len(growth.open)
    node_idx = growth.places().take(samples.nodes)
    stats = samples.pull + 1j * samples.weight
    totals = target_sums + 1j * weight_sums
    best_scores = np.nextafter(rules.least_merit(target_sums, weight_sums), 0)
    features, thresholds, right_sums, end_sums = (
        np.full(num_open, -1),
        np.empty(num_open, int),
        *np.empty((2, num_open), complex),
    )
    for feature, (bins, is_candidate) in enumerate(
        zip(samples.columns, np.ascontiguousarray(growth.tried.T))
    ):
        row_mask = (
            bins > 0 if is_candidate.all() else (bins > 0) & is_candidate.take(node_idx)
        )
        if not (num_rows := np.count_nonzero(row_mask)):
            continue
        row_idx = (
            slice(None)
            if is_candidate.all() and num_rows > 0.8 * len(bins)
            else np.flatnonzero(row_mask)
        )
        bin_bits = int(bins.max()).bit_length()
        cells, cell_stats = _sort_by_cell(
            node_idx[row_idx] << bin_bits | bins[row_idx],
            stats[row_idx],
            num_open << bin_bits,
        )
        cell_nodes = cells >> bin_bits
        prefix_sums = np.cumsum(cell_stats)
        end_sums[cell_nodes] = prefix_sums
        right = end_sums.take(cell_nodes) - prefix_sums + cell_stats
        left = totals.take(cell_nodes) - right
        scores = rules.merit(left.real, left.imag, right.real, right.imag)
        improves = scores > best_scores.take(cell_nodes)
        improves[1:] &= cells[1:] != cells[:-1]
        improved_idx = np.flatnonzero(improves)
        improved_nodes = cell_nodes.take(improved_idx)
        scores = scores.take(improved_idx)
        np.maximum.at(best_scores, improved_nodes, scores)
        best_idx = improved_idx.compress(scores == best_scores.take(improved_nodes))
        best_idx = best_idx.take(run_starts(cell_nodes.take(best_idx)))
        split_nodes = cell_nodes.take(best_idx)
        left_bin = np.maximum(
            cells.take(best_idx - 1) - (split_nodes << bin_bits), 0
        ) * (best_idx > 0)
        thresholds[split_nodes] = (
            left_bin + cells.take(best_idx) - (split_nodes << bin_bits) - 1
        ) // 2
        features[split_nodes], right_sums[split_nodes] = feature, right.take(best_idx)
    split_nodes = np.flatnonzero(features >= 0)
    gain = best_scores[split_nodes] - rules.worth(
        target_sums[split_nodes], weight_sums[split_nodes]
    )
    return Splits(
        split_nodes,
        features[split_nodes],
        thresholds[split_nodes],
        gain,
        right_sums.real[split_nodes],
        right_sums.imag[split_nodes],
    )


def grow_full_trees(growth: Growth, samples: Drawn) -> Trees:
    """Grow the trees to completion. ``samples`` must contain all of their training rows."""
    while num_open := len(growth.open):
        node_idx = growth.places().take(samples.nodes)
        row_counts, target_sums, weight_sums = (
            np.bincount(node_idx, values, num_open)[:num_open]
            for values in (None, samples.pull, samples.weight)
        )
        splittable = np.append(
            (row_counts > 1) & (weight_sums >= 2 * growth.rules.min_leaf), False
        ).take(node_idx)
        samples = (
            samples if splittable.all() else samples.take(np.flatnonzero(splittable))
        )
        growth = growth.with_splits(
            target_sums,
            weight_sums,
            _best_splits(growth, samples, target_sums, weight_sums),
        )
        samples = samples.descended(growth.trees, 1)
    return replace(growth.trees, value=quantize(growth.trees.value))
