"""Grow a single tree on a large table in a few cheap passes, using ``Growth.split`` to choose splits.

Histogram sums are exact, so a pass aggregates only the lower-weight sibling and gets the other by subtraction from the
parent. Nodes are identified by their *path* from the root, which lets best-first growth prefetch their histograms.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from tiercast.models.trees import BINS, Growth, Histogram

# Above this many open nodes most bins are empty, so only the non-empty bins are aggregated.
MAX_PATHS = 128

# For each split from the root: the feature, the threshold and whether the rows exceed it.
Path = tuple[tuple[int, int, bool], ...]


def rows_on_paths(
    paths: Sequence[Path], columns: np.ndarray, row_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the indices of rows matching ``paths`` and the path index of each, optionally filtered by ``row_mask``."""
    masks = {(): np.ones(columns.shape[1], bool) if row_mask is None else row_mask}
    for prefix in dict.fromkeys(
        path[:depth] for path in paths for depth in range(1, len(path) + 1)
    ):
        feature, cut, exceeds = prefix[-1]
        masks[prefix] = masks[prefix[:-1]] & (
            columns[feature] > cut if exceeds else columns[feature] <= cut
        )
    # Paths of equal depth match disjoint rows, so one scan per depth finds them all.
    path_ids = {
        depth: np.zeros(columns.shape[1], np.min_scalar_type(len(paths)))
        for depth in set(map(len, paths))
    }
    for path_id, path in enumerate(paths, 1):
        ids_at_depth = path_ids[len(path)]
        ids_at_depth += masks[path].view(np.uint8) * ids_at_depth.dtype.type(path_id)
    rows = [np.flatnonzero(ids_at_depth > 0) for ids_at_depth in path_ids.values()]
    return (
        np.concatenate(rows),
        np.concatenate(list(map(np.take, path_ids.values(), rows)), dtype=int) - 1,
    )


def node_histograms(
    num_nodes: int,
    node_ids: np.ndarray,
    columns: np.ndarray,
    thresholds: Sequence[int],
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum both ``stats`` per node: the total first, followed by every feature's bins except its lowest."""
    packed_stats = np.empty(len(node_ids), complex)
    packed_stats.real, packed_stats.imag = stats
    *feature_offsets, width = accumulate(
        (max_bin + 1 for max_bin in thresholds), initial=0
    )
    sums = np.zeros((num_nodes, width), complex)
    node_offsets = node_ids * width
    for bin_ids, offset in zip(columns, feature_offsets):
        rows = (
            np.flatnonzero(bin_ids > 0)
            if offset and 2 * np.count_nonzero(bin_ids) < len(bin_ids)
            else slice(None)
        )
        np.add.at(
            sums.ravel()[offset:],
            node_offsets[rows] + bin_ids[rows],
            packed_stats[rows],
        )
    # The first feature's bins include every row, so they add up to the total.
    sums[:, 0] = sums[:, : thresholds[0] + 1].sum(axis=1)
    sums = np.delete(sums, feature_offsets[1:], axis=1)
    return np.stack([sums.real, sums.imag], axis=1)


def _sibling_path(path: Path) -> Path:
    feature, cut, exceeds = path[-1]
    return *path[:-1], (feature, cut, not exceeds)


class PartialTree:
    """A tree's ``growth`` state and cached node histograms. ``thresholds`` holds each feature's threshold count.

    The next pass must supply ``node_histograms`` for the ``wanted`` paths, or ``growth.sums_by_column`` if it is empty.
    """

    def __init__(self, growth: Growth, thresholds: Sequence[int]):
        self.growth = growth
        self.wanted: list[Path] = [()]
        self._paths: dict[int, Path] = {0: ()}
        self._known: dict[Path, np.ndarray] = {}
        self._cells = np.concatenate(
            [i * BINS + np.arange(1, count + 1) for i, count in enumerate(thresholds)]
        )

    def learn(self, sums: np.ndarray | tuple) -> None:
        """Grow the tree as far as the histograms from this pass allow."""
        if not self.wanted:
            self.growth, self._paths = self._step(self.growth, self._paths, sums)
        for path, histogram in zip(self.wanted, sums):
            self._known[path] = histogram
            if path and path[:-1] in self._known:
                self._known[_sibling_path(path)] = self._known[path[:-1]] - histogram
        while self._paths and all(path in self._known for path in self._paths.values()):
            self.growth, self._paths = self._step(
                self.growth, self._paths, self._sums(self.growth, self._paths)
            )
        min_depth = min(map(len, self._paths.values()), default=0)
        self._known = {
            path: histogram
            for path, histogram in self._known.items()
            if len(path) >= min_depth - 1
        }
        self.wanted = self._foreseen() if len(self._paths) <= MAX_PATHS else []

    def _sums(self, growth: Growth, paths: dict[int, Path]) -> tuple:
        """Build the arguments for ``Growth.split``. Nodes without a cached histogram are treated as empty."""
        empty = np.zeros((2, len(self._cells) + 1))
        grad, weight = np.stack(
            [self._known.get(path, empty) for path in paths.values()], axis=1
        )
        nonempty = (weight[:, 1:] > 0) & growth.tried.take(self._cells // BINS, axis=1)
        cells = (
            np.arange(len(paths))[:, None] * (growth.tried.shape[1] * BINS)
            + self._cells
        )
        return (
            grad[:, 0],
            weight[:, 0],
            Histogram(cells[nonempty], grad[:, 1:][nonempty], weight[:, 1:][nonempty]),
        )

    @staticmethod
    def _step(
        growth: Growth, paths: dict[int, Path], sums: tuple
    ) -> tuple[Growth, dict[int, Path]]:
        """Run one split step and return the new growth state with the paths of its open nodes, in order."""
        growth = growth.split(*sums)
        trees, node_paths = growth.trees, dict(paths)
        for node, path in paths.items():
            if (left := int(trees.left[node])) != node:
                node_paths[left] = (
                    *path,
                    (int(trees.feature[node]), int(trees.cut[node]), False),
                )
                node_paths[left + 1] = _sibling_path(node_paths[left])
        return growth, {node: node_paths[node] for node in growth.open.tolist()}

    def _foreseen(self) -> list[Path]:
        """Return the paths to prefetch by simulating growth as if no uncached node were split."""
        growth, paths, uncached = self.growth, self._paths, []
        while True:
            uncached += [path for path in paths.values() if path not in self._known]
            if not any(path in self._known for path in paths.values()):
                return list(dict.fromkeys(map(self._cheapest, uncached)))
            growth, paths = self._step(growth, paths, self._sums(growth, paths))

    def _cheapest(self, path: Path) -> Path:
        """Return the node to aggregate: the lower-weight sibling if the parent is cached, otherwise ``path`` itself."""
        if not path or path[:-1] not in self._known:
            return path
        feature, cut, _ = path[-1]
        weight = self._known[path[:-1]][1]
        start, stop = self._cells.searchsorted(
            [feature * BINS + cut + 1, (feature + 1) * BINS]
        )
        return *path[:-1], (
            feature,
            cut,
            bool(2 * weight[1:][start:stop].sum() < weight[0]),
        )
