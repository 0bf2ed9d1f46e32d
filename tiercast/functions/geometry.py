"""Pairwise distances and balanced spatial partitioning with a k-d tree."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_SAMPLE_PER_BOX = 32
_DISTANCES_PER_BATCH = 65_536


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a single matrix product. Fast, but subject to rounding error."""
    ones_left = np.ones(len(left))
    ones_right = np.ones(len(right))
    augmented_left = np.column_stack(
        [left, np.einsum("ij,ij->i", left, left), ones_left]
    )
    augmented_right = np.column_stack(
        [-2 * right, ones_right, np.einsum("ij,ij->i", right, right)]
    )
    sq_dists = augmented_left @ augmented_right.T
    return np.maximum(sq_dists, 0, out=sq_dists)


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and squared distance. Batching keeps the distance matrix in the CPU cache."""
    nearest = np.empty(len(points), int)
    min_sq_dists = np.empty(len(points))
    batch_size = max(256, _DISTANCES_PER_BATCH // len(centres))
    for start in range(0, len(points), batch_size):
        sq_dists = squared_distances(points[start : start + batch_size], centres)
        nearest[start : start + batch_size] = batch_nearest = sq_dists.argmin(axis=1)
        min_sq_dists[start : start + batch_size] = sq_dists[
            np.arange(len(batch_nearest)), batch_nearest
        ]
    return nearest, min_sq_dists


def paired_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise squared distances, summing in coordinate order so identical points give identical results."""
    sq_dists = np.zeros(len(left))
    for diffs in (left - right).T:
        sq_dists += diffs * diffs
    return sq_dists


def squared_distances_with_error_bound(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``squared_distances`` computed around a local origin, and a rounding error bound per left point."""
    left, right = left - right[0], right - right[0]
    magnitude = (
        np.einsum("ij,ij->i", left, left) + np.einsum("ij,ij->i", right, right).max()
    )
    return squared_distances(left, right), 1e-13 * magnitude


def rank_duplicate_points(
    points: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical points. Return, per point, the index of its group's lowest id and its zero-based rank by id."""
    order = np.lexsort((ids, *points.T))
    sorted_points = points[order]
    group_starts = np.flatnonzero(
        np.append(True, (sorted_points[1:] != sorted_points[:-1]).any(axis=1))
    )
    group_starts = np.repeat(group_starts, np.diff(group_starts, append=len(order)))
    first_indices = np.empty_like(order)
    ranks = np.empty_like(order)
    first_indices[order], ranks[order] = (
        order[group_starts],
        np.arange(len(order)) - group_starts,
    )
    return first_indices, ranks


def sample_kmeans_plus_plus(points: np.ndarray, k: int, seed) -> np.ndarray:
    """Sample up to ``k`` distinct points, weighted by squared distance to the nearest selected point (k-means++)."""
    rng = np.random.default_rng(seed)
    selected = []
    weights = np.ones(len(points))
    while len(selected) < k and weights.any():
        cum_weights = np.cumsum(weights)
        selected.append(
            int(
                np.searchsorted(
                    cum_weights, rng.random() * cum_weights[-1], side="right"
                )
            )
        )
        sq_dists = paired_squared_distances(points, points[selected[-1]])
        weights = sq_dists if len(selected) == 1 else np.minimum(weights, sq_dists)
    return points[selected]


@dataclass(frozen=True)
class _Cut:
    """Internal k-d tree node: a splitting plane, two children (nodes or leaf box ids), and its subtree's box range."""

    axis: int
    at: float
    below: "_Cut | int"
    above: "_Cut | int"
    boxes: slice


class Boxes:
    """A k-d tree that splits at medians until no leaf box holds more than ``capacity`` of the given points.

    The boxes cover the entire space, so a tree built from a sample can still assign every point. Identical points
    always share a box.
    """

    def __init__(self, points: np.ndarray, capacity: int):
        self.count = 0
        self._root = self._divide(points, capacity)

    @classmethod
    def roughly(cls, points: np.ndarray, capacity: int) -> "Boxes":
        """Build a tree with approximately the given box capacity. Large inputs are sampled, which is much cheaper."""
        if len(points) <= 4 * capacity:
            return cls(points, capacity)
        sample_indices = np.random.default_rng(0).integers(
            len(points), size=len(points) * _SAMPLE_PER_BOX // capacity
        )
        return cls(points[sample_indices], _SAMPLE_PER_BOX)

    def _divide(self, points: np.ndarray, capacity: int) -> _Cut | int:
        if len(points) > capacity:
            # On each axis, assign points equal to the median to the side that gives the more balanced split.
            median = np.partition(points, len(points) // 2, axis=0)[len(points) // 2]
            lt_median = points < median
            le_median = points <= median
            is_below = np.where(
                lt_median.mean(axis=0) >= 1 - le_median.mean(axis=0),
                lt_median,
                le_median,
            )
            frac_below = is_below.mean(axis=0)
            # Favour splits that are balanced and leave the two sides well separated.
            scores = -((points - median) * (is_below - frac_below)).sum(
                axis=0
            ) * np.minimum(frac_below, 1 - frac_below)
            axis = int(scores.argmax())
            if scores[axis] > 0:
                below = points[is_below[:, axis]]
                above = points[~is_below[:, axis]]
                below_max = below[:, axis].max()
                above_min = above[:, axis].min()
                threshold = min(
                    below_max + (above_min - below_max) / 2,
                    np.nextafter(above_min, -np.inf),
                )
                first_box = self.count
                children = (
                    self._divide(below, capacity),
                    self._divide(above, capacity),
                )
                return _Cut(
                    axis, float(threshold), *children, slice(first_box, self.count)
                )
        self.count += 1
        return self.count - 1

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty box with the indices of its points. A NaN coordinate matches both sides of a split."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, _Cut):
                coords = points[indices, node.axis]
                stack += [
                    (node.above, indices[~(coords <= node.at)]),
                    (node.below, indices[~(coords > node.at)]),
                ]
            else:
                yield node, indices

    def within_reach(
        self,
        points: np.ndarray,
        squared_radii: np.ndarray,
        subtree_filter: Callable | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each box with the indices of the points in other boxes whose search radius overlaps it.

        ``subtree_filter(indices, boxes)`` returns a mask of points to keep; the rest skip that whole slice of boxes.
        """
        max_sq_dists = squared_radii * (1 + 1e-9)
        stack = [
            (
                self._root,
                np.arange(len(points)),
                np.zeros(points.shape),
                np.zeros(len(points), dtype=bool),
            )
        ]
        while stack:
            node, indices, sq_offsets, is_external = stack.pop()
            if subtree_filter:
                mask = subtree_filter(
                    indices,
                    node.boxes if isinstance(node, _Cut) else slice(node, node + 1),
                )
                indices = indices[mask]
                sq_offsets = sq_offsets[mask]
                is_external = is_external[mask]
            if not isinstance(node, _Cut):
                if is_external.any():
                    yield node, indices[is_external]
                continue
            offset = points[indices, node.axis] - node.at
            can_cross = (
                sq_offsets.sum(axis=1) - sq_offsets[:, node.axis] + offset * offset
                <= max_sq_dists[indices]
            )
            for child, outside in ((node.above, offset <= 0), (node.below, offset > 0)):
                in_range = np.flatnonzero(can_cross | ~outside)
                if len(in_range):
                    crosses_split = outside[in_range]
                    child_sq_offsets = sq_offsets[in_range]
                    child_sq_offsets[crosses_split, node.axis] = (
                        offset[in_range[crosses_split]] ** 2
                    )
                    stack.append(
                        (
                            child,
                            indices[in_range],
                            child_sq_offsets,
                            is_external[in_range] | crosses_split,
                        )
                    )
