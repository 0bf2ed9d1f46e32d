"""Task-local k-nearest-neighbour search. Each query searches its own box first, then other boxes within its radius."""

from functools import cache

import numpy as np
import pyarrow as pa

from tiercast.functions.geometry import Boxes, paired_squared_distances

NEIGHBOURS_COLUMN = "neighbours array<struct<distance:double,id:bigint,value:double>>"

_BOX_ROWS = 384
_QUERY_BATCH_SIZE = 16_384
_MATRIX_ROWS = 512
_ROUNDING_TOLERANCE = 1e-13


class _Box:
    """The points in one box, shifted to a local origin and augmented to estimate distances with one matrix product."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self.members = members
        self.origin = points[members[0]]
        offsets = np.ascontiguousarray((points.take(members, axis=0) - self.origin).T)
        self.low = offsets.min(axis=1)
        self.high = offsets.max(axis=1)
        self.lifted = np.vstack([-2 * offsets, np.einsum("ij,ij->j", offsets, offsets)])
        self.extent = self.lifted[-1].max()


class _NeighbourCandidates:
    """Tracks an upper bound on each query's k-th squared distance and the candidate pairs that may fall within it."""

    def __init__(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        max_sq_distances: np.ndarray,
        k: int,
    ):
        self.queries = queries
        self.points = points
        self.k = k
        self.bounds = max_sq_distances.copy()
        self._pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))]

    def compare(self, query_indices: np.ndarray, box: _Box) -> None:
        """Collect candidates from one box for the given queries. Rounding errors can only add extra candidates."""
        for start in range(0, len(query_indices), _MATRIX_ROWS):
            query_idx = query_indices[start : start + _MATRIX_ROWS]
            offsets = self.queries.take(query_idx, axis=0) - box.origin
            gaps = offsets - np.minimum(np.maximum(offsets, box.low), box.high)
            sq_norms = np.einsum("ij,ij->i", offsets, offsets)
            tolerance = _ROUNDING_TOLERANCE * (sq_norms + box.extent)
            (in_range,) = (
                np.einsum("ij,ij->i", gaps, gaps) - tolerance <= self.bounds[query_idx]
            ).nonzero()
            if not len(in_range):
                continue
            query_idx = query_idx[in_range]
            sq_norms = sq_norms[in_range]
            tolerance = tolerance[in_range]
            augmented = np.ones((len(in_range), len(box.lifted)))
            augmented[:, :-1] = offsets.take(in_range, axis=0)
            # Each score is the squared distance minus the query's squared norm.
            scores = augmented @ box.lifted
            is_candidate = (
                scores <= (self.bounds[query_idx] + tolerance - sq_norms)[:, None]
            )
            if np.count_nonzero(is_candidate) > self.k * len(in_range):
                kth = np.partition(scores, self.k - 1, axis=1)[:, self.k - 1]
                self.bounds[query_idx] = np.minimum(
                    self.bounds[query_idx], kth + sq_norms + tolerance
                )
                is_candidate = (
                    scores <= (self.bounds[query_idx] + tolerance - sq_norms)[:, None]
                )
            (flat_idx,) = is_candidate.ravel().nonzero()
            row = flat_idx // len(box.members)
            point_idx = box.members[flat_idx - row * len(box.members)]
            self._pairs.append(
                (
                    query_idx[row],
                    point_idx,
                    scores.take(flat_idx) + sq_norms[row],
                    tolerance[row],
                )
            )

    def _tighten(self, query_idx: np.ndarray, upper_bounds: np.ndarray) -> None:
        """Lower each query's bound to its k-th smallest candidate bound across all boxes.

        Squared distances are rounded up to 32 bits so each can be packed with its query index into one sort key.
        """
        with np.errstate(over="ignore"):
            rounded = np.nextafter(
                np.abs(upper_bounds).astype(np.float32), np.float32(np.inf)
            )
        keys = np.sort(query_idx << 32 | rounded.view(np.int32))
        counts = np.bincount(query_idx)
        (eligible,) = (counts >= self.k).nonzero()
        kth = (
            keys[(np.cumsum(counts) - counts)[eligible] + self.k - 1]
            .astype(np.int32)
            .view(np.float32)
        )
        self.bounds[eligible] = np.minimum(self.bounds[eligible], kth)

    def nearest(
        self, ids: np.ndarray, scale: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted ``(query_idx, point_idx, distance)`` arrays for each query's k nearest, by exact distance."""
        query_idx, point_idx, approx_sq_distances, tolerance = map(
            np.concatenate, zip(*self._pairs)
        )
        self._tighten(query_idx, approx_sq_distances + tolerance)
        (in_range,) = (
            approx_sq_distances - tolerance <= self.bounds[query_idx]
        ).nonzero()
        query_idx = query_idx[in_range]
        point_idx = point_idx[in_range]
        sq_distances = paired_squared_distances(
            self.queries.take(query_idx, axis=0), self.points.take(point_idx, axis=0)
        )
        distance = np.sqrt(scale * sq_distances)
        top_k = select_k_nearest(query_idx, distance, ids[point_idx], self.k)
        return query_idx[top_k], point_idx[top_k], distance[top_k]


def select_k_nearest(
    query_idx: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k nearest pairs, sorted by query, distance and id."""
    order = np.argsort(distance)
    order = order[
        np.argsort(
            query_idx[order].astype(np.min_scalar_type(query_idx.max(initial=0))),
            kind="stable",
        )
    ]
    ties_previous = (np.diff(query_idx[order], prepend=-1) == 0) & (
        distance[order] == np.roll(distance[order], 1)
    )
    (tie_positions,) = (ties_previous | np.roll(ties_previous, -1)).nonzero()
    tied = order[tie_positions]
    order[tie_positions] = tied[
        np.lexsort((ids[tied], distance[tied], query_idx[tied]))
    ]
    counts = np.bincount(query_idx)
    return order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]


def find_nearest_pairs(
    queries: np.ndarray,
    max_sq_distances: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    scale: float,
    reach: float = 1,
) -> list[np.ndarray]:
    """Find each query's k nearest points within its maximum squared distance.

    Returns arrays of query indices, point indices and distances, sorted by query, distance and id.
    """
    # Small boxes aren't worth building for few queries, and box size doesn't affect the result of an exact search.
    capacity = max(
        _BOX_ROWS, 4 * k, _BOX_ROWS * _MATRIX_ROWS // len(queries) if reach == 1 else 0
    )
    queries, points = np.ascontiguousarray(queries), np.ascontiguousarray(points)
    boxes = Boxes.roughly(points, capacity) if reach == 1 else Boxes(points, capacity)
    members_by_box = dict(boxes.homes(points))
    get_box = cache(lambda box_id: _Box(points, members_by_box[box_id]))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        candidates = _NeighbourCandidates(
            queries[batch_slice], points, max_sq_distances[batch_slice], k
        )
        for box_id, query_indices in boxes.homes(candidates.queries):
            candidates.compare(query_indices, get_box(box_id))
        for box_id, query_indices in boxes.within_reach(
            candidates.queries, candidates.bounds * reach**2
        ):
            candidates.compare(query_indices, get_box(box_id))
        query_idx, point_idx, distance = candidates.nearest(ids, scale)
        results.append((start + query_idx, point_idx, distance))
    return list(map(np.concatenate, zip(*results)))


def build_neighbour_lists(
    num_queries: int,
    query_idx: np.ndarray,
    distance: np.ndarray,
    ids: np.ndarray,
    values: np.ndarray,
) -> pa.ChunkedArray:
    """Build the ``neighbours`` column in bounded-size chunks from pairs sorted by query index."""
    entries = pa.StructArray.from_arrays(
        [distance, ids, values], ["distance", "id", "value"]
    )
    offsets = np.searchsorted(query_idx, np.arange(num_queries + 1)).astype(np.int32)
    chunks = (
        offsets[start : start + _QUERY_BATCH_SIZE + 1]
        for start in range(0, num_queries, _QUERY_BATCH_SIZE)
    )
    return pa.chunked_array(
        [
            pa.ListArray.from_arrays(chunk - chunk[0], entries[chunk[0] : chunk[-1]])
            for chunk in chunks
        ]
    )
