"""Suffix array construction and exact-match search for a single corpus shard."""

import numpy as np

from tiercast.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

NO_SYMBOL = -1

_OCCURRENCES_PER_BATCH = 1 << 20


class SuffixArray:
    """Suffix array over ``symbols``, which must be integers in ``[0, len(symbols))`` ending in a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = np.arange(len(symbols))
        rank = symbols.astype(np.int64)
        tied = np.arange(len(symbols))
        depth = 1
        # Prefix doubling; each round sorts only the suffixes that are still tied.
        while len(tied):
            suffixes = self.order[tied]
            keys = rank[suffixes] * len(symbols) + rank.take(
                suffixes + depth, mode="clip"
            )
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            starts = run_starts(keys[sort_order])
            sizes = np.diff(starts, append=len(keys))
            rank[suffixes] = np.repeat(tied[starts], sizes)
            tied = tied[np.repeat(sizes > 1, sizes)]
            depth *= 2

    def _first_not_below(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized lower-bound binary search over ranges whose suffixes share their first ``depth`` symbols."""
        while (active := low < high).any():
            middle = (low + high) // 2
            below = (
                self.symbols.take(
                    self.order.take(middle, mode="clip") + depth, mode="clip"
                )
                < targets
            )
            low = np.where(active & below, middle + 1, low)
            high = np.where(active & ~below, middle, high)
        return low

    def search(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each ``query`` substring given by ``starts`` and ``lengths``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.symbols))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = query[starts[active] + depth]
            low[active] = self._first_not_below(
                low[active], high[active], depth, targets
            )
            high[active] = self._first_not_below(
                low[active], high[active], depth, targets + 1
            )
        return low, high

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Extend the ``search`` results to maximal matches and return them as sorted, distinct rows of
        ``(offset in symbols, offset in query, length)``. ``NO_SYMBOL`` must end the query and separate its segments.
        """
        low, high = self.search(query, starts, lengths)
        counts = high - low
        match_starts = [np.empty((0, 2), np.int64)]
        match_ends = [np.empty((0, 2), np.int64)]
        for batch in bounded_slices(lengths_to_offsets(counts), _OCCURRENCES_PER_BATCH):
            symbol_offsets = self.order[concat_ranges(low[batch], counts[batch])]
            begins = np.column_stack(
                [symbol_offsets, np.repeat(starts[batch], counts[batch])]
            )
            ends = begins + np.repeat(lengths[batch], counts[batch])[:, None]
            match_starts.append(
                begins[self.symbols[begins[:, 0] - 1] != query[begins[:, 1] - 1]]
            )
            match_ends.append(ends[self.symbols[ends[:, 0]] != query[ends[:, 1]]])
        # Match starts and ends alternate along each alignment diagonal, so sorting pairs them up.
        begins, ends = (
            offsets[np.lexsort((offsets[:, 0], offsets[:, 0] - offsets[:, 1]))]
            for offsets in (np.concatenate(match_starts), np.concatenate(match_ends))
        )
        matches = np.column_stack([begins, ends[:, 0] - begins[:, 0]])
        return matches[np.lexsort((matches[:, 1], matches[:, 0]))]
