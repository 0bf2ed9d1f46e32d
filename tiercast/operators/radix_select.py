"""Exact quantiles of many overlapping row sets, such as the training splits of all folds, in shared radix passes.

Doubles with the same leading bits form an interval. Each pass builds a histogram on that prefix; the next refines
only the bucket containing the target rank, using a longer prefix. Two or three passes usually suffice, and the
histogram size is bounded by the bits that a pass adds, not by the row count.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, groupby

import numpy as np

from tiercast.operators.blocks import Block
from tiercast.operators.shards import PassRunner

# The first pass uses 64 buckets per power of two. Each later pass splits about _BUCKETS_PER_PASS across its ranges.
_INITIAL_IGNORED_BITS = 46
_BUCKETS_PER_PASS = 2**18
_MIN_ADDED_BITS = 6
_UNBOUNDED_RANGE = np.array([[-math.inf, math.inf]])


@dataclass(frozen=True)
class _Buckets:
    """A sparse histogram: the sorted non-empty buckets, each with its count, minimum and maximum."""

    ignored_bits: int
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def _gathered(
        cls, ignored_bits: int, counts: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> "_Buckets":
        starts = np.flatnonzero(
            np.diff(lows.view(np.int64) >> ignored_bits, prepend=-1)
        )
        return cls(
            ignored_bits,
            np.add.reduceat(counts, starts),
            lows[starts],
            np.maximum.reduceat(highs, starts),
        )

    @classmethod
    def of(
        cls, values: np.ndarray, ranges: np.ndarray, ignored_bits: int
    ) -> "_Buckets":
        """Bucket the values within ``ranges``: ascending ``[low, high]`` rows that must not share a bucket."""
        sorted_values = np.sort(values + 0.0)
        starts = sorted_values.searchsorted(ranges[:, 0])
        stops = sorted_values.searchsorted(ranges[:, 1], "right")
        offsets = np.repeat(stops - np.cumsum(stops - starts), stops - starts)
        values_in_range = sorted_values[offsets + np.arange(len(offsets))]
        return cls._gathered(
            ignored_bits,
            np.ones(len(values_in_range), np.int64),
            values_in_range,
            values_in_range,
        )

    def between(self, low: float, high: float) -> "_Buckets":
        selection = slice(
            self.lows.searchsorted(low), self.lows.searchsorted(high, "right")
        )
        return _Buckets(
            self.ignored_bits,
            self.counts[selection],
            self.lows[selection],
            self.highs[selection],
        )

    def __add__(self, other: "_Buckets") -> "_Buckets":
        pairs = (
            (self.counts, other.counts),
            (self.lows, other.lows),
            (self.highs, other.highs),
        )
        counts, lows, highs = map(np.concatenate, pairs)
        order = np.argsort(lows, kind="stable")
        return self._gathered(
            self.ignored_bits, counts[order], lows[order], highs[order]
        )


@dataclass
class _Target:
    """The order statistic at zero-based ``rank`` among a column's values between ``low`` and ``high``."""

    column: int
    rank: int
    low: float = -math.inf
    high: float = math.inf

    @property
    def span(self) -> tuple[int, float, float]:
        return self.column, self.low, self.high

    def narrow(self, buckets: _Buckets) -> "_Target":
        bucket_idx = int(
            np.searchsorted(np.cumsum(buckets.counts), self.rank, side="right")
        )
        self.rank -= int(buckets.counts[:bucket_idx].sum())
        self.low = float(buckets.lows[bucket_idx])
        self.high = float(buckets.highs[bucket_idx])
        return self


@dataclass(frozen=True)
class _Quantile:
    """A quantile interpolated between two adjacent order statistics, with weight ``part`` on the upper one."""

    below: _Target
    above: _Target
    part: float

    @classmethod
    def locate(
        cls, column: int, buckets: _Buckets, level: float, interpolate: bool
    ) -> "_Quantile":
        row_count = int(buckets.counts.sum())
        fraction = Fraction(level).limit_denominator(10**6)
        position = (
            (row_count - 1) * fraction
            if interpolate
            else max(math.ceil(row_count * fraction) - 1, 0)
        )
        below, above = (
            _Target(column, rank).narrow(buckets)
            for rank in (math.floor(position), math.ceil(position))
        )
        return cls(below, above, float(position % 1))

    @property
    def value(self) -> float:
        return self.below.low + (self.above.low - self.below.low) * self.part


def _group_ranges_by_column(
    ranges: Sequence[tuple[int, float, float]],
) -> dict[int, np.ndarray]:
    return {
        column: np.array(list(group))[:, 1:]
        for column, group in groupby(sorted(ranges), lambda span: span[0])
    }


def _resolve_targets(
    runner: PassRunner,
    jobs: Sequence,
    columns_fn: Callable,
    targets: list[list[_Target]],
) -> None:
    """Narrow each job's targets in repeated passes until each resolves to a single value."""

    def build_histograms(request: tuple, block: Block) -> tuple:
        job, column_ranges, ignored_bits = request
        values = columns_fn(job, block)
        return tuple(
            _Buckets.of(values[column], ranges, ignored_bits)
            for column, ranges in column_ranges.items()
        )

    ignored_bits = _INITIAL_IGNORED_BITS
    while any(
        targets := [
            [target for target in job_targets if target.low < target.high]
            for job_targets in targets
        ]
    ):
        ranges_by_job = [
            list(dict.fromkeys(target.span for target in job_targets))
            for job_targets in targets
        ]
        bit_budget = int(math.log2(_BUCKETS_PER_PASS / sum(map(len, ranges_by_job))))
        ignored_bits = max(0, ignored_bits - max(bit_budget, _MIN_ADDED_BITS))
        requests = [
            (job, _group_ranges_by_column(ranges), ignored_bits)
            for job, ranges in zip(jobs, ranges_by_job)
        ]
        for job_targets, (_, column_ranges, _), histograms in zip(
            targets, requests, runner.total(requests, build_histograms)
        ):
            buckets = dict(zip(column_ranges, histograms))
            for target in job_targets:
                target.narrow(buckets[target.column].between(target.low, target.high))


def select_quantiles(
    runner: PassRunner,
    jobs: Sequence,
    columns_fn: Callable,
    levels: Sequence[float],
    interpolate: bool = True,
) -> list[dict[int, list[float]]]:
    """Compute the quantiles of the vectors returned by ``columns_fn(job, block)``, per job and column index.

    NaN is skipped, and columns with no values are omitted. Without ``interpolate``, a quantile is the smallest value
    with at least the given fraction of rows at or below it (the nearest-rank method).
    """
    return select_quantiles_with_sums(
        runner, jobs, columns_fn, levels, lambda job, block: None, interpolate
    )[1]


def select_quantiles_with_sums(
    runner: PassRunner,
    jobs: Sequence,
    columns_fn: Callable,
    levels: Sequence[float],
    sums_fn: Callable,
    interpolate: bool = True,
) -> tuple[list, list[dict[int, list[float]]]]:
    """Return each job's total of ``sums_fn(job, block)``, computed in the first pass, and its ``select_quantiles``."""

    def summarize_block(job, block: Block) -> tuple:
        histograms = (
            _Buckets.of(values, _UNBOUNDED_RANGE, _INITIAL_IGNORED_BITS)
            for values in columns_fn(job, block)
        )
        return sums_fn(job, block), *histograms

    totals = [total or (None,) for total in runner.total(jobs, summarize_block)]
    quantiles_by_job = [
        {
            column: [
                _Quantile.locate(column, buckets, level, interpolate)
                for level in levels
            ]
            for column, buckets in enumerate(histograms)
            if buckets.counts.size
        }
        for _, *histograms in totals
    ]
    targets = [
        [target for q in chain(*by_column.values()) for target in (q.below, q.above)]
        for by_column in quantiles_by_job
    ]
    _resolve_targets(runner, jobs, columns_fn, targets)
    results = [
        {
            column: [q.value for q in quantiles]
            for column, quantiles in by_column.items()
        }
        for by_column in quantiles_by_job
    ]
    return [job_sums for job_sums, *_ in totals], results
