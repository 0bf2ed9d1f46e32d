"""Histogram-based decision trees for jobs that fit many ensembles at once on the full training set.

Spark ML fits one ensemble at a time, each with its own passes over the data (``spark_trees``). A hyperparameter search
fits hundreds, so here they share passes: each step aggregates the rows of every open node by feature and bin, then
splits the node at the best threshold.

Gradients and weights are quantized to fixed-point values. Their sums are then exact, so splits do not depend on
partitioning or row order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tiercast.features.preprocessor import Preprocessor
from tiercast.features.training_set import TRAINED, TrainingSet
from tiercast.models.base import Estimator, Fit, sigmoid
from tiercast.operators.blocks import Block
from tiercast.operators.radix_select import select_quantiles
from tiercast.schema import MAX_TREE_DEPTH

BINS = 256

_QUANTIZATION_STEP = 2.0**-22
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


def quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def quantize_gradients(grad: np.ndarray, weight: np.ndarray | float) -> tuple:
    """Quantize per-row gradients and weights for exact summation, keeping every weight positive."""
    return quantize(grad), np.maximum(quantize(weight), _QUANTIZATION_STEP)


def _poisson_counts(uniforms: np.ndarray) -> np.ndarray:
    thresholds = _POISSON_CDF[_POISSON_CDF < uniforms.max(initial=0)]
    return sum(
        ((uniforms > threshold).view(np.uint8) for threshold in thresholds),
        np.zeros(uniforms.shape, np.uint8),
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


@dataclass(frozen=True, eq=False)
class Binning:
    """Bin edges midway between each feature's exact quantiles.

    The quantiles include the minimum and maximum, so every non-constant binary feature gets an edge.
    """

    edges: tuple[np.ndarray, ...]

    def codes(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index (the number of edges exceeded) for each row and feature."""
        return np.column_stack(
            list(map(np.searchsorted, self.edges, features.T))
        ).astype(np.uint8)

    def examples(
        self, fit: Fit, block: Block, side: str = TRAINED
    ) -> tuple[Block, "BinnedRows"]:
        rows, features = fit.examples(block, side)
        return rows, rows.reuse(self, lambda: BinnedRows(self.codes(features)))


def fit_binnings(data: TrainingSet, fits: Sequence[Fit]) -> dict[Preprocessor, Binning]:
    def compute_edges(quantiles: Sequence[float]) -> np.ndarray:
        values = np.unique(quantiles)
        return (values[1:] + values[:-1]) / 2

    unique_fits = list({fit.preprocessor: fit for fit in fits}.values())
    levels = np.linspace(0, 1, BINS)
    results = select_quantiles(
        data.shards,
        unique_fits,
        lambda fit, block: fit.examples(block)[1].T,
        levels,
        False,
    )
    return {
        fit.preprocessor: Binning(tuple(map(compute_edges, q.values())))
        for fit, q in zip(unique_fits, results)
    }


class BinnedRows:
    """A block's bin ``codes`` in dense and sparse (COO) form.

    The sparse form omits bin zero, which never falls on the right side of a split.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows, self.features = map(np.ascontiguousarray, np.nonzero(codes))
        self.bins = codes[self.rows, self.features].astype(np.int64)


@dataclass(frozen=True, eq=False)
class Trees:
    """Flat node arrays for ``count`` trees, with the roots stored first.

    A row moves to child ``left``, or to ``left + 1`` if its bin code exceeds ``cut``. A leaf points to itself.
    """

    count: int
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def roots(cls, count: int) -> "Trees":
        empty = cls(
            count,
            0,
            *(np.empty(0, dtype) for dtype in (np.int16, np.uint8, np.int32, float)),
        )
        return empty.with_leaves(np.zeros(count))

    def with_leaves(self, values: np.ndarray) -> "Trees":
        """Return a copy with one leaf appended per value."""
        leaves = {
            "feature": np.zeros(len(values), np.int16),
            "cut": np.full(len(values), BINS - 1, np.uint8),
            "left": np.arange(
                len(self.left), len(self.left) + len(values), dtype=np.int32
            ),
            "value": values,
        }
        return replace(
            self,
            **{
                name: np.concatenate([getattr(self, name), new])
                for name, new in leaves.items()
            },
        )

    def descend(self, codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        split_codes = codes.take(
            self.feature.take(nodes) + np.arange(0, codes.size, codes.shape[1])
        )
        return np.add(
            self.left.take(nodes), split_codes > self.cut.take(nodes), dtype=np.int64
        )

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row."""
        nodes = np.arange(self.count)[:, None].repeat(len(codes), axis=1)
        for _ in range(self.depth):
            nodes = self.descend(codes, nodes)
        return nodes

    def leaves_by_column(self, columns: np.ndarray) -> np.ndarray:
        """Compute ``leaves`` for a single tree from columnar bin codes. Small trees use only uint8 arithmetic."""
        if len(self.left) > 256:
            nodes = np.zeros(columns.shape[1], int)
            rows = np.arange(columns.shape[1])
            for _ in range(self.depth):
                nodes = self.left.take(nodes) + (
                    columns[self.feature.take(nodes), rows] > self.cut.take(nodes)
                )
            return nodes
        return np.broadcast_to(self._leaves_below(0, columns), columns.shape[1])

    def _leaves_below(self, node: int, columns: np.ndarray) -> np.ndarray | np.uint8:
        """Return each row's leaf index in the subtree rooted at ``node``.

        Any uint8 wraparound in the subtraction is reversed by the addition.
        """
        left = self.left.item(node)
        if left == node:
            return np.uint8(node)
        left_leaves = self._leaves_below(left, columns)
        right_leaves = self._leaves_below(left + 1, columns)
        leaves = (columns[self.feature.item(node)] > self.cut[node]).view(np.uint8)
        if left_leaves.ndim or right_leaves.ndim:
            leaves *= right_leaves - left_leaves
        leaves += left_leaves
        return leaves

    def total(self, codes: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(codes)).sum(axis=0)


@dataclass(frozen=True, eq=False)
class Histogram:
    """A sparse histogram of gradient (``pull``) and weight sums.

    ``cells`` holds the flattened (open node, feature, bin) index of each non-empty entry.
    """

    cells: np.ndarray
    pull: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, grad: np.ndarray, weight: np.ndarray) -> "Histogram":
        if cells.max(initial=0) < 8 * len(cells):
            weights = np.bincount(cells, weight)
            nonempty = np.flatnonzero(weights > 0)
            return cls(
                nonempty,
                np.bincount(cells, grad).take(nonempty),
                weights.take(nonempty),
            )
        # Sorting the cells with their indices packed into the low bits is much faster than an argsort.
        bits = len(cells).bit_length()
        packed = np.sort(cells << bits | np.arange(len(cells)))
        order = packed & (1 << bits) - 1
        keys = packed >> bits
        starts = run_starts(keys)
        groups = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(cells)))
        return cls(
            keys.take(starts),
            np.bincount(groups, grad.take(order)),
            np.bincount(groups, weight.take(order)),
        )

    def __add__(self, other: "Histogram") -> "Histogram":
        pairs = (
            (self.cells, other.cells),
            (self.pull, other.pull),
            (self.weight, other.weight),
        )
        return Histogram.of(*map(np.concatenate, pairs))


@dataclass(frozen=True)
class GrowthRules:
    """Hyperparameters for tree growth.

    ``row_share=None`` selects bootstrap sampling. With ``max_leaves``, growth is leaf-wise: each step splits only
    the node with the highest gain.
    """

    depth: int
    min_leaf: float
    feature_share: float | str = 1.0
    row_share: float | None = 1.0
    penalty: float = 0.0
    max_leaves: int | None = None

    def __post_init__(self):
        if not 1 <= self.depth <= MAX_TREE_DEPTH:
            raise ValueError(f"a tree's depth must lie between 1 and {MAX_TREE_DEPTH}")

    def features_per_node(self, n_features: int) -> int:
        return max(
            1,
            (
                math.isqrt(n_features)
                if self.feature_share == "sqrt"
                else int(self.feature_share * n_features)
            ),
        )

    @property
    def damping(self) -> float:
        return self.penalty + _QUANTIZATION_STEP**2

    def worth(self, grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Return the loss reduction of a leaf with the given gradient and weight sums."""
        return grad**2 / (weight + self.damping)

    def merit(self, left_grad, left_weight, right_grad, right_weight) -> np.ndarray:
        """Score a split by its children's total loss reduction, or 0 if either weight is below ``min_leaf``."""
        score = self.worth(left_grad, left_weight) + self.worth(
            right_grad, right_weight
        )
        score *= (left_weight >= self.min_leaf) & (right_weight >= self.min_leaf)
        return score

    def least_merit(self, grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Return the minimum score a split needs for its gain to exceed rounding error."""
        return self.worth(grad, weight) * (1 + 1e-12) + _QUANTIZATION_STEP**2


class Splits(NamedTuple):
    """The best split of each open node with positive gain. ``at`` indexes the open nodes, in ascending order."""

    at: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    right_pull: np.ndarray
    right_weight: np.ndarray


@dataclass(frozen=True, eq=False)
class Growth:
    """Training state for a batch of trees. Each ``open`` node has a depth and a candidate feature mask (``tried``)."""

    trees: Trees
    rules: GrowthRules
    seed: tuple[int, ...]
    open: np.ndarray
    depths: np.ndarray
    tried: np.ndarray
    steps: int = 0

    @classmethod
    def start(
        cls, count: int, n_features: int, rules: GrowthRules, seed: tuple[int, ...]
    ) -> "Growth":
        growth = cls(
            Trees.roots(count),
            rules,
            seed,
            np.arange(count),
            np.zeros(count, int),
            np.empty((0, n_features)),
        )
        return replace(growth, tried=growth._drawn_features(count, 0))

    def _drawn_features(self, n_nodes: int, step: int) -> np.ndarray:
        n_features = self.tried.shape[1]
        mask = np.tile(
            np.arange(n_features) < self.rules.features_per_node(n_features),
            (n_nodes, 1),
        )
        return (
            mask
            if mask.all()
            else np.random.default_rng([*self.seed, 1, step]).permuted(mask, axis=1)
        )

    def row_counts(self, rows: Block, trees: slice = slice(None)) -> np.ndarray:
        """Return how many times each tree samples each row.

        Counts are derived from the row key, so every step sees the same sample.
        """
        if self.rules.row_share == 1:
            return np.ones((self.trees.count, len(rows)))[trees]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=(self.trees.count, 1), dtype=np.uint64
            )
            | 1
        )
        uniforms = ((multipliers[trees] * rows.draws(self.seed[0])) >> 11).astype(
            np.int64
        ) / 2.0**53
        fraction = self.rules.row_share
        return (
            _poisson_counts(uniforms) if fraction is None else uniforms < fraction
        ).astype(float)

    def amounts(
        self,
        rows: Block,
        grad: np.ndarray,
        weight: np.ndarray | float,
        trees: slice = slice(None),
    ) -> tuple:
        """Return each row's quantized gradient and weight, scaled by its sample count in each of ``trees``."""
        counts = self.row_counts(rows, trees)
        return tuple(counts * values for values in quantize_gradients(grad, weight))

    def places(self) -> np.ndarray:
        """Map each node to its index in ``open``. Closed nodes map to the sentinel ``len(open)``."""
        slots = np.full(len(self.trees.left), len(self.open))
        slots[self.open] = np.arange(len(self.open))
        return slots

    def sums_by_column(
        self, columns: np.ndarray, grad: np.ndarray, weight: np.ndarray
    ) -> tuple:
        """Compute ``sums`` for a single tree from columnar bin codes."""
        return self.sums_at(self.trees.leaves_by_column(columns), columns, grad, weight)

    def sums_at(
        self,
        nodes: np.ndarray,
        columns: np.ndarray,
        grad: np.ndarray,
        weight: np.ndarray,
    ) -> tuple:
        """Compute ``sums`` from columnar bin codes for rows already assigned to ``nodes`` in any tree."""
        n_open, n_features = self.tried.shape
        slots = self.places().take(nodes)
        totals = [
            np.bincount(slots, values, n_open)[:n_open] for values in (grad, weight)
        ]
        offsets = slots * BINS
        parts = []
        for feature, codes in enumerate(columns):
            selected = (
                np.flatnonzero(codes > 0)
                if 4 * np.count_nonzero(codes) < len(codes)
                else slice(None)
            )
            histogram = Histogram.of(
                offsets[selected] + codes[selected], grad[selected], weight[selected]
            )
            parts.append(
                (
                    histogram.cells,
                    np.full(len(histogram.cells), feature),
                    histogram.pull,
                    histogram.weight,
                )
            )
        cells, features, grads, weights = map(np.concatenate, zip(*parts))
        groups = cells // BINS * n_features + features
        bins = cells % BINS
        valid = (
            np.append(self.tried, np.zeros(n_features, bool)).take(groups)
            & (bins > 0)
            & (weights > 0)
        )
        return *totals, Histogram.of(
            (groups * BINS + bins)[valid], grads[valid], weights[valid]
        )

    def sums(
        self,
        binned: BinnedRows,
        nodes: np.ndarray,
        grad: np.ndarray,
        weight: np.ndarray,
    ) -> tuple:
        """Return the gradient totals, weight totals and histogram of the open nodes.

        ``nodes``, ``grad`` and ``weight`` each have one row per tree.
        """
        n_open, n_features = self.tried.shape
        slots = np.where(weight > 0, self.places().take(nodes), n_open)
        totals = [
            np.bincount(slots.ravel(), values.ravel(), n_open)[:n_open]
            for values in (grad, weight)
        ]
        groups = (slots * n_features).take(binned.rows, axis=1) + binned.features
        valid = np.flatnonzero(
            np.append(self.tried, np.zeros(n_features, bool)).take(groups)
        )
        idx = (np.arange(len(nodes))[:, None] * nodes.shape[1] + binned.rows).take(
            valid
        )
        return *totals, Histogram.of(
            (groups * BINS + binned.bins).take(valid), grad.take(idx), weight.take(idx)
        )

    def _best_splits(
        self, grad: np.ndarray, weight: np.ndarray, histogram: Histogram
    ) -> Splits:
        groups = histogram.cells // BINS
        slots = groups // self.tried.shape[1]
        starts = run_starts(groups)
        sizes = np.diff(starts, append=len(groups))
        ends = np.repeat(starts + sizes - 1, sizes)
        prefix_sums = [
            (np.cumsum(values), values) for values in (histogram.pull, histogram.weight)
        ]
        right_grad, right_weight = (
            cumsum.take(ends) - cumsum + values for cumsum, values in prefix_sums
        )
        left_grad = grad.take(slots) - right_grad
        left_weight = weight.take(slots) - right_weight
        scores = self.rules.merit(left_grad, left_weight, right_grad, right_weight)
        max_scores = self.rules.least_merit(grad, weight)
        np.maximum.at(max_scores, slots, scores)
        best = np.flatnonzero(scores == max_scores.take(slots))
        best = best[run_starts(slots[best])]
        group, right_bin = np.divmod(histogram.cells[best], BINS)
        split_slots, feature = np.divmod(group, self.tried.shape[1])
        left_bin = np.maximum(histogram.cells[best - 1] - group * BINS, 0) * (best > 0)
        gain = scores[best] - self.rules.worth(grad[split_slots], weight[split_slots])
        return Splits(
            split_slots,
            feature,
            (left_bin + right_bin - 1) // 2,
            gain,
            right_grad[best],
            right_weight[best],
        )

    def split(
        self, grad: np.ndarray, weight: np.ndarray, histogram: Histogram
    ) -> "Growth":
        """Find and apply the best splits for one step, given ``sums`` aggregated over all rows."""
        return self.with_splits(
            grad, weight, self._best_splits(grad, weight, histogram)
        )

    def with_splits(
        self, grad: np.ndarray, weight: np.ndarray, splits: Splits
    ) -> "Growth":
        """Apply ``splits`` for one step, given the open nodes' totals.

        A node with no valid split among its sampled features is retried with all features in the next step.
        """
        rules = self.rules
        split_slots, feature, cut, gain, right_grad, right_weight = splits
        pending = ~self.tried.all(axis=1)
        retry_mask = np.ones_like(self.tried)
        retry_mask[split_slots] = self.tried[split_slots]
        pending[split_slots] = True
        selected = (
            np.argsort(-gain, kind="stable")[:1] if rules.max_leaves else slice(None)
        )
        split_slots = split_slots[selected]
        pending[split_slots] = False

        l2_reg = rules.damping
        right_sums = (right_grad[selected], right_weight[selected])
        child_sums = [
            (grad[split_slots] - right_sums[0], weight[split_slots] - right_sums[1]),
            right_sums,
        ]
        trees = self.trees.with_leaves(
            np.column_stack([g / (w + l2_reg) for g, w in child_sums]).ravel()
        )
        children = np.arange(len(self.trees.left), len(trees.left))
        if not self.steps:
            trees.value[self.open] = grad / (weight + l2_reg)
        trees.feature[self.open[split_slots]] = feature[selected]
        trees.cut[self.open[split_slots]] = cut[selected]
        trees.left[self.open[split_slots]] = children[::2]

        depths = np.concatenate(
            [self.depths[pending], np.repeat(self.depths[split_slots] + 1, 2)]
        )
        can_grow = (depths < rules.depth) & (
            len(trees.left) < 2 * (rules.max_leaves or math.inf) - 1
        )
        return replace(
            self,
            trees=replace(trees, depth=int(depths.max(initial=trees.depth))),
            open=np.concatenate([self.open[pending], children])[can_grow],
            depths=depths[can_grow],
            tried=np.concatenate(
                [
                    retry_mask[pending],
                    self._drawn_features(len(children), self.steps + 1),
                ]
            )[can_grow],
            steps=self.steps + 1,
        )


class NodeAssignments:
    """Cached row-to-node assignments for one task and ``Growth``. Rows descend at most one level between steps."""

    def __init__(
        self,
        growth: Growth,
        rows: Block,
        binned: BinnedRows,
        grad: np.ndarray,
        weight: np.ndarray | float,
    ):
        self.binned = binned
        self.amounts = growth.amounts(rows, grad, weight)
        self._nodes = growth.trees.leaves(binned.codes)

    def leaves(self, trees: Trees) -> np.ndarray:
        self._nodes = trees.descend(self.binned.codes, self._nodes)
        return self._nodes

    def sums(self, growth: Growth) -> tuple:
        return growth.sums(self.binned, self.leaves(growth.trees), *self.amounts)


@dataclass(frozen=True, eq=False)
class Ensemble(Estimator):
    """A tree ensemble that predicts ``base + scale * sum(tree outputs)``.

    The result is treated as log-odds if ``logistic`` is set, and otherwise clipped to ``limits`` if given.
    """

    binning: Binning
    batches: tuple[Trees, ...]
    base: float
    scale: float
    limits: tuple[float, float] | None = None
    logistic: bool = False

    def output(self, features, rows=None):
        codes = self.binning.codes(features)
        score = self.base + self.scale * sum(
            (batch.total(codes) for batch in self.batches), np.zeros(len(features))
        )
        if self.logistic:
            return sigmoid(score)
        return np.clip(score, *self.limits) if self.limits else score
