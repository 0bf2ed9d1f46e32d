"""Gradient boosting: each tree is fitted to the residuals of the preceding trees over the full training set."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tiercast.features.training_set import TrainingSet
from tiercast.models.base import Estimator, Fit, Learner
from tiercast.models.sprouts import Path, PartialTree, node_histograms, rows_on_paths
from tiercast.models.trees import (
    BINS,
    BinnedRows,
    Ensemble,
    Growth,
    GrowthRules,
    NodeAssignments,
    Trees,
    quantize_gradients,
    fit_binnings,
    quantize,
)
from tiercast.operators.blocks import Block
from tiercast.operators.iteration import Iteration, group_jobs, iterate
from tiercast.operators.prepared import Prepared
from tiercast.operators.shards import MAX_SHARD_ROWS, Shards
from tiercast.schema import KEY

# On large tables, checkpoint the margins with the rows at this interval.
# Each new tree reapplies the trees added since the last checkpoint once.
TREES_PER_CHECKPOINT = 16

_BYTES_PER_BIN = 24
# Task startup takes about as long as aggregating this many rows for one fit.
_MIN_ROWS_PER_TASK = 125_000


@dataclass
class _TaskRows:
    """A task's training rows and their margins after the first ``applied`` trees of a boosting segment."""

    rows: Block
    binned: BinnedRows
    margins: np.ndarray
    applied: int
    seedbed: NodeAssignments | None = None


@dataclass(frozen=True, eq=False)
class _Loss:
    """The fit and model parameters needed to compute residuals from margins."""

    fit: Fit
    base: float
    scale: float

    def residuals(self, rows: Block, margins: np.ndarray) -> tuple:
        """Return the negative gradient and the Hessian of the loss."""
        targets = self.fit.targets(rows)
        if not self.fit.classifies:
            return (targets - self.base) / self.scale - margins, 1.0
        probability = (1 + np.tanh((self.base + margins) / 2)) / 2
        return targets - probability, probability * (1 - probability)


def _take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the last axis, skipping the bounds check for speed. The indices must be valid."""
    return array.take(indices, axis=-1, mode="wrap")


class _Columns(NamedTuple):
    """Columnar training data for one partition of a large table, cached between passes."""

    loss: _Loss
    thresholds: list[int]
    known: dict[str, np.ndarray]
    codes: np.ndarray
    margins: np.ndarray

    def take(self, rows: np.ndarray) -> "_Columns":
        columns = {
            name: _take_unchecked(values, rows) for name, values in self.known.items()
        }
        return self._replace(
            known=columns,
            codes=_take_unchecked(self.codes, rows),
            margins=_take_unchecked(self.margins, rows),
        )

    @property
    def rows(self) -> Block:
        return Block(self.known.get, len(self.margins))


def _update_margins(grown: Sequence[Trees], local: _Columns) -> _Columns:
    updates = (
        _take_unchecked(tree.value, tree.leaves_by_column(local.codes))
        for tree in grown
    )
    return local._replace(margins=sum(updates, local.margins))


class _Residuals(NamedTuple):
    """Partition data shared by all levels of one tree.

    ``drawn`` is a bitmask of the sampled rows, and ``amounts`` holds their gradients and weights.
    """

    thresholds: list[int]
    codes: np.ndarray
    drawn: np.ndarray
    amounts: list[np.ndarray]


def _scatter(values: np.ndarray, rows: np.ndarray | slice, size: int) -> np.ndarray:
    """Scatter ``values`` into a zero-filled array at ``rows``, downcasting to float32 if lossless."""
    as_float32 = values.astype(np.float32)
    compact_values = as_float32 if (as_float32 == values).all() else values
    scattered = np.zeros(size, compact_values.dtype)
    scattered[rows] = compact_values
    return scattered


class _NextTree(NamedTuple):
    """The next tree to fit, with the trees ``grown`` since the last margin checkpoint."""

    grown: Sequence[Trees]
    growth: Growth

    def residuals(self, local: _Columns) -> _Residuals:
        (counts,) = self.growth.row_counts(local.rows)
        is_sampled = counts > 0
        rows = slice(None) if is_sampled.all() else np.flatnonzero(is_sampled)
        sample = _update_margins(
            self.grown, local if is_sampled.all() else local.take(rows)
        )
        grad_stats = quantize_gradients(
            *sample.loss.residuals(sample.rows, sample.margins)
        )
        scattered = [
            _scatter(counts[rows] * stat, rows, len(is_sampled)) for stat in grad_stats
        ]
        return _Residuals(
            local.thresholds, local.codes, np.packbits(is_sampled), scattered
        )


class _HistogramRequest(NamedTuple):
    """The histograms that a ``PartialTree`` needs from one pass over the data."""

    growth: Growth
    paths: Sequence[Path]

    def sums(self, local: _Residuals) -> np.ndarray | tuple:
        if not self.paths:
            return self.growth.sums_by_column(
                local.codes, *(stat.astype(float) for stat in local.amounts)
            )
        is_sampled = np.unpackbits(local.drawn, count=local.codes.shape[1]).view(bool)
        rows, node_indices = rows_on_paths(self.paths, local.codes, is_sampled)
        use_all_rows = len(rows) == len(is_sampled) and len(self.paths) == 1
        codes, *grad_stats = (
            array if use_all_rows else _take_unchecked(array, rows)
            for array in (local.codes, *local.amounts)
        )
        return node_histograms(
            len(self.paths), node_indices, codes, local.thresholds, grad_stats
        )

    def sum_bytes(self) -> int:
        num_nodes, num_features = self.growth.tried.shape
        return (len(self.paths) or num_nodes) * num_features * BINS * _BYTES_PER_BIN


@dataclass(frozen=True, eq=False)
class _Stretch(Iteration):
    """A boosting segment that fits trees ``first`` to ``stop`` (exclusive). Regression targets are standardised."""

    fit: Fit
    model: Ensemble
    first: int
    stop: int
    grown: tuple[Trees, ...] = ()
    growth: Growth | None = None

    def with_next_tree(self) -> "_Stretch":
        index = self.first + len(self.grown)
        growth = Growth.start(
            1,
            self.fit.preprocessor.width,
            self.fit.learner.rules(),
            (self.fit.spec.seed, index),
        )
        return replace(self, growth=growth if index < self.stop else None)

    @property
    def is_done(self) -> bool:
        return self.growth is None

    @property
    def loss(self) -> _Loss:
        return _Loss(
            replace(self.fit, preprocessor=None), self.model.base, self.model.scale
        )

    @property
    def thresholds(self) -> list[int]:
        return list(map(len, self.model.binning.edges))

    def open(self, block: Block) -> _TaskRows:
        rows, binned = self.model.binning.examples(self.fit, block)
        return _TaskRows(rows, binned, np.zeros(len(rows)), 0)

    def statistics(self, local: _TaskRows) -> tuple:
        if local.applied < len(self.grown):
            local.margins = local.margins + self.grown[-1].value.take(
                local.seedbed.leaves(self.grown[-1])[0]
            )
            local.applied += 1
            local.seedbed = None
        if not local.seedbed:
            residuals = self.loss.residuals(local.rows, local.margins)
            local.seedbed = NodeAssignments(
                self.growth, local.rows, local.binned, *residuals
            )
        return local.seedbed.sums(self.growth)

    def advance(self, total: tuple) -> "_Stretch":
        return self.with_growth(self.growth.split(*total))

    def with_growth(self, growth: Growth) -> "_Stretch":
        if len(growth.open):
            return replace(self, growth=growth)
        learning_rate = self.fit.learner.rate_of(self.first + len(self.grown))
        tree = replace(growth.trees, value=quantize(learning_rate * growth.trees.value))
        return replace(self, grown=(*self.grown, tree)).with_next_tree()

    def result(self) -> tuple[Trees, ...]:
        return self.grown

    def columns(self, block: Block) -> _Columns:
        rows, features = self.fit.examples(block)

        def build_shared_columns() -> tuple:
            codes = np.ascontiguousarray(self.model.binning.codes(features).T)
            return {name: rows[name] for name in ("target", KEY)}, codes

        return _Columns(
            self.loss,
            self.thresholds,
            *rows.reuse(_Columns, build_shared_columns),
            np.zeros(len(rows)),
        )

    def sprout(self) -> PartialTree | None:
        return self.growth and PartialTree(self.growth, self.thresholds)


def _init_stretches(
    group: Sequence[tuple[Fit, Ensemble]], start: int, stop: int
) -> list[_Stretch]:
    return [
        _Stretch(fit, model, start, min(stop, fit.learner.trees)).with_next_tree()
        for fit, model in group
    ]


def _grow_next_tree(
    residuals: Prepared, segments: Sequence[_Stretch]
) -> list[_Stretch]:
    partial_trees = [segment.sprout() for segment in segments]
    while any(
        active_trees := [
            tree if tree and len(tree.growth.open) else None for tree in partial_trees
        ]
    ):
        requests = [
            tree and _HistogramRequest(tree.growth, tree.wanted)
            for tree in active_trees
        ]
        totals = residuals.total(
            requests,
            _HistogramRequest.sums,
            sum(request.sum_bytes() for request in requests if request),
        )
        for partial_tree, total in zip(active_trees, totals):
            if partial_tree:
                partial_tree.learn(total)
    return [
        segment.with_growth(tree.growth) if tree else segment
        for segment, tree in zip(segments, partial_trees)
    ]


def _finish_stretches(
    prepared: Prepared, segments: Sequence[_Stretch]
) -> Sequence[_Stretch]:
    while any(
        next_trees := [
            segment.growth and _NextTree(segment.grown, segment.growth)
            for segment in segments
        ]
    ):
        with prepared.derived(next_trees, _NextTree.residuals) as residuals:
            segments = _grow_next_tree(residuals, segments)
    return segments


def _min_pieces(shards: Shards) -> int:
    return max(2, math.ceil(shards.size / MAX_SHARD_ROWS))


def _max_lanes(shards: Shards) -> int:
    return max(
        1,
        shards.frame.sparkSession.sparkContext.defaultParallelism
        // _min_pieces(shards),
    )


def _plan_layout(shards: Shards, fits: int) -> tuple[int, int]:
    """Return the number of row partitions and of lanes (groups of fits that run in parallel).

    Every partition returns aggregates for each of its fits, so spare cores are used for more lanes.
    """
    num_cores = shards.frame.sparkSession.sparkContext.defaultParallelism
    min_partitions = _min_pieces(shards)
    fits_per_lane = math.ceil(fits / _max_lanes(shards))
    num_lanes = math.ceil(fits / fits_per_lane)
    target_partitions = min(
        num_cores // num_lanes,
        math.ceil(shards.size * fits_per_lane / _MIN_ROWS_PER_TASK),
    )
    return (
        shards.count
        if min_partitions > num_cores
        else max(min_partitions, target_partitions)
    ), num_lanes


def _group_fits(
    shards: Shards, models: list[tuple[Fit, Ensemble]]
) -> list[list[tuple[Fit, Ensemble]]]:
    """Group the fits, merging a small final group into the previous one.

    A small group would need as many passes over the data as a full one.
    """
    *groups, tail = group_jobs(shards, models, _max_lanes(shards))
    return (
        [*groups[:-1], groups[-1] + tail]
        if groups and 2 * len(tail) < len(groups[-1])
        else [*groups, tail]
    )


def _boost_distributed(
    shards: Shards, group: Sequence[tuple[Fit, Ensemble]], most: int
) -> list[tuple[Trees, ...]]:
    trees = [() for _ in group]
    num_partitions, num_lanes = _plan_layout(shards, len(group))
    with Prepared(
        shards,
        num_partitions,
        _init_stretches(group, 0, 0),
        _Stretch.columns,
        num_lanes,
    ) as prepared:
        for start in range(0, most, TREES_PER_CHECKPOINT):
            stop = start + TREES_PER_CHECKPOINT
            segments = _finish_stretches(prepared, _init_stretches(group, start, stop))
            trees = [
                previous + segment.grown for previous, segment in zip(trees, segments)
            ]
            if stop < most:
                prepared.update(
                    [
                        segment.grown if stop < segment.fit.learner.trees else None
                        for segment in segments
                    ],
                    _update_margins,
                )
    return trees


def _boost(shards: Shards, group: Sequence[tuple[Fit, Ensemble]]) -> list[Ensemble]:
    max_trees = max(fit.learner.trees for fit, _ in group)
    trees = (
        iterate(shards, _init_stretches(group, 0, max_trees))
        if shards.fits_one_task
        else _boost_distributed(shards, group, max_trees)
    )
    return [
        replace(model, batches=fitted_trees)
        for (_, model), fitted_trees in zip(group, trees)
    ]


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees, using squared error for regression and log loss for classification.

    If ``max_leaves`` is set, trees grow leaf-wise (best first) instead of level-wise.
    """

    trees: int = 400
    depth: int = 4
    rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf: float = 1.0
    penalty: float = 1.0
    max_leaves: int | None = None

    def rate_of(self, tree: int) -> float:
        return self.rate

    def rules(self) -> GrowthRules:
        return GrowthRules(
            self.depth,
            self.min_leaf,
            self.feature_share,
            self.row_share,
            self.penalty,
            self.max_leaves,
        )

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        binnings = fit_binnings(data, fits)

        def init_ensemble(fit: Fit) -> Ensemble:
            moments = fit.target_moments(data)
            if not fit.classifies:
                return Ensemble(
                    binnings[fit.preprocessor],
                    (),
                    moments.mean.item(),
                    moments.spread.item(),
                )
            prior = min(max(moments.mean.item(), 1e-9), 1 - 1e-9)
            return Ensemble(
                binnings[fit.preprocessor],
                (),
                math.log(prior / (1 - prior)),
                1.0,
                logistic=True,
            )

        groups = _group_fits(data.shards, [(fit, init_ensemble(fit)) for fit in fits])
        return [model for group in groups for model in _boost(data.shards, group)]
