"""A small dense ReLU network, trained by Adam on gradients that are summed over the cluster.

Rows are assigned to batches by a hash of their key and the epoch, so updates don't depend on partitioning. A tenth
of the training rows is held out; its validation loss after each epoch drives early stopping and weight selection.

On a large table, one pass per batch would take hours, so rows are partitioned by key into task groups instead. Each
group trains locally for a full epoch and the weights are then averaged, so an epoch takes one pass over all rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tiercast.features.training_set import TrainingSet
from tiercast.models.base import Estimator, Fit, Learner, sigmoid
from tiercast.operators.blocks import Block
from tiercast.operators.iteration import (
    Iteration,
    group_jobs,
    iterate,
    report_unconverged,
)
from tiercast.operators.prepared import Prepared
from tiercast.operators.shards import MAX_SHARD_ROWS, Shards

# The number of task groups depends only on the row count, so the model is the same on any cluster.
TEAMS_ABOVE_ROWS = MAX_SHARD_ROWS
TEAM_ROWS = 32_000

_BATCH_ROWS = 200
# With fewer task groups per core than this, networks are split across lanes so all cores finish an epoch together.
_PIECES_PER_CORE = 4
_VALIDATION_ONE_IN = 10
_MOMENTUM, _MEMORY = 0.9, 0.999

# Quantize gradients so that later steps can't amplify floating-point differences caused by summation order.
_QUANTIZATION_STEP = 2.0**-24
_GROUP_QUANTIZATION_STEP = 2.0**-32


@dataclass(frozen=True, eq=False)
class Layers(Estimator):
    """All weights and biases in one vector. The last layer's output is mapped by ``base + scale * output``."""

    sizes: tuple[int, ...]
    parameters: np.ndarray
    base: float
    scale: float
    logistic: bool

    def views(self, vector: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-layer ``(weights, biases)`` views of a vector shaped like the parameters."""
        views, start = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            layer = vector[start : start + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            views.append((layer[:-1], layer[-1]))
            start += layer.size
        return views

    def margins(self, features: np.ndarray) -> np.ndarray:
        return _activations(self.views(self.parameters), features)[-1][:, 0]

    def output(self, features, rows=None):
        return (
            sigmoid(self.margins(features))
            if self.logistic
            else self.base + self.scale * self.margins(features)
        )


def _activations(
    layers: Sequence[tuple[np.ndarray, np.ndarray]], features: np.ndarray
) -> list[np.ndarray]:
    activations = [features]
    for depth, (weights, biases) in enumerate(layers, 1):
        activation = activations[-1] @ weights
        activation += biases
        if depth < len(layers):
            np.maximum(activation, 0, out=activation)
        activations.append(activation)
    return activations


class _Batches:
    """A task's training rows, batched once per epoch and shared by its networks. Validation rows come last."""

    def __init__(self, features: np.ndarray, draws: np.ndarray):
        self.features = np.ascontiguousarray(features)
        self._draws = draws
        self._set_aside = draws % _VALIDATION_ONE_IN == 0
        self._dealt_for = None

    def members(self, epoch: int, number: int, batches: int) -> np.ndarray:
        if number == batches:
            return np.flatnonzero(self._set_aside)
        if (epoch, batches) != self._dealt_for:
            multiplier = (
                np.random.default_rng(epoch).integers(2**64, dtype=np.uint64) | 1
            )
            batch_ids = np.where(
                self._set_aside, batches, (self._draws * multiplier >> 32) % batches
            )
            order = batch_ids.astype(np.min_scalar_type(batches)).argsort(kind="stable")
            self._dealt_for = (epoch, batches)
            self._members = np.split(
                order, np.bincount(batch_ids.astype(int), minlength=batches).cumsum()
            )
        return self._members[number]


class _Examples(NamedTuple):
    rows: _Batches
    targets: np.ndarray

    def batch(
        self, epoch: int, number: int, batches: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = self.rows.members(epoch, number, batches)
        return self.rows.features.take(indices, axis=0), self.targets.take(indices)


def _quantized_mean(total: np.ndarray | float, rows: int) -> np.ndarray | float:
    return np.rint(total / (max(rows, 1) * _QUANTIZATION_STEP)) * _QUANTIZATION_STEP


@dataclass(frozen=True, eq=False)
class _Descent(Iteration):
    """The training state of one network. Each epoch runs one step per batch, followed by a validation step."""

    fit: Fit
    layers: Layers
    best: Layers
    decay: np.ndarray
    batches: int
    velocity: np.ndarray | float = 0.0
    squares: np.ndarray | float = 0.0
    epoch: int = 0
    batch: int = 0
    best_epoch: int = 0
    best_loss: float = math.inf

    @classmethod
    def start(cls, data: TrainingSet, fit: Fit) -> "_Descent":
        sizes = (fit.preprocessor.width, *fit.learner.hidden, 1)
        rng = np.random.default_rng(fit.spec.seed)
        initial_params = [
            rng.uniform(-1, 1, (a + 1) * b) * math.sqrt(6 / (a + b))
            for a, b in pairwise(sizes)
        ]
        target_stats = fit.target_moments(data)
        base, scale = (
            (0.0, 1.0)
            if fit.classifies
            else (target_stats.mean.item(), target_stats.spread.item())
        )
        layers = Layers(
            sizes, np.concatenate(initial_params), base, scale, fit.classifies
        )
        # The loss is divided by scale**2, so the penalty is too. Only the last layer's weights are already scaled.
        decay = np.zeros_like(layers.parameters)
        for depth, (weights, _) in enumerate(layers.views(decay), 2):
            weights[:] = (
                fit.learner.penalty
                / _BATCH_ROWS
                / (1 if depth == len(sizes) else scale**2)
            )
        return cls(
            fit,
            layers,
            layers,
            decay,
            min(math.ceil(target_stats.rows / _BATCH_ROWS), fit.learner.max_batches),
        )

    @property
    def has_settled(self) -> bool:
        return self.epoch - self.best_epoch >= self.fit.learner.patience

    @property
    def is_done(self) -> bool:
        return self.has_settled or self.epoch == self.fit.learner.max_epochs

    def open(self, block: Block) -> _Examples:
        rows, features = self.fit.examples(block)
        targets = (self.fit.targets(rows) - self.layers.base) / self.layers.scale
        seed = self.fit.spec.seed
        return _Examples(
            rows.reuse((_Batches, seed), lambda: _Batches(features, rows.draws(seed))),
            targets,
        )

    def _loss(self, features: np.ndarray, targets: np.ndarray) -> float:
        margins = self.layers.margins(features)
        losses = (
            np.logaddexp(0, margins) - targets * margins
            if self.layers.logistic
            else (margins - targets) ** 2
        )
        return losses.sum()

    def _gradient(
        self, layers: Sequence[tuple], features: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        *activations, output = _activations(layers, features)
        error = (sigmoid(output) if self.layers.logistic else output) - targets[:, None]
        ones = np.ones(len(targets))
        gradients = []
        for activation, (weights, _) in zip(activations[::-1], layers[::-1]):
            gradients += [ones @ error, (activation.T @ error).ravel()]
            if activation is not features:
                # The activation is no longer needed, so reuse its buffer for the error to stay in the CPU cache.
                relu_mask = activation > 0
                error = np.dot(error, weights.T, out=activation)
                error *= relu_mask
        return np.concatenate(gradients[::-1])

    def statistics(self, examples: _Examples) -> tuple:
        features, targets = examples.batch(self.epoch, self.batch, self.batches)
        if self.batch == self.batches:
            return self._loss(features, targets), len(targets)
        return self._gradient(
            self.layers.views(self.layers.parameters), features, targets
        ), len(targets)

    def _vectors(self) -> list[np.ndarray]:
        """Return copies of the parameters and both Adam moment estimates for ``_step`` to update in place."""
        zeros = np.zeros_like(self.layers.parameters)
        return [
            vector + zeros
            for vector in (self.layers.parameters, self.velocity, self.squares)
        ]

    def _step(
        self, vectors: Sequence[np.ndarray], batch: int, gradient: np.ndarray
    ) -> None:
        parameters, first_moment, second_moment = vectors
        gradient += self.decay * parameters
        first_moment *= _MOMENTUM
        first_moment += (1 - _MOMENTUM) * gradient
        second_moment *= _MEMORY
        second_moment += (1 - _MEMORY) * gradient * gradient
        step = self.epoch * self.batches + batch + 1
        step_size = (
            self.fit.learner.rate * math.sqrt(1 - _MEMORY**step) / (1 - _MOMENTUM**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        # This keeps the weights of dead units from decaying into slow subnormal numbers.
        parameters += 1e-30

    def _before(self, batch: int, vectors: Sequence[np.ndarray]) -> "_Descent":
        parameters, first_moment, second_moment = vectors
        layers = replace(self.layers, parameters=parameters)
        return replace(
            self,
            layers=layers,
            velocity=first_moment,
            squares=second_moment,
            batch=batch,
        )

    def advance(self, total: tuple) -> "_Descent":
        batch_sum, row_count = total
        mean = _quantized_mean(batch_sum, row_count)
        if self.batch == self.batches:
            state = replace(self, epoch=self.epoch + 1, batch=0)
            improved = mean < self.best_loss or not row_count
            return (
                replace(state, best=self.layers, best_epoch=state.epoch, best_loss=mean)
                if improved
                else state
            )
        self._step(vectors := self._vectors(), self.batch, mean)
        return self._before(self.batch + 1, vectors)

    def _through_batches(self, examples: _Examples) -> "_Descent":
        """Run the epoch's remaining batches on the local examples and return the new state."""
        vectors = self._vectors()
        layers = self.layers.views(vectors[0])
        for batch in range(self.batch, self.batches):
            features, targets = examples.batch(self.epoch, batch, self.batches)
            self._step(
                vectors,
                batch,
                _quantized_mean(
                    self._gradient(layers, features, targets), len(targets)
                ),
            )
        return self._before(self.batches, vectors)

    def result(self) -> tuple[Layers, bool]:
        return self.best, self.has_settled

    def finished(self, block: Block) -> tuple[Layers, bool]:
        state, examples = self, self.open(block)
        while not state.is_done:
            state = state._through_batches(examples)
            state = state.advance(state.statistics(examples))
        return state.result()

    def team_epoch(self, examples: _Examples) -> tuple:
        """Return a task group's validation loss for the previous epoch, if any, and its state after the next epoch."""
        loss = self.statistics(examples) if self.batch else None
        state = (
            replace(self, epoch=self.epoch + 1, batch=0) if self.batch else self
        )._through_batches(examples)
        vectors = np.array(
            [state.layers.parameters, state.velocity, np.sqrt(state.squares)]
        )
        return (
            loss,
            np.rint(vectors / _GROUP_QUANTIZATION_STEP) * _GROUP_QUANTIZATION_STEP,
            1,
        )

    def averaged(
        self, loss: tuple | None, vector_sums: np.ndarray, num_groups: int
    ) -> "_Descent":
        """Average the summed ``team_epoch`` results of all task groups into the next state."""
        state = self.advance(loss) if loss else self
        parameters, first_moment, gradient_rms = vector_sums / num_groups
        layers = replace(self.layers, parameters=parameters)
        return replace(
            state,
            layers=layers,
            velocity=first_moment,
            squares=gradient_rms**2,
            batch=self.batches,
        )


def _train_in_task_groups(
    shards: Shards, states: Sequence[_Descent]
) -> list[tuple[Layers, bool]]:
    sum_bytes = 3 * sum(state.layers.parameters.nbytes for state in states)
    num_groups = math.ceil(shards.size / TEAM_ROWS)
    cores = shards.frame.sparkSession.sparkContext.defaultParallelism
    num_lanes = (
        min(len(states), math.ceil(_PIECES_PER_CORE * cores / num_groups))
        if num_groups % cores
        else 1
    )
    with Prepared(shards, num_groups, states, _Descent.open, num_lanes) as task_groups:
        while any(
            active_states := [None if state.is_done else state for state in states]
        ):
            totals = task_groups.total(active_states, _Descent.team_epoch, sum_bytes)
            states = [
                state.averaged(*total) if total else state
                for state, total in zip(states, totals)
            ]
    return [state.result() for state in states]


@dataclass(frozen=True)
class Network(Learner):
    """Minimises squared error in the target's units, or log loss for classification, plus an L2 ``penalty``.

    Training stops early after ``patience`` epochs without improvement. Batches hold about 200 rows, or more if an
    epoch would otherwise exceed ``max_batches`` steps.
    """

    hidden: tuple[int, ...] = (64, 32)
    penalty: float = 0.001
    rate: float = 0.003
    max_epochs: int = 1500
    patience: int = 25
    max_batches: int = 64

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        states = [_Descent.start(data, fit) for fit in fits]
        if data.size > TEAMS_ABOVE_ROWS:
            results = [
                result
                for group in group_jobs(data.shards, states)
                for result in _train_in_task_groups(data.shards, group)
            ]
        else:
            results = iterate(data.shards, states)
        networks, converged = zip(*results)
        report_unconverged(
            "network",
            converged.count(False),
            max(fit.learner.max_epochs for fit in fits),
        )
        return list(networks)
