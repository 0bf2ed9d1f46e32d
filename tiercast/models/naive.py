"""Naive baselines for benchmarking other models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tiercast.features.training_set import TRAINED, TrainingSet
from tiercast.models.base import Estimator, Fit, Learner
from tiercast.operators.blocks import Block
from tiercast.operators.radix_select import select_quantiles
from tiercast.schema import AOV, PURCHASE_COUNT


@dataclass(frozen=True)
class Constant(Estimator):
    """Predicts the same value for every row."""

    value: float

    def output(self, features, rows=None):
        return np.full(len(rows), self.value)


@dataclass(frozen=True)
class ScaledSpend(Estimator):
    """Predicts purchase count times average order value times ``scale``, or ``mean`` if either input is missing."""

    scale: float
    mean: float

    def output(self, features, rows=None):
        spend = rows[PURCHASE_COUNT] * rows[AOV]
        return np.where(np.isnan(spend), self.mean, spend * self.scale)


@dataclass(frozen=True)
class RandomClassifier(Estimator):
    """Predicts the positive class if a row's random draw is in ``[low, high)``.

    The output probability is ``chance`` if set, otherwise the 0/1 prediction.
    """

    low: float
    high: float
    seed: int
    chance: float | None = None

    def output(self, features, rows=None):
        return (
            self.decide(None, rows)
            if self.chance is None
            else np.full(len(rows), self.chance)
        )

    def decide(self, probability, rows: Block):
        draws = (rows.draws(self.seed) >> 11) / 2.0**53
        return ((draws >= self.low) & (draws < self.high)).astype(float)


@dataclass(frozen=True)
class NaiveRegressor(Learner):
    """Baseline regressor. ``rule`` is 'mean', 'median' or 'heuristic'."""

    rule: str

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        def compute_partial_sums(fit: Fit, block: Block) -> np.ndarray:
            rows = fit.split.side(block, TRAINED)
            spend = (
                rows[PURCHASE_COUNT] * rows[AOV]
                if fit.learner.rule == "heuristic"
                else np.empty(0)
            )
            return np.array(
                [
                    rows["target"].sum(),
                    len(rows),
                    np.nansum(spend),
                    np.isfinite(spend).sum(),
                ]
            )

        def get_targets(fit: Fit, block: Block) -> list[np.ndarray]:
            return [fit.split.side(block, TRAINED)["target"]]

        estimators = {}
        if median_fits := [fit for fit in fits if fit.learner.rule == "median"]:
            medians = select_quantiles(data.shards, median_fits, get_targets, [0.5])
            estimators = {
                fit: Constant(*median[0]) for fit, median in zip(median_fits, medians)
            }
        if mean_fits := [fit for fit in fits if fit not in estimators]:
            for fit, (target_sum, row_count, spend_sum, spend_count) in zip(
                mean_fits, data.shards.total(mean_fits, compute_partial_sums)
            ):
                mean = float(target_sum / row_count)
                scale = float(mean / (spend_sum / spend_count)) if spend_sum else 1.0
                estimators[fit] = {
                    "mean": Constant(mean),
                    "heuristic": ScaledSpend(scale, mean),
                }[fit.learner.rule]
        return [estimators[fit] for fit in fits]


@dataclass(frozen=True)
class NaiveClassifier(Learner):
    """Baseline classifier. ``rule`` is 'most_frequent', 'stratified' (samples training class priors) or 'uniform'."""

    rule: str

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        class_counts = data.class_counts([fit.split for fit in fits])
        return [
            fit.learner._from_counts(counts, fit)
            for fit, counts in zip(fits, class_counts)
        ]

    def _from_counts(self, counts: np.ndarray, fit: Fit) -> Estimator:
        if self.rule == "most_frequent":
            return Constant(float(counts.argmax() == fit.positive))
        weights = counts if self.rule == "stratified" else np.ones(len(counts))
        low, high = (
            float(weights[:end].sum() / weights.sum())
            for end in (fit.positive, fit.positive + 1)
        )
        is_uniform_binary = self.rule == "uniform" and len(counts) == 2
        return RandomClassifier(
            low, high, fit.spec.seed, 0.5 if is_uniform_binary else None
        )
