"""Least squares, ridge and logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tiercast.features.training_set import TrainingSet
from tiercast.models.base import Estimator, Fit, Learner, sigmoid
from tiercast.operators.blocks import Block
from tiercast.operators.iteration import report_unconverged

_NEWTON_TOLERANCE = 1e-6
_MIN_SHARE = 1e-18


@dataclass(frozen=True, eq=False)
class LinearModel(Estimator):
    """A linear function of the features. With ``logistic``, a sigmoid converts the output to a probability."""

    weights: np.ndarray
    intercept: float
    logistic: bool = False

    def output(self, features, rows=None):
        # Accumulate by column so identical rows get identical sums at any position, which BLAS doesn't guarantee.
        margin = np.full(len(features), self.intercept)
        for column, weight in zip(features.T, self.weights):
            margin += weight * column
        return sigmoid(margin) if self.logistic else margin


@dataclass(frozen=True)
class Ridge(Learner):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights; ``alpha=0`` gives OLS.

    Reuses the moments computed when fitting the preprocessor, so it needs no extra pass over the data.
    """

    alpha: float = 0.0

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        def solve(fit: Fit) -> LinearModel:
            moments = fit.moments(data)
            preprocessor = fit.preprocessor
            weights = moments.ridge(fit.learner.alpha, preprocessor.spread)
            feature_means = (
                moments.mean[:-1] - preprocessor.centre
            ) / preprocessor.spread
            return LinearModel(
                weights, float(moments.mean[-1] - feature_means @ weights)
            )

        return [solve(fit) for fit in fits]


def class_weights(positive_rate: float, balanced: bool) -> np.ndarray:
    """Return the weights of classes 0 and 1. With ``balanced``, both classes get the same total weight."""
    if balanced and 0 < positive_rate < 1:
        return 0.5 / np.array([1 - positive_rate, positive_rate])
    return np.ones(2)


@dataclass
class _Newton:
    """Newton solver for one logistic regression fit. The intercept is the last coefficient and is not regularised."""

    fit: Fit
    row_weights: np.ndarray
    coefficients: np.ndarray
    converged: bool
    step: np.ndarray | None = None
    loss: float = np.inf

    @classmethod
    def start(cls, data: TrainingSet, fit: Fit) -> "_Newton":
        positive_rate = fit.target_moments(data).mean.item()
        weights = class_weights(positive_rate, fit.learner.balanced)
        negative_prior, positive_prior = np.maximum(
            weights * [1 - positive_rate, positive_rate], _MIN_SHARE
        )
        coefficients = np.append(
            np.zeros(fit.preprocessor.width), np.log(positive_prior / negative_prior)
        )
        return cls(fit, weights, coefficients, converged=positive_rate in (0, 1))

    def derivatives(self, block: Block) -> tuple:
        rows, features = self.fit.examples(block)
        design = np.column_stack([features, np.ones(len(rows))])
        labels = self.fit.targets(rows)
        margin = design @ self.coefficients
        weights = self.row_weights[labels.astype(int)]
        probs = sigmoid(margin)
        loss = weights @ (np.logaddexp(0.0, margin) - labels * margin)
        return (
            loss,
            design.T @ (weights * (probs - labels)),
            (design.T * (weights * probs * (1 - probs))) @ design,
        )

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        penalty = np.append(np.full(len(gradient) - 1, 1 / self.fit.learner.cost), 0.0)
        loss += penalty @ self.coefficients**2 / 2
        if loss > self.loss * (1 + 1e-10):
            self.step = self.step / 2
            self.coefficients = self.coefficients - self.step
            return
        self.loss = loss
        self.step = -np.linalg.solve(
            hessian + np.diag(penalty), gradient + penalty * self.coefficients
        )
        self.coefficients = self.coefficients + self.step
        self.converged = np.abs(self.step).max() < _NEWTON_TOLERANCE


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises ``cost`` times the total log loss plus half the sum of squared weights, in one pass per Newton step."""

    cost: float = 1.0
    balanced: bool = False
    max_passes: int = 50

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        solvers = [_Newton.start(data, fit) for fit in fits]
        max_passes = max(fit.learner.max_passes for fit in fits)
        for _ in range(max_passes):
            active = [solver for solver in solvers if not solver.converged]
            if not active:
                break
            for solver, derivatives in zip(
                active, data.shards.total(active, _Newton.derivatives)
            ):
                solver.advance(*derivatives)
        report_unconverged(
            "logistic", sum(not solver.converged for solver in solvers), max_passes
        )
        return [
            LinearModel(
                solver.coefficients[:-1], float(solver.coefficients[-1]), logistic=True
            )
            for solver in solvers
        ]
