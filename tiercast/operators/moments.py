"""Column means and cross products: the sufficient statistics for least squares, scaling and correlation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tiercast.functions.polynomials import Term, expand_terms
from tiercast.operators.blocks import Block
from tiercast.operators.shards import sum_blocks

# Singular values up to this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Centred moments of a matrix's columns. Adding two instances is a numerically stable merge (Chan et al.)."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments | None":
        if not len(matrix):
            return None
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    @classmethod
    def of_flag(cls, n_ones: int, n_rows: int) -> "Moments":
        """Build the moments of a single 0/1 column from its counts."""
        mean = np.array([n_ones / n_rows])
        return cls(
            n_rows,
            mean,
            np.diag(n_rows * mean * (1 - mean)),
            np.floor(mean),
            np.ceil(mean),
        )

    @classmethod
    def empty(cls, n_columns: int) -> "Moments":
        zeros = np.zeros(n_columns)
        return cls(0, zeros, np.zeros((n_columns, n_columns)), zeros, zeros)

    def __add__(self, other: "Moments") -> "Moments":
        n_rows = self.rows + other.rows
        delta = other.mean - self.mean
        return Moments(
            n_rows,
            self.mean + delta * (other.rows / n_rows),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.rows * other.rows / n_rows),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        return self.low < self.high

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation; exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.scatter) / max(self.rows, 1)) * self.varies

    @property
    def spread(self) -> np.ndarray:
        """The divisor for standardisation: the standard deviation, or 1 for a constant column."""
        return np.where(self.deviation > 0, self.deviation, 1.0)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with 0 for entries involving a constant column."""
        scale = self.varies / (self.spread * np.sqrt(max(self.rows, 1)))
        return self.scatter * np.outer(scale, scale)

    def take(self, columns: Sequence[int]) -> "Moments":
        idx = np.asarray(columns, dtype=int)
        return Moments(
            self.rows,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )

    def ridge(self, alpha: float, feature_scales: np.ndarray) -> np.ndarray:
        """Return ridge weights that predict the last column from the others, divided by ``feature_scales``.

        The weights minimise the sum of squared errors plus an L2 penalty of strength ``alpha``; the intercept is not
        penalised. If ``alpha`` is 0, the minimum-norm least-squares solution is returned.
        """
        inverse_scale = self.varies[:-1] / (
            feature_scales if alpha else self.spread[:-1]
        )
        gram = self.scatter[:-1, :-1] * np.outer(inverse_scale, inverse_scale)
        rhs = self.scatter[:-1, -1] * inverse_scale
        if alpha:
            return np.linalg.solve(gram + alpha * np.eye(len(rhs)), rhs)
        return (
            np.linalg.pinv(gram, RANK_TOLERANCE, hermitian=True)
            @ rhs
            * inverse_scale
            * feature_scales
        )

    def intercept(self, slopes: np.ndarray) -> float:
        """Return the intercept for the given slopes on the unscaled columns."""
        return float(self.mean[-1] - self.mean[:-1] @ slopes)

    def squared_error(self, slopes: np.ndarray, intercept: float) -> float:
        """Return the sum of squared errors on these rows for a linear model that predicts the last column."""
        residual_weights = np.append(-slopes, 1.0)
        bias = self.intercept(slopes) - intercept
        return float(
            max(residual_weights @ self.scatter @ residual_weights, 0.0)
            + self.rows * bias**2
        )

    def r_squared(self, slopes: np.ndarray, intercept: float) -> float:
        return (
            1 - self.squared_error(slopes, intercept) / self.scatter[-1, -1]
            if self.varies[-1]
            else np.nan
        )


def design_matrix(
    block: Block, features: Sequence[str], terms: Sequence[Term], target: str | None
) -> np.ndarray:
    """Build a block's matrix of polynomial terms, with ``target`` as the last column if given."""
    if target is None:
        return expand_terms([block[name] for name in features], terms)
    return expand_terms(
        [block[name] for name in (*features, target)], [*terms, (len(features),)]
    )


def term_moments(
    df: DataFrame,
    features: Sequence[str],
    terms: Sequence[Term],
    target: str | None = None,
) -> Moments:
    """Compute the moments of polynomial terms of ``features``, followed by ``target`` if given, in a single scan."""
    target_cols = [target] if target else []
    moments = sum_blocks(
        df.select(*features, *target_cols),
        lambda block: Moments.of(design_matrix(block, features, terms, target)),
    )
    return moments or Moments.empty(len(terms) + len(target_cols))


def fold_moments(
    df: DataFrame,
    features: Sequence[str],
    terms: Sequence[Term],
    target: str,
    folds: Sequence[int],
) -> dict[int, Moments]:
    """Compute term moments for each non-empty ``fold``. Summing the other folds gives a fold's training moments."""

    def compute_by_fold(block: Block) -> tuple:
        return tuple(
            Moments.of(
                design_matrix(
                    block.where(block["fold"] == fold), features, terms, target
                )
            )
            for fold in folds
        )

    fold_totals = (
        sum_blocks(df.select(*features, target, "fold"), compute_by_fold) or ()
    )
    return {fold: moments for fold, moments in zip(folds, fold_totals) if moments}
