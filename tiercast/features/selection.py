"""Feature selection. Spark aggregates the rows into moments or joint counts, and the strategies run on those."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tiercast.config import FeatureConfig
from tiercast.operators.blocks import Block
from tiercast.operators.moments import Moments
from tiercast.operators.radix_select import select_quantiles
from tiercast.operators.shards import PassRunner

BINS = 10
MAX_VIF_DROPS = 50

# A VIF above this value is treated as perfect multicollinearity.
_INFINITE_VIF = 1e9


@dataclass(frozen=True)
class FeatureSelection:
    """Feature selection result: the candidate columns, the selected indices, and the strategy used."""

    requested: str
    strategy: str
    offered: tuple[str, ...]
    kept: tuple[int, ...]

    @property
    def kept_names(self) -> list[str]:
        return [self.offered[i] for i in self.kept]

    @property
    def mask(self) -> list[bool]:
        return np.isin(np.arange(len(self.offered)), self.kept).tolist()

    def report(self) -> dict:
        dropped = [
            name
            for name, is_selected in zip(self.offered, self.mask)
            if not is_selected
        ]
        used_fallback = self.strategy != self.requested
        return {
            "strategy": self.strategy,
            "note": (
                f"{self.requested} needs a target, so only constants were dropped"
                if used_fallback
                else None
            ),
            "columns_in": len(self.offered),
            "columns_out": len(self.kept),
            "columns_dropped": len(dropped),
            "dropped": dropped,
        }

    def apply(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Keep only the selected indices of an array column, without refitting on ``df``."""
        return df.withColumn(features, array(*[col(features)[i] for i in self.kept]))


def find_correlated_features(
    moments: Moments, threshold: float
) -> dict[int, tuple[int, float]]:
    """Map each redundant column to the first earlier retained column it correlates with, and their absolute r."""
    abs_corr = np.minimum(np.abs(moments.correlation()), 1.0)
    is_retained = np.zeros(len(abs_corr), dtype=bool)
    redundant = {}
    for column in np.flatnonzero(moments.varies):
        matches = np.flatnonzero(is_retained & (abs_corr[column] >= threshold))
        if len(matches):
            redundant[int(column)] = (
                int(matches[0]),
                float(abs_corr[column, matches[0]]),
            )
        else:
            is_retained[column] = True
    return redundant


def variance_inflation_factors(correlation: np.ndarray) -> np.ndarray:
    """Compute each column's VIF, 1/(1-R2) against the other columns, from a single eigendecomposition.

    The VIF is infinite for columns in an exact linear dependency, i.e. those with a non-zero null space loading.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    near_zero = eigenvalues < 1e-11
    loadings = eigenvectors**2
    vifs = loadings[:, ~near_zero] @ (1 / eigenvalues[~near_zero])
    is_collinear = (loadings[:, near_zero].sum(axis=1) > 1e-9) | (vifs > _INFINITE_VIF)
    return np.where(is_collinear, np.inf, vifs)


def eliminate_by_vif(
    moments: Moments, threshold: float
) -> tuple[dict[int, float], dict[int, float]]:
    """Drop the non-constant column with the highest VIF until none exceeds ``threshold``; ties drop the later one.

    Returns the dropped columns in order and the remaining columns, each with its last computed VIF.
    """
    correlation = moments.correlation()
    remaining = np.flatnonzero(moments.varies).tolist()
    dropped = {}
    while True:
        vifs = variance_inflation_factors(correlation[np.ix_(remaining, remaining)])
        if (
            len(remaining) <= 2
            or len(dropped) == MAX_VIF_DROPS
            or vifs.max() <= threshold
        ):
            return dropped, dict(zip(remaining, vifs.tolist()))
        drop_idx = np.flatnonzero(vifs >= vifs.max() * (1 - 1e-10))[-1]
        dropped[remaining.pop(drop_idx)] = float(vifs[drop_idx])


def highest(
    scores: np.ndarray, k: int, absolute: float = 0.0, relative: float = 0.0
) -> list[int]:
    """Return the indices of the top ``k`` scores. Scores within the tolerance are tied; ties go to the lower index."""
    remaining = np.array(scores, dtype=float)
    selected = []
    for _ in range(min(k, len(remaining))):
        max_score = remaining.max()
        selected.append(
            int(
                np.argmax(remaining >= max_score - absolute - relative * abs(max_score))
            )
        )
        remaining[selected[-1]] = -np.inf
    return sorted(selected)


def ridge_importances(moments: Moments) -> np.ndarray:
    """Return the absolute ridge coefficients (alpha=1) of the standardised columns, with the last column as target."""
    return np.abs(moments.ridge(1.0, moments.spread[:-1]))


def mutual_information(
    runner: PassRunner, design_fn: Callable[[Block], np.ndarray], n_cols: int
) -> np.ndarray:
    """Compute the mutual information, in nats, between each of ``n_cols`` columns and the target, using decile bins.

    ``design_fn(block)`` returns the columns followed by the target. The bin edges are exact order statistics over all
    rows; one additional pass counts the joint frequencies.
    """
    quantiles = [i / BINS for i in range(1, BINS)]
    (edges,) = select_quantiles(
        runner,
        [design_fn],
        lambda job, block: job(block).T,
        quantiles,
        interpolate=False,
    )
    if not edges:
        return np.zeros(n_cols)

    def count_joint_bins(job: Callable, block: Block) -> np.ndarray:
        bins = [
            np.searchsorted(edges[i], values) for i, values in enumerate(job(block).T)
        ]
        return np.array(
            [
                np.bincount(x * BINS + bins[n_cols], minlength=BINS * BINS)
                for x in bins[:n_cols]
            ],
            float,
        )

    joint = runner.total([design_fn], count_joint_bins)[0].reshape(n_cols, BINS, BINS)
    total = joint[0].sum()
    marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
        axis=1, keepdims=True
    )
    ratio = np.divide(
        joint * total, marginal_product, out=np.ones_like(joint), where=joint > 0
    )
    return (joint * np.log(ratio)).sum(axis=(1, 2)) / total


def select_features(
    names: Sequence[str],
    moments: Moments,
    config: FeatureConfig,
    mi_scorer: Callable[[], np.ndarray] | None = None,
) -> FeatureSelection:
    """Apply ``config.selection`` to the named columns. If none would be selected, all are kept.

    ``moments`` may include the target as an extra column. Without it, supervised strategies only drop constants.
    """
    n_cols, strategy = len(names), config.selection
    if strategy in ("mutual_info", "model") and len(moments.mean) == n_cols:
        strategy = "variance"
    feature_moments = moments.take(range(n_cols))
    k = config.select_k or max(1, n_cols // 2)
    non_constant = np.flatnonzero(feature_moments.varies).tolist()
    match strategy:
        case "variance":
            selected = non_constant
        case "correlation":
            redundant = find_correlated_features(
                feature_moments, config.correlation_threshold
            )
            selected = [i for i in non_constant if i not in redundant]
        case "vif":
            selected = list(eliminate_by_vif(feature_moments, config.vif_threshold)[1])
        case "model":
            selected = highest(ridge_importances(moments), k, relative=1e-6)
        case "mutual_info":
            selected = highest(mi_scorer(), k, absolute=1e-9)
        case _:
            selected = []
    return FeatureSelection(
        config.selection, strategy, tuple(names), tuple(selected or range(n_cols))
    )
