"""Brute-force, single-machine reference implementations. They share no code with the library under test."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from tiercast.schema import (
    AOV,
    PURCHASE_COUNT,
    DAYS_SINCE_FIRST,
    DAYS_SINCE_LAST,
    MEMBERSHIP,
    NUMERIC_COLUMNS,
    TARGET,
    TIER_LABELS,
)


def products(inputs: np.ndarray, degree: int) -> np.ndarray:
    columns = range(inputs.shape[1])
    terms = [
        list(term)
        for size in range(1, degree + 1)
        for term in combinations_with_replacement(columns, size)
    ]
    return np.column_stack([inputs[:, term].prod(axis=1) for term in terms])


def standardise_features(train: np.ndarray, rows: np.ndarray) -> np.ndarray:
    non_constant = np.ptp(train, axis=0) > 0
    return (rows - train.mean(axis=0))[:, non_constant] / train.std(axis=0)[
        non_constant
    ]


def engineer_features(rows: pd.DataFrame) -> pd.DataFrame:
    count, aov, tenure, recency = (rows[name] for name in NUMERIC_COLUMNS[:4])
    return pd.DataFrame(
        {
            "purchase_value": count * aov,
            "purchase_rate": count / tenure,
            "inter_purchase_days": tenure / count,
            "value_per_day": count * aov / tenure,
            "recency_ratio": recency / tenure,
            "dormancy": recency * count / tenure,
            "recency_span": tenure - recency,
            "is_lapsed": (recency > 2 * (tenure / count)) * 1.0,
        }
    )


def features(
    train, rows, degree=3, log=True, without=None, derived=()
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the default feature pipeline on ``train``, then transform both ``train`` and ``rows``."""
    numeric_cols = [name for name in NUMERIC_COLUMNS if name != without]
    binary_cols = [] if without == MEMBERSHIP else ["loyalty"]
    observed = train[numeric_cols].clip(lower=0.001)

    def transform(frame: pd.DataFrame) -> np.ndarray:
        clean = (
            frame[numeric_cols]
            .clip(lower=0.001)
            .fillna(observed.median())
            .clip(observed.min() / 1.5, observed.max() * 1.5, axis=1)
        )
        columns = [
            np.log(clean) if log else clean,
            frame[binary_cols].fillna(float(train["loyalty"].mean() > 0.5)),
        ]
        columns += (
            [] if without in (DAYS_SINCE_FIRST, DAYS_SINCE_LAST) else [frame["flag"]]
        )
        columns += [
            frame[name].isna()
            for name in numeric_cols + binary_cols
            if train[name].isna().any()
        ]
        for name in derived:
            value = engineer_features(clean)[name]
            columns.append(
                value if name == "is_lapsed" else np.log(value.clip(lower=0.001))
            )
        return products(np.column_stack(columns).astype(float), degree)

    x_train = transform(train)
    return standardise_features(x_train, x_train), standardise_features(
        x_train, transform(rows)
    )


def ridge_weights(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    x, y = x - x.mean(axis=0), y - y.mean()
    return (
        np.linalg.solve(x.T @ x + alpha * np.eye(x.shape[1]), x.T @ y)
        if alpha
        else np.linalg.lstsq(x, y)[0]
    )


def ridge(x: np.ndarray, y: np.ndarray, alpha: float, x_new: np.ndarray) -> np.ndarray:
    return y.mean() + (x_new - x.mean(axis=0)) @ ridge_weights(x, y, alpha)


def predict_log_ridge(train, rows, alpha=0.01, **feature_options) -> np.ndarray:
    x, x_new = features(train, rows, **feature_options)
    return ridge(x, np.log(train[TARGET].to_numpy()), alpha, x_new)


def predict_smeared_ridge(train, rows, alpha=0.01, **feature_options) -> np.ndarray:
    predictions = np.exp(
        predict_log_ridge(train, pd.concat([train, rows]), alpha, **feature_options)
    )
    return predictions[len(train) :] * np.mean(
        train[TARGET] / predictions[: len(train)]
    )


def heuristic(train, rows) -> np.ndarray:
    mean = train[TARGET].mean()
    return (
        (
            rows[PURCHASE_COUNT]
            * rows[AOV]
            * (mean / (train[PURCHASE_COUNT] * train[AOV]).mean())
        )
        .fillna(mean)
        .to_numpy()
    )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((left[:, [axis]] - right[:, axis]) ** 2 for axis in range(left.shape[1]))
    )


def knn(train, rows, target=lambda frame: frame[TARGET]) -> np.ndarray:
    """Predict the mean target of the 10 nearest neighbours. ``train`` must be sorted by id so that ties break by id."""
    x, x_new = features(train, rows, degree=1)
    return (
        target(train)
        .to_numpy()[np.argsort(distances(x_new, x), axis=1, kind="stable")[:, :10]]
        .mean(axis=1)
    )


def folds(rows: pd.DataFrame):
    return [
        (rows[rows["fold"] != fold], held_out)
        for fold, held_out in rows.groupby("fold")
    ]


def predict_out_of_fold(rows: pd.DataFrame, model) -> pd.Series:
    return pd.concat(
        [
            pd.Series(model(train, held_out), held_out.index)
            for train, held_out in folds(rows)
        ]
    ).loc[rows.index]


def spearman(left, right) -> float:
    """Return the Spearman correlation. Values are rounded first so that floating-point error does not break ties."""
    ranks = (
        pd.DataFrame({"left": np.asarray(left), "right": np.asarray(right)})
        .round(10)
        .rank()
    )
    return ranks.corr().iloc[0, 1]


def r2(actual, predicted) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        np.asarray(actual)
    )


def fold_r2(rows: pd.DataFrame, alpha=0.01, **feature_options) -> np.ndarray:
    splits = folds(rows)
    return np.array(
        [
            r2(
                np.log(held_out[TARGET]),
                predict_log_ridge(train, held_out, alpha, **feature_options),
            )
            for train, held_out in splits
        ]
    )


def roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    pairwise_diffs = (
        probabilities[labels == 1].to_numpy()[:, None]
        - probabilities[labels == 0].to_numpy()
    )
    return np.mean((np.sign(pairwise_diffs) + 1) / 2)


def f1_macro(labels: pd.Series, predicted: pd.Series) -> float:
    return np.mean(
        [
            2
            * ((labels == c) & (predicted == c)).sum()
            / ((labels == c).sum() + (predicted == c).sum())
            for c in (0, 1)
        ]
    )


def assign_tiers_by_thresholds(values, thresholds) -> np.ndarray:
    return np.array(TIER_LABELS)[np.searchsorted(thresholds, values)]


def t_two_sided_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value by integrating the Student's t density over the angle arctan(t / sqrt(dof))."""

    def integrate_tail(start: float) -> float:
        angles = np.linspace(start, np.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return integrate_tail(np.arctan(abs(t) / np.sqrt(dof))) / integrate_tail(0)


def points(rows: pd.DataFrame) -> np.ndarray:
    log_values = np.log(rows[list(NUMERIC_COLUMNS)].to_numpy())
    return standardise_features(log_values, log_values)


def centroids(x: np.ndarray, labels) -> np.ndarray:
    """Return the centroid of each point's assigned cluster."""
    return pd.DataFrame(x).groupby(np.asarray(labels)).transform("mean").to_numpy()


def within_cluster_ss(x: np.ndarray, labels) -> float:
    return ((x - centroids(x, labels)) ** 2).sum()


def silhouettes(x: np.ndarray, labels) -> np.ndarray:
    is_member = pd.get_dummies(np.asarray(labels)).to_numpy()
    sizes = is_member.sum(axis=0)
    distance_sums = distances(x, x) @ is_member
    peer_counts = (is_member * (sizes - 1)).sum(axis=1)
    intra_dist = distance_sums[is_member] / np.maximum(peer_counts, 1)
    inter_dist = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        peer_counts > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def kmeans(x: np.ndarray, k: int, n_init: int = 10) -> np.ndarray:
    rng, runs = np.random.default_rng(0), []
    for _ in range(n_init):
        labels = distances(x, x[rng.choice(len(x), k, replace=False)]).argmin(axis=1)
        for _ in range(60):
            labels = distances(
                x, np.array([x[labels == c].mean(axis=0) for c in np.unique(labels)])
            ).argmin(axis=1)
        runs.append(labels)
    return min(runs, key=lambda labels: within_cluster_ss(x, labels))


def ward_within_cluster_ss(x: np.ndarray) -> np.ndarray:
    """Return within-cluster sums of squares indexed by cluster count, for exact Ward linkage (nearest-neighbour chain)."""
    means = x.copy()
    sizes = np.ones(len(x))
    chain = []
    merge_costs = []
    while len(merge_costs) < len(x) - 1:
        chain = chain or [int(sizes.argmax())]
        current = chain[-1]
        cost = (
            sizes
            * sizes[current]
            / (sizes + sizes[current])
            * ((means - means[current]) ** 2).sum(axis=1)
        )
        cost[sizes == 0], cost[current] = np.inf, np.inf
        if len(chain) > 1 and cost[chain[-2]] <= cost.min():
            pair, chain = chain[-2:], chain[:-2]
            merge_costs.append(cost.min())
            means[current] = np.average(means[pair], axis=0, weights=sizes[pair])
            sizes[pair] = 0, sizes[pair].sum()
        else:
            chain.append(int(cost.argmin()))
    return np.r_[np.nan, np.cumsum(np.sort(merge_costs))[::-1]]


def dbscan(
    x: np.ndarray, ids: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's type (core, border or noise) and cluster id. ``ids`` must be sorted."""
    pairwise_dist = distances(x, x)
    is_neighbour = pairwise_dist <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    cluster = np.full(len(x), -1)
    visited = np.zeros(len(x), bool)
    for seed in np.flatnonzero(is_core):
        frontier = [] if visited[seed] else [seed]
        while len(frontier):
            visited[frontier], cluster[frontier] = True, ids[seed]
            frontier = np.flatnonzero(
                is_neighbour[frontier].any(axis=0) & is_core & ~visited
            )
    is_border = ~is_core & (is_neighbour & is_core).any(axis=1)
    cluster[is_border] = cluster[
        np.where(is_core, pairwise_dist[is_border], np.inf).argmin(axis=1)
    ]
    return np.select([is_core, is_border], ["core", "border"], "noise"), cluster


def fit_predict_greedy_tree(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """Return the fitted values of a greedy regression tree built with an exhaustive split search."""
    fitted = np.full(len(y), y.mean())
    split_masks = [
        x[:, column] > value
        for column in range(x.shape[1])
        for value in np.unique(x[:, column])[:-1]
    ]
    if depth and split_masks:
        best_split = min(
            split_masks,
            key=lambda mask: y[mask].var() * mask.sum()
            + y[~mask].var() * (~mask).sum(),
        )
        for mask in (best_split, ~best_split):
            fitted[mask] = fit_predict_greedy_tree(x[mask], y[mask], depth - 1)
    return fitted
