import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force, shop
from tiercast.operators.iteration import ConvergenceWarning
from tiercast.operators.shards import Shards
from tiercast.plans import segmentation
from tiercast.schema import KEY
from tiercast.segments.indices import Segmentations
from tiercast.segments.kmeans import fit_kmeans
from tiercast.segments.points import build_behaviour_points
from tiercast.sources.tables import read_customers_with_valid_numerics


@pytest.fixture(scope="module")
def points(customers) -> np.ndarray:
    return brute_force.points(shop.filter_valid_numerics(customers))


@pytest.fixture(scope="module")
def kmeans_silhouette(run, points) -> float:
    return brute_force.silhouettes(
        points, run(segmentation.kmeans_segments).by(KEY)["segment"]
    ).mean()


def test_kmeans(run, points):
    actual = run(segmentation.kmeans_segments).by(KEY)
    assigned_centroids = brute_force.centroids(points, actual["segment"])
    assert list(actual["segment"].unique()) == [1, 2, 3, 4]
    assert_allclose(
        actual["distance"], np.linalg.norm(points - assigned_centroids, axis=1)
    )
    assert (
        actual["distance"]
        <= brute_force.distances(points, np.unique(assigned_centroids, axis=0)).min(
            axis=1
        )
        + 1e-9
    ).mean() > 0.995
    assert (actual["distance"] ** 2).sum() <= 1.01 * brute_force.within_cluster_ss(
        points, brute_force.kmeans(points, 4)
    )


def test_ward_clusters_are_nested_with_inertia_close_to_exact_hierarchy(run, points):
    actual = run(segmentation.ward_segments).by(KEY)
    exact_inertia = brute_force.ward_within_cluster_ss(points)
    assert (
        len(actual.drop_duplicates()) == 8
        and len(actual[["segment_2", "segment_4"]].drop_duplicates()) == 4
    )
    for k in (2, 4, 8):
        assert list(actual[f"segment_{k}"].unique()) == list(range(1, k + 1))
        assert (
            brute_force.within_cluster_ss(points, actual[f"segment_{k}"])
            <= 1.05 * exact_inertia[k]
        )


def test_gaussian_mixture_converges(run, points):
    actual = run(segmentation.mixture_segments).by(KEY)
    probs = np.stack(actual["memberships"])

    def weighted_density(weights: np.ndarray) -> np.ndarray:
        centred = points - np.average(points, 0, weights)
        covariance = np.cov(points.T, aweights=weights, ddof=0)
        exponent = ((centred @ np.linalg.inv(covariance)) * centred).sum(axis=1)
        return (
            weights.mean()
            * np.exp(-exponent / 2)
            / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )

    assert_allclose(probs.sum(axis=1), 1)
    assert_array_equal(actual["segment"], probs.argmax(axis=1) + 1)
    assert (np.diff(probs.mean(axis=0)) < 0).all()
    assert np.log(sum(map(weighted_density, probs.T))).mean() == pytest.approx(
        actual["log_density"].mean(), abs=0.002
    )
    assert (
        actual["log_density"].mean()
        > np.log(weighted_density(np.ones(len(points)))).mean() + 1
    )


def test_density_segments_match_brute_force_dbscan(run, points):
    actual = run(segmentation.density_segments).by(KEY)
    point_kinds, cluster_ids = brute_force.dbscan(
        points, actual.index.to_numpy(), 0.8, 10
    )
    assert_array_equal(actual["point_kind"], point_kinds)
    assert_array_equal(actual["cluster_id"], cluster_ids)


def dispersion(x: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    centroid_distances = pd.Series(
        np.linalg.norm(x - brute_force.centroids(x, labels), axis=1)
    ).groupby(labels)
    centroids = pd.DataFrame(x).groupby(labels).mean().to_numpy()
    scatter = centroid_distances.mean().to_numpy()
    k = len(centroid_distances)
    max_ratios = (
        (scatter[:, None] + scatter)
        / (brute_force.distances(centroids, centroids) + np.diag([np.inf] * k))
    ).max(axis=1)
    inertia = brute_force.within_cluster_ss(x, labels)
    ch_index = (
        (x.var(axis=0).sum() * len(x) - inertia) / (k - 1) / (inertia / (len(x) - k))
    )
    metrics = {
        "scatter": scatter,
        "worst_ratio": max_ratios,
        "davies_bouldin": max_ratios.mean(),
        "calinski_harabasz": ch_index,
    }
    return pd.DataFrame({"customers": centroid_distances.size(), **metrics})


def make_labelling_df(spark, x: np.ndarray, labels: np.ndarray):
    rows = [
        (0, i, int(label), point)
        for i, (label, point) in enumerate(zip(labels, x.tolist()))
    ]
    return spark.createDataFrame(
        rows, f"labelling int, {KEY} long, segment long, point array<double>"
    )


def test_validity_indices_for_marketing_segments(run, customers):
    valid_customers = shop.filter_valid_numerics(customers).dropna(subset="segment")
    x = brute_force.points(valid_customers)
    labels = valid_customers["segment"].to_numpy()
    assert_allclose(
        run(segmentation.segment_dispersion_indices).by("segment"),
        dispersion(x, labels),
        atol=1e-9,
    )
    actual = run(segmentation.segment_silhouette).by("segment")
    expected = pd.Series(brute_force.silhouettes(x, labels))
    assert_allclose(actual["silhouette"], expected.groupby(labels).mean(), atol=0.007)
    assert_allclose(actual["overall_silhouette"], expected.mean(), atol=0.005)


def test_anchors_approximate_silhouette_for_large_segments_with_outliers(spark):
    rng = np.random.default_rng(8)
    labels = np.arange(3000) % 2
    x = rng.standard_t(3, size=(3000, 2)) + 3 * labels[:, None]
    x[:4] *= 300
    actual = (
        Segmentations(make_labelling_df(spark, x, labels), 2)
        .silhouettes()
        .toPandas()
        .sort_values("segment")
    )
    expected = pd.Series(brute_force.silhouettes(x, labels)).groupby(labels).mean()
    assert_allclose(actual["silhouette"], expected, atol=0.02)


def test_validity_indices_are_exact_for_small_segments_across_multiple_broadcasts(
    spark,
):
    rng = np.random.default_rng(6)
    labels = np.r_[rng.integers(60, size=299), 60]
    x = rng.normal(size=(61, 2))[labels] * 5 + rng.normal(size=(300, 2))
    labelled_df = make_labelling_df(spark, x, labels)
    actual = (
        Segmentations(labelled_df, 2, broadcast_points=120)
        .silhouettes()
        .toPandas()
        .sort_values("segment")
    )
    assert_allclose(
        actual["silhouette"],
        pd.Series(brute_force.silhouettes(x, labels)).groupby(labels).mean(),
        atol=1e-6,
    )
    actual = Segmentations(labelled_df, 2, broadcast_points=40).dispersion().toPandas()
    expected = dispersion(x, labels)
    assert_allclose(
        actual.sort_values("segment")[expected.columns], expected, atol=1e-9
    )


def test_cluster_search(run, points, kmeans_silhouette):
    trials = run(segmentation.cluster_count_search).by("model", "trial")
    assert len(trials) == 42
    assert list(trials.index[trials["best"]]) == list(
        trials.groupby("model")["silhouette"].idxmax()
    )
    assert trials.loc[("kmeans", 3), "silhouette"] == pytest.approx(
        kmeans_silhouette, abs=0.005
    )
    for _, trial in trials.loc["density"].sort_values("radius").iloc[::4].iterrows():
        _, cluster_ids = brute_force.dbscan(
            points, np.arange(len(points)), trial["radius"], trial["min_points"]
        )
        assert trial["n_clusters"] == len(set(cluster_ids))
        assert trial["silhouette"] == pytest.approx(
            brute_force.silhouettes(points, cluster_ids).mean(), abs=0.01
        )


@pytest.fixture(scope="module")
def shards(spark, data_dir) -> Shards:
    return Shards.of(
        build_behaviour_points(read_customers_with_valid_numerics(spark, data_dir))
    )


@pytest.mark.parametrize(("fit", "problem"), [(fit_kmeans, (8, None))])
def test_clustering_warns_when_max_passes_is_reached(shards, fit, problem):
    with pytest.warns(ConvergenceWarning):
        fit(shards, [problem], starts=1, max_passes=1)


def test_cluster_stability(run, points, kmeans_silhouette):
    actual = run(segmentation.cluster_stability).by("model", "subsample")
    assert (
        len(actual) == 10
        and (actual["sample_rows"] == len(points) * 4 // 5).all()
        and (actual["silhouette"] > 0).all()
    )
    assert_allclose(
        actual["silhouette_sd"],
        actual.groupby("model")["silhouette"].transform("std", ddof=0),
    )
    assert actual.loc["kmeans", "silhouette"].nunique() == 5
    assert_allclose(
        actual.loc["kmeans", "mean_silhouette"], kmeans_silhouette, atol=0.02
    )
