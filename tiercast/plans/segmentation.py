"""Behavioural segmentation. Each customer is a vector of five log-transformed, standardised numeric features."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from tiercast.config import RunConfig
from tiercast.functions.geometry import paired_squared_distances
from tiercast.operators.blocks import Block
from tiercast.operators.shards import Shards
from tiercast.schema import KEY
from tiercast.segments import methods
from tiercast.segments.density import density_labels
from tiercast.segments.indices import Segmentations
from tiercast.segments.kmeans import Centres, fit_kmeans, renumber_by_lowest_id
from tiercast.segments.methods import DEFAULT_NUM_SEGMENTS
from tiercast.segments.mixture import Mixture, fit_mixtures
from tiercast.segments.points import build_behaviour_points
from tiercast.segments.ward import fit_ward
from tiercast.session import materialize, spread
from tiercast.sources.reports import Reports
from tiercast.sources.tables import read_customers_with_valid_numerics, read_table


def _load_behaviour_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_behaviour_points(read_customers_with_valid_numerics(spark, data_dir))


def kmeans_segments(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Segment customers with k-means, using the best of ten runs. ``distance`` is measured to the segment centroid."""
    points = Shards.of(_load_behaviour_points(spark, data_dir))
    (centres,) = renumber_by_lowest_id(points, fit_kmeans(points, [(k, None)]))
    ((counts, sums, _),) = points.total(
        [centres], lambda model, block: model.tally(block["point"])
    )
    centroids = centres.moved(counts, sums).positions

    def assign_segments(model: Centres, block: Block) -> dict:
        nearest = Centres(model.positions).labels(block["point"])
        distance = paired_squared_distances(block["point"], centroids[nearest]) ** 0.5
        return {KEY: block[KEY], "segment": model.groups[nearest], "distance": distance}

    return points.emit(
        [centres], assign_segments, f"{KEY} bigint, segment int, distance double"
    )


def ward_segments(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[int, ...] = (2, 4, 8),
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Run hierarchical clustering with Ward linkage and cut the dendrogram at each segment count in ``cuts``."""
    points = Shards.of(_load_behaviour_points(spark, data_dir))
    segment_columns = [f"segment_{k}" for k in cuts]
    level_models = renumber_by_lowest_id(
        points, fit_ward(points, cuts, config.micro_clusters, config.seed)
    )

    def assign_segments(models: list[Centres], block: Block) -> dict:
        return {KEY: block[KEY]} | {
            name: model.labels(block["point"])
            for name, model in zip(segment_columns, models)
        }

    return points.emit(
        [level_models],
        assign_segments,
        ", ".join([f"{KEY} bigint", *(f"{name} int" for name in segment_columns)]),
    )


def mixture_segments(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Fit a Gaussian mixture and return each customer's membership probabilities, largest segment first."""
    points = Shards.of(_load_behaviour_points(spark, data_dir))

    def assign_segments(mixture: Mixture, block: Block) -> dict:
        memberships, log_density = mixture.posterior(block["point"])
        labels = memberships.argmax(axis=1) + 1
        return {
            KEY: block[KEY],
            "segment": labels,
            "memberships": memberships,
            "log_density": log_density,
        }

    schema = f"{KEY} bigint, segment int, memberships array<double>, log_density double"
    return points.emit(
        fit_mixtures(points, [(k, "full", None)]), assign_segments, schema
    )


def density_segments(
    spark: SparkSession, data_dir: str, radius: float = 0.8, min_points: int = 10
) -> DataFrame:
    """Segment customers with density-based clustering (DBSCAN). Noise points are assigned to cluster -1."""
    labelled_df = density_labels(
        _load_behaviour_points(spark, data_dir), [(radius, min_points)]
    )
    return labelled_df.select(KEY, "point_kind", col("segment").alias("cluster_id"))


def _load_marketing_segments(spark: SparkSession, data_dir: str) -> Segmentations:
    labels_df = (
        read_table(spark, data_dir, "customer_labels").select(KEY, "segment").dropna()
    )
    customers_df = materialize(
        spread(read_customers_with_valid_numerics(spark, data_dir)).join(labels_df, KEY)
    )
    return Segmentations(
        build_behaviour_points(customers_df, "segment").withColumn("labelling", lit(0))
    )


def segment_dispersion_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the compactness and separation of the marketing segments (Davies-Bouldin and Calinski-Harabasz)."""
    columns = (
        "segment",
        "customers",
        "scatter",
        "worst_ratio",
        "davies_bouldin",
        "calinski_harabasz",
    )
    return _load_marketing_segments(spark, data_dir).dispersion().select(*columns)


def segment_silhouette(
    spark: SparkSession, data_dir: str, anchors: int = 2_048
) -> DataFrame:
    """Compute per-segment and overall silhouette scores for the marketing segments."""
    silhouettes_df = _load_marketing_segments(spark, data_dir).silhouettes(anchors)
    return silhouettes_df.select(
        "segment", "customers", "silhouette", "overall_silhouette"
    )


def cluster_count_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Tune each clustering method's hyperparameters, mainly the number of segments, by silhouette score.

    A trial that fails numerically is left unscored and its error is written to the results. Other trials continue.
    """
    candidates = methods.build_search_candidates(config.search_draws, config.seed)
    trials = methods.search_segmentations(
        Shards.of(_load_behaviour_points(spark, data_dir)), candidates, config
    )
    return methods.write_trials(
        trials, Reports(spark, "cluster_count_search", output_dir)
    ).drop("error")


def cluster_stability(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Refit k-means and the Gaussian mixture on random 80% subsamples to measure sensitivity to sampling."""
    num_subsamples = config.folds
    points, subsets = methods.with_subsamples(
        _load_behaviour_points(spark, data_dir), num_subsamples, config.seed
    )
    segmentations = methods.fit_segmentations(
        points, list(product((methods.KMEANS, methods.MIXTURE), subsets)), config
    )
    scores_df = segmentations.overall_silhouettes(config.silhouette_anchors)
    model_window = Window.partitionBy("model")
    return scores_df.withColumn(
        "model", when(col("labelling") < num_subsamples, "kmeans").otherwise("mixture")
    ).select(
        "model",
        (col("labelling") % num_subsamples + 1).alias("subsample"),
        col("n").alias("sample_rows"),
        "silhouette",
        avg("silhouette").over(model_window).alias("mean_silhouette"),
        stddev_pop("silhouette").over(model_window).alias("silhouette_sd"),
    )
