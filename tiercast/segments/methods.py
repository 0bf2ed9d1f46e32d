"""Common interface for the clustering methods, with hyperparameter search and evaluation."""

import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

from numpy.linalg import LinAlgError
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, lit, pmod, posexplode

from tiercast.config import RunConfig
from tiercast.functions.columns import seeded_hash, integer_division
from tiercast.models.base import CLUSTERING
from tiercast.models.costs import encoded_bytes, timed_cost
from tiercast.models.evaluation import Evaluator
from tiercast.models.search import Integers, Uniform
from tiercast.operators.joins import union_all
from tiercast.operators.metrics import CLUSTERING_METRICS
from tiercast.operators.ranking import GROUP_ROWS, with_random_position
from tiercast.operators.shards import Shards
from tiercast.schema import KEY, SEED
from tiercast.segments.density import density_labels
from tiercast.segments.indices import Segmentations
from tiercast.segments.kmeans import fit_kmeans
from tiercast.segments.mixture import COVARIANCE_FORMS, fit_mixtures
from tiercast.segments.points import label_points
from tiercast.segments.ward import fit_ward
from tiercast.session import run_concurrently, materialize
from tiercast.sources.reports import Reports, create_report_table

DEFAULT_NUM_SEGMENTS = 4

# Hyperparameter search space for each method.
CLUSTER_COUNTS = (2, 3, 4, 5, 6, 8)
MIXTURE_COUNTS = (2, 3, 4, 5, 6)
DENSITY_RADIUS = Uniform(0.3, 1.8)
DENSITY_MIN_POINTS = Integers(3, 19)

_NUMERICAL_FAILURES = (LinAlgError, FloatingPointError)


@dataclass(frozen=True)
class Method:
    """A named configuration of a clustering ``family``: random, kmeans, ward, mixture or density."""

    name: str
    family: str
    kind: str = "model"
    k: int | None = DEFAULT_NUM_SEGMENTS
    form: str = "full"
    radius: float | None = None
    min_points: int | None = None


KMEANS = Method("kmeans", "kmeans")
WARD = Method("ward", "ward")
MIXTURE = Method("mixture", "mixture", "advanced")
DENSITY = Method("density", "density", "advanced", k=None, radius=0.8, min_points=10)
NAIVE_METHODS = (
    Method("one_cluster", "random", "naive", k=1),
    Method("random_labels", "random", "naive"),
)

# A method and the boolean column that selects its training subset, or None to fit on all points.
ClusteringProblem = tuple[Method, str | None]


def _fit_family(
    points: Shards, problems: Sequence[ClusteringProblem], config: RunConfig
) -> tuple[DataFrame, list]:
    """Fit one family and return its labelled points and models. Only k-means and mixtures support mixed subsets."""
    (first_method, subset), methods = problems[0], [method for method, _ in problems]
    subset_df = points.rows.where(subset or "true")
    match first_method.family:
        case "density":
            return (
                density_labels(
                    subset_df,
                    [(method.radius, method.min_points) for method in methods],
                ),
                [],
            )
        case "random":
            labels = [
                pmod(seeded_hash(config.seed + 1, KEY), lit(method.k))
                for method in methods
            ]
            return (
                subset_df.select(
                    KEY,
                    "point",
                    posexplode(array(*labels)).alias("labelling", "segment"),
                ),
                [],
            )
        case "ward":
            models = fit_ward(
                points,
                [method.k for method in methods],
                config.micro_clusters,
                config.seed,
                subset,
            )
        case "kmeans":
            models = fit_kmeans(
                points,
                [(method.k, problem_subset) for method, problem_subset in problems],
                seed=config.seed,
            )
        case _:
            models = fit_mixtures(
                points,
                [
                    (method.k, method.form, problem_subset)
                    for method, problem_subset in problems
                ],
                seed=config.seed,
            )
    return (
        label_points(
            points,
            models,
            {
                index: problem_subset
                for index, (_, problem_subset) in enumerate(problems)
            },
        ),
        models,
    )


def fit_segmentations(
    points: Shards,
    problems: Sequence[ClusteringProblem],
    config: RunConfig = RunConfig(),
) -> Segmentations:
    """Fit all problems, sharing data passes within each family. ``labelling`` is the index into ``problems``."""
    indices_by_group = defaultdict(list)
    for index, (method, subset) in enumerate(problems):
        indices_by_group[
            method.family, None if method.family in ("kmeans", "mixture") else subset
        ].append(index)

    def fit_and_label(indices: list[int]) -> DataFrame:
        labelled_df, _ = _fit_family(
            points, [problems[index] for index in indices], config
        )
        return labelled_df.select(
            lit(indices)[col("labelling")].alias("labelling"), KEY, "segment", "point"
        )

    jobs = [partial(fit_and_label, indices) for indices in indices_by_group.values()]
    return Segmentations(union_all(run_concurrently(points.frame.sparkSession, *jobs)))


def with_subsamples(
    points: DataFrame, num_subsamples: int, seed: int = SEED
) -> tuple[Shards, list[str]]:
    """Add a boolean column for each random 80% subsample, and return the sharded points and the new column names."""
    subsets = {
        subsample_id: f"in_subsample_{subsample_id}"
        for subsample_id in range(1, num_subsamples + 1)
    }
    exploded_df = points.select(KEY, explode(lit(list(subsets))).alias("subsample"))
    is_sampled = col("position") <= integer_division(col(GROUP_ROWS) * 4, 5)
    flag_columns = [
        bool_or(is_sampled & (col("subsample") == subsample_id)).alias(name)
        for subsample_id, name in subsets.items()
    ]
    flags_df = (
        with_random_position(exploded_df, seed, groups=["subsample"])
        .groupBy(KEY)
        .agg(*flag_columns)
    )
    return Shards.of(materialize(points.join(flags_df.hint("merge"), KEY))), list(
        subsets.values()
    )


@dataclass(frozen=True)
class ClusterTrial:
    """Result of one trial. ``silhouette`` is None with fewer than two clusters, or if the fit failed with ``error``."""

    method: Method
    n_clusters: int | None = None
    silhouette: float | None = None
    error: str | None = None


def build_search_candidates(num_density_trials: int, seed: int = SEED) -> list[Method]:
    rng = random.Random(seed)
    return [
        *(
            replace(method, k=k)
            for method, k in product((KMEANS, WARD), CLUSTER_COUNTS)
        ),
        *(
            replace(
                MIXTURE, name=f"mixture_{covariance_type}", form=covariance_type, k=k
            )
            for covariance_type, k in product(COVARIANCE_FORMS, MIXTURE_COUNTS)
        ),
        *(
            replace(
                DENSITY,
                radius=DENSITY_RADIUS.draw(rng),
                min_points=DENSITY_MIN_POINTS.draw(rng),
            )
            for _ in range(num_density_trials)
        ),
    ]


def _is_numerical_failure(exc: Exception) -> bool:
    """Return whether the exception is a numerical error, raised either on the driver or on an executor."""
    return any(
        isinstance(exc, exc_type) or f"{exc_type.__name__}: " in str(exc)
        for exc_type in _NUMERICAL_FAILURES
    )


def _tried(
    points: Shards, methods: Sequence[Method], config: RunConfig
) -> list[ClusterTrial]:
    """Run the trials as a batch. On a numerical error, retry them individually to isolate the failure."""
    try:
        segmentations = fit_segmentations(
            points, [(method, None) for method in methods], config
        )
        results = {
            row.labelling: row[2:]
            for row in segmentations.overall_silhouettes(
                config.silhouette_anchors
            ).collect()
        }
    except (*_NUMERICAL_FAILURES, PythonException) as exc:
        if not _is_numerical_failure(exc):
            raise
        if len(methods) == 1:
            return [ClusterTrial(*methods, error=repr(exc))]
        return [
            trial for method in methods for trial in _tried(points, [method], config)
        ]
    return [
        ClusterTrial(method, *results.get(index, ()))
        for index, method in enumerate(methods)
    ]


def search_segmentations(
    points: Shards, methods: Sequence[Method], config: RunConfig
) -> list[ClusterTrial]:
    """Cluster all points with each candidate configuration and compute its silhouette score."""
    methods_by_family = defaultdict(list)
    for method in methods:
        methods_by_family[method.family].append(method)
    jobs = [
        partial(_tried, points, family_methods, config)
        for family_methods in methods_by_family.values()
    ]
    return [
        trial
        for trials in run_concurrently(points.frame.sparkSession, *jobs)
        for trial in trials
    ]


def get_best_trial(trials: Sequence[ClusterTrial]) -> ClusterTrial | None:
    """Return the first trial with the highest silhouette score, or None if no trial has a score."""
    return max(
        (trial for trial in trials if trial.silhouette is not None),
        key=lambda t: t.silhouette,
        default=None,
    )


def write_trials(trials: Sequence[ClusterTrial], writer: Reports) -> DataFrame:
    trials_by_model = defaultdict(list)
    for trial in trials:
        trials_by_model[trial.method.name].append(trial)
    rows = [
        {
            "model": model,
            "trial": trial_no,
            **vars(trial.method),
            **vars(trial),
            "best": trial is get_best_trial(model_trials),
        }
        for model, model_trials in trials_by_model.items()
        for trial_no, trial in enumerate(model_trials, 1)
    ]
    schema = "model string, trial int, k int, radius double, min_points int, n_clusters int, silhouette double"
    return writer.table(
        "search_results",
        create_report_table(
            writer.spark, rows, f"{schema}, best boolean, error string"
        ),
    )


class SegmentEvaluator(Evaluator):
    """Clustering evaluator. With no holdout set, each method labels all points once; folds are refits on subsamples."""

    def __init__(self, points: DataFrame, config: RunConfig, writer: Reports):
        self.points = Shards.of(points)
        super().__init__(CLUSTERING, self.points.size, config.folds, config, writer)

    @cached_property
    def _subsamples(self) -> tuple[Shards, list[str]]:
        return with_subsamples(self.points.rows, self.folds, self.config.seed)

    def specs(self) -> list[Method]:
        return [KMEANS, WARD, *NAIVE_METHODS, MIXTURE, DENSITY]

    def fold_scores(self, specs, predictions):
        points, subsets = self._subsamples
        segmentations = fit_segmentations(
            points, list(product(specs, subsets)), self.config
        )
        model_name = lit([spec.name for spec in specs])[
            integer_division("labelling", self.folds)
        ]
        scores_df = segmentations.overall_silhouettes(self.config.silhouette_anchors)
        return scores_df.select(
            model_name, col("labelling") % self.folds, "silhouette"
        ).toDF("model", "fold", "score")

    def _scored(self, specs, table_name):
        segmentations = fit_segmentations(
            self.points, [(spec, None) for spec in specs], self.config
        )
        model_name = lit([spec.name for spec in specs])[col("labelling")].alias("model")
        labels_df, silhouettes_df, dispersion_df = run_concurrently(
            self.reports.spark,
            lambda: self.reports.table(
                table_name,
                segmentations.labelled.select(
                    model_name, KEY, col("segment").alias("predicted")
                ),
            ),
            lambda: segmentations.overall_silhouettes(self.config.silhouette_anchors),
            lambda: segmentations.dispersion()
            .select("labelling", "calinski_harabasz", "davies_bouldin")
            .distinct(),
        )
        return labels_df, silhouettes_df.join(dispersion_df, "labelling").select(
            model_name, "n", "n_clusters", *CLUSTERING_METRICS
        )

    def _tuned(self, specs):
        families = [spec.family for spec in specs]
        methods = [
            m
            for m in build_search_candidates(
                self.config.advanced_draws, self.config.seed
            )
            if m.family in families
        ]
        trials = search_segmentations(self.points, methods, self.config)
        best_trials = (
            get_best_trial([trial for trial in trials if trial.method.family == family])
            for family in families
        )
        return [
            replace(best.method, name=spec.name) if best else spec
            for spec, best in zip(specs, best_trials)
        ]

    def _cost(self, spec):
        return timed_cost(
            spec,
            self.size,
            self.config.benchmark_repeats,
            fit=lambda: _fit_family(self.points, [(spec, None)], self.config),
            apply=lambda fit_result: fit_result[0],
            size=lambda fit_result: encoded_bytes(fit_result[1]),
        )
