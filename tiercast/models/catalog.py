"""Model specs and hyperparameter search spaces for each task."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType

from tiercast.config import FeatureConfig, require_choice
from tiercast.functions.columns import finite_or_null
from tiercast.models.base import CLASSIFICATION, CLUSTERING, REGRESSION, ModelSpec
from tiercast.models.boosting import Boosting
from tiercast.models.forest import Forest
from tiercast.models.kernel import KernelSvr
from tiercast.models.linear import Logistic, Ridge
from tiercast.models.lookalikes import KNearestNeighbours
from tiercast.models.naive import NaiveClassifier, NaiveRegressor
from tiercast.models.network import Network
from tiercast.models.search import Choice, Integers, LogUniform, Space, Uniform
from tiercast.operators.metrics import (
    CLASSIFICATION_METRICS,
    CLUSTERING_METRICS,
    REGRESSION_METRICS,
)
from tiercast.schema import MAX_TREE_DEPTH, SEED

TASK_METRICS = {
    REGRESSION: REGRESSION_METRICS,
    CLASSIFICATION: CLASSIFICATION_METRICS,
    CLUSTERING: CLUSTERING_METRICS,
}

# The no-skill baseline for each task; lift is measured against its score.
BASELINE_MODELS = {
    REGRESSION: "mean",
    CLASSIFICATION: "stratified_random",
    CLUSTERING: "random_labels",
}

# An integer target with more than _MAX_INTEGER_CLASSES distinct values implies regression.
# Classifiers support at most _MAX_CLASSES classes.
_MAX_INTEGER_CLASSES = 20
_MAX_CLASSES = 100


def infer_task(df: DataFrame, target: str | None, task: str | None = None) -> str:
    """Return ``task`` if given, otherwise infer it from the target column.

    No target implies clustering, a non-numeric or low-cardinality target classification, and any other regression.
    """
    if task is not None:
        require_choice("task", task, BASELINE_MODELS)
        return task
    if target is None:
        return CLUSTERING
    data_type = df.schema[target].dataType
    if not isinstance(data_type, NumericType):
        return CLASSIFICATION
    max_classes = _MAX_INTEGER_CLASSES if isinstance(data_type, IntegralType) else 2
    distinct_df = df.select(finite_or_null(target).alias("value")).dropna().distinct()
    return (
        CLASSIFICATION
        if distinct_df.limit(max_classes + 1).count() <= max_classes
        else REGRESSION
    )


def class_labels(df: DataFrame, target: str, task: str) -> list:
    """Return the sorted class labels, or an empty list if the task is not classification."""
    if task != CLASSIFICATION:
        return []
    labels = [label for (label,) in df.select(target).distinct().take(_MAX_CLASSES + 1)]
    if len(labels) > _MAX_CLASSES or None in labels:
        raise ValueError(
            f"{target} must have a label on every row, and at most {_MAX_CLASSES} different ones"
        )
    return sorted(labels)


def task_models(
    task: str, features: FeatureConfig = FeatureConfig(), seed: int = SEED
) -> list[ModelSpec]:
    """Return a supervised task's naive, simple and advanced models, simplest first, using first-order features."""
    require_choice("supervised task", task, (REGRESSION, CLASSIFICATION))
    naive_spec = partial(ModelSpec, task=task, kind="naive", complexity=0, seed=seed)
    model_spec = partial(
        ModelSpec, features=features.first_order(), task=task, seed=seed
    )
    if task == REGRESSION:
        simple_specs = [
            naive_spec("mean", NaiveRegressor("mean")),
            naive_spec("median", NaiveRegressor("median")),
            naive_spec("heuristic", NaiveRegressor("heuristic"), complexity=1),
            model_spec("linear", Ridge(0.0), complexity=2),
            model_spec("linear_log", Ridge(0.0), log_target=True, complexity=2),
            model_spec("ridge_log", Ridge(1.0), log_target=True, complexity=3),
        ]
    else:
        simple_specs = [
            naive_spec("most_frequent", NaiveClassifier("most_frequent")),
            naive_spec("stratified_random", NaiveClassifier("stratified")),
            naive_spec("uniform_random", NaiveClassifier("uniform")),
            model_spec("logistic", Logistic(), complexity=2),
        ]
    return [
        *simple_specs,
        model_spec("tree", Forest.single_tree(3), complexity=4),
        model_spec("knn", KNearestNeighbours(10), complexity=5),
        model_spec("boosting", Boosting(), kind="advanced", complexity=8),
        model_spec("mlp", Network(), kind="advanced", complexity=9),
    ]


def value_candidates(
    features: FeatureConfig = FeatureConfig(),
    seed: int = SEED,
    max_depth: int = MAX_TREE_DEPTH,
) -> list[ModelSpec]:
    """Return the log-target candidate models for deployment, each with a suitable feature config."""
    model_spec = partial(ModelSpec, log_target=True, seed=seed)
    log_features = features.first_order()
    tree_features = features.for_trees()
    return [
        model_spec("linear_raw", Ridge(0.0), replace(log_features, log=False)),
        model_spec("linear_log", Ridge(0.0), log_features),
        model_spec(
            "poly_ridge", Ridge(1.0), replace(features, degree=min(2, features.degree))
        ),
        model_spec("knn", KNearestNeighbours(10), log_features),
        model_spec("svr", KernelSvr(), log_features),
        model_spec("random_forest", Forest(trees=300, depth=max_depth), tree_features),
        model_spec(
            "light_boosting",
            Boosting(
                100, MAX_TREE_DEPTH, rate=0.1, min_leaf=20, penalty=0, max_leaves=31
            ),
            tree_features,
        ),
        model_spec("boosting", Boosting(), tree_features),
    ]


def poly_ridge(
    features: FeatureConfig = FeatureConfig(), name: str = "poly_ridge"
) -> ModelSpec:
    """Return the production model: lightly regularised polynomial regression on log-transformed inputs."""
    return ModelSpec(name, Ridge(0.01), features, log_target=True)


def select_models(specs: Sequence[ModelSpec], *names: str) -> list[ModelSpec]:
    """Select model specs by name. Unknown names raise an error."""
    specs_by_name = {spec.name: spec for spec in specs}
    for name in names:
        require_choice("model", name, specs_by_name)
    return [specs_by_name[name] for name in names]


def _depth_choices(depths: Sequence[int], max_depth: int) -> Choice:
    return Choice(*(depth for depth in depths if depth < max_depth), max_depth)


def task_spaces(task: str, max_depth: int = MAX_TREE_DEPTH) -> dict[str, Space]:
    """Return the search spaces for ``task_models``. Naive baselines and least squares have nothing to tune."""
    class_weighting = (
        {"balanced": Choice(False, True)} if task == CLASSIFICATION else {}
    )
    layer_sizes = [
        (32,),
        (64,),
        (64, 32),
        (128, 64),
        *([(128, 64, 32)] if task == REGRESSION else []),
    ]
    return {
        "ridge_log": {"alpha": LogUniform(1e-3, 1e3)},
        "logistic": {"cost": LogUniform(1e-3, 1e3), **class_weighting},
        "tree": {
            "depth": _depth_choices((2, 3, 4, 6, 8), max_depth),
            "min_leaf": Integers(1, 19),
            **class_weighting,
        },
        "knn": {"k": Integers(2, 39), "weighted": Choice(False, True)},
        "boosting": {
            "trees": Integers(200, 899),
            "rate": LogUniform(0.01, 0.3),
            "depth": Integers(2, 7),
            "row_share": Uniform(0.6, 1.0),
        },
        "mlp": {
            "hidden": Choice(*layer_sizes),
            "penalty": LogUniform(1e-5, 1e-1),
            "rate": LogUniform(1e-4, 1e-2),
        },
    }


def finalist_spaces(
    max_degree: int = 3, max_depth: int = MAX_TREE_DEPTH
) -> dict[str, Space]:
    """Return the search spaces for ``value_candidates``. The polynomial degree is tuned jointly with its penalty."""
    return {
        "poly_ridge": {
            "degree": Integers(1, max_degree),
            "alpha": LogUniform(1e-3, 1e3),
        },
        "random_forest": {
            "trees": Choice(300, 500, 800),
            "depth": _depth_choices((6, 10, 16), max_depth),
            "min_leaf": Choice(1, 2, 4, 8),
            "feature_share": Choice("sqrt", 0.5, 1.0),
        },
        "boosting": {
            "trees": Integers(200, 1199),
            "rate": LogUniform(0.01, 0.3),
            "depth": Integers(2, 8),
            "min_leaf": Integers(1, 11),
            "row_share": Uniform(0.6, 1.0),
            "feature_share": Uniform(0.6, 1.0),
            "penalty": LogUniform(0.1, 20.0),
        },
    }
