"""Decision trees, forests and boosted trees fitted by Spark ML.

Spark ML samples split thresholds and bootstrap rows per partition. To get the same model on any cluster, rows are
hash-partitioned by key, with a partition count that depends only on the row count. Binary inputs are declared
categorical so that they always have a candidate split and rare flags aren't missed.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from tiercast.features.training_set import TRAINED, TrainingSet
from tiercast.models.base import (
    Estimator,
    Fit,
    Learner,
    ModelSpec,
    TableEstimator,
    with_predicted,
)
from tiercast.models.boosting import Boosting
from tiercast.models.forest import Forest
from tiercast.models.trees import BINS
from tiercast.operators.blocks import Block
from tiercast.operators.joins import union_all
from tiercast.operators.shards import MAX_SHARD_ROWS
from tiercast.schema import KEY
from tiercast.session import run_concurrently, materialize

ROWS_PER_PARTITION = 100_000
# Spark ML builds every node in one process. A forest that may have more leaves than this is grown on the executors.
MAX_LEAVES = 2_000_000
# Spark ML's boosting caches several objects per row for every tree. Above this row count, boost on byte columns.
MAX_BOOSTED_ROWS = MAX_SHARD_ROWS

_BYTES_PER_NODE = 32
# A forest is fitted as this many concurrent sub-forests, which share the default memory budget for split statistics.
_FOREST_PARTS = 8
_STATISTICS_MB = 256


def _binary_feature_mask(fit: Fit) -> list[bool]:
    """Return a mask of the features derived only from binary inputs."""
    inputs = fit.preprocessor.inputs
    is_binary = [inputs.is_flag(name) for name in inputs.sources()]
    return [all(is_binary[index] for index in term) for term in fit.preprocessor.terms]


def _build_labelled_tables(
    data: TrainingSet, fits: Sequence[Fit], side: str
) -> list[DataFrame]:
    """Return one DataFrame per fit with the ``features`` and ``label`` for the given side of its split.

    Fits with the same features and rows, such as one-vs-rest fits, share one materialized table and scan only that.
    """
    from pyspark.ml.functions import array_to_vector

    def build_columns(fit: Fit, block: Block) -> dict:
        rows, features = fit.examples(block, side)
        unscaled = np.rint(features * fit.preprocessor.spread + fit.preprocessor.centre)
        columns = {
            KEY: rows[KEY],
            "held_out": fit.split.holds_out(rows),
            "actual": rows["target"],
        }
        return {
            **columns,
            "label": fit.targets(rows),
            "features": np.where(_binary_feature_mask(fit), unscaled, features),
        }

    def materialize_table(fit: Fit) -> DataFrame:
        schema = f"{KEY} bigint, held_out boolean, actual double, label double, features array<double>"
        return materialize(
            data.shards.emit([replace(fit, estimator=None)], build_columns, schema)
        )

    def build_ml_input(fit_index: int, fit: Fit) -> DataFrame:
        attributes = defaultdict(list)
        for index, is_binary in enumerate(_binary_feature_mask(fit)):
            attributes["binary" if is_binary else "numeric"].append({"idx": index})
        label = (
            col("actual").eqNullSafe(fit.positive).cast("double")
            if fit.classifies
            else col("label")
        )
        columns = {
            "owner": lit(fit_index),
            "label": label,
            "features": array_to_vector("features"),
        }
        df = tables[table_keys[fit_index]].withColumns(columns)
        return df.withMetadata(
            "features",
            {"ml_attr": {"attrs": attributes, "num_attrs": fit.preprocessor.width}},
        )

    table_keys = [
        (fit.preprocessor, fit.split, fit.spec.task, fit.spec.log_target)
        for fit in fits
    ]
    fit_by_key = dict(zip(table_keys, fits))
    tables = dict(
        zip(
            fit_by_key,
            run_concurrently(
                data.spark,
                *[partial(materialize_table, fit) for fit in fit_by_key.values()],
            ),
        )
    )
    return [build_ml_input(*job) for job in enumerate(fits)]


@dataclass(frozen=True, eq=False)
class SparkModel(TableEstimator):
    """Fitted Spark ML tree models. Their outputs are averaged with weights ``shares`` and clipped to ``limits``."""

    models: Sequence
    shares: Sequence[float]
    limits: tuple[float, float]

    def stored_bytes(self, fit: Fit) -> int:
        return _BYTES_PER_NODE * sum(
            getattr(model, "numNodes", None) or model.totalNumNodes
            for model in self.models
        )

    def _outputs(self, rows: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        rows = rows.withColumn("output", lit(0.0))
        for model, weight in zip(self.models, self.shares):
            scored_df = model.transform(rows)
            output = (
                vector_to_array("probability")[1]
                if "probability" in scored_df.columns
                else col("prediction")
            )
            rows = scored_df.withColumn(
                "output", col("output") + weight * output
            ).select(rows.columns)
        low, high = map(lit, self.limits)
        return rows.drop("features").withColumn(
            "output", least(greatest("output", low), high)
        )

    @classmethod
    def predictions(
        cls, data: TrainingSet, fits: Sequence[Fit], side: str
    ) -> DataFrame:
        outputs = [
            fit.estimator._outputs(df)
            for fit, df in zip(fits, _build_labelled_tables(data, fits, side))
        ]
        return with_predicted(union_all(outputs), fits)


class _FromFullTree(Boosting):
    """Boosting that gives the first tree a weight of 1, matching Spark ML."""

    def rate_of(self, tree: int) -> float:
        return self.rate if tree else 1.0


@dataclass(frozen=True)
class SparkTrees(Learner):
    """The Spark ML equivalent of a ``Forest`` or ``Boosting`` learner.

    Spark ML's boosting starts from a full-weight first tree instead of the mean, and doesn't regularize leaf values.
    """

    settings: Forest | Boosting

    def __post_init__(self):
        if getattr(self.settings, "balanced", False) or getattr(
            self.settings, "max_leaves", None
        ):
            raise ValueError(
                "Spark ML's trees take neither balanced classes nor a number of leaves"
            )

    def _estimators(self, fit: Fit) -> dict[object, float]:
        """Return the estimators to fit, mapped to their weights in the output."""
        # Import lazily: every Python task loads this module, and importing pyspark.ml takes seconds.
        from pyspark.ml.classification import GBTClassifier
        from pyspark.ml.regression import (
            DecisionTreeRegressor,
            GBTRegressor,
            RandomForestRegressor,
        )

        settings, seed = self.settings, fit.spec.seed
        options = {
            "maxDepth": settings.depth,
            "maxBins": BINS,
            "minInstancesPerNode": int(settings.min_leaf),
        }
        if isinstance(settings, Forest) and not settings.bootstrap:
            return {DecisionTreeRegressor(seed=seed, **options): 1.0}
        options["featureSubsetStrategy"] = str(
            settings.rules().features_per_node(fit.preprocessor.width)
        )
        if isinstance(settings, Boosting):
            # Spark's gradient of the squared error is twice the residual.
            gbt_cls, step_size = (
                (GBTClassifier, settings.rate)
                if fit.classifies
                else (GBTRegressor, settings.rate / 2)
            )
            options |= {
                "maxIter": settings.trees,
                "stepSize": step_size,
                "subsamplingRate": settings.row_share,
            }
            return {gbt_cls(seed=seed, **options): 1.0}
        options["maxMemoryInMB"] = _STATISTICS_MB // _FOREST_PARTS
        sizes = [
            len(part)
            for part in np.array_split(
                range(settings.trees), min(_FOREST_PARTS, settings.trees)
            )
        ]
        seeds = np.random.default_rng(seed).integers(2**62, size=len(sizes)).tolist()
        forests = (
            RandomForestRegressor(numTrees=size, seed=subseed, **options)
            for size, subseed in zip(sizes, seeds)
        )
        return {forest: size / settings.trees for forest, size in zip(forests, sizes)}

    def _for_rows(self, fit: Fit, rows: int) -> Learner:
        """Return this learner, or fall back to its shared-pass equivalent if the fit is too large for Spark ML."""
        settings = self.settings
        if isinstance(settings, Forest):
            return (
                settings
                if settings.trees * min(2**settings.depth, rows) > MAX_LEAVES
                else self
            )
        use_fallback = rows > MAX_BOOSTED_ROWS and not fit.classifies
        return (
            _FromFullTree(**vars(settings) | {"penalty": 0.0}) if use_fallback else self
        )

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        fits_by_learner = defaultdict(dict)
        estimators = {}
        for fit in fits:
            learner = fit.learner._for_rows(fit, data.size)
            fits_by_learner[type(learner)][fit] = replace(
                fit, spec=replace(fit.spec, learner=learner)
            )
        for learner_cls, learner_fits in fits_by_learner.items():
            train = cls._fit_by_spark_ml if learner_cls is cls else learner_cls.fit_all
            estimators.update(
                zip(learner_fits, train(data, list(learner_fits.values())))
            )
        return [estimators[fit] for fit in fits]

    @staticmethod
    def _fit_by_spark_ml(data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        def train(fit: Fit, rows: DataFrame, row_count: int) -> SparkModel:
            train_df = rows.repartition(
                row_count // ROWS_PER_PARTITION + 1, KEY
            ).sortWithinPartitions(KEY)
            estimators = fit.learner._estimators(fit)
            models = run_concurrently(
                data.spark,
                *[partial(estimator.fit, train_df) for estimator in estimators],
            )
            target_stats = fit.target_moments(data)
            is_forest = isinstance(fit.learner.settings, Forest)
            limits = (
                (target_stats.low.item(), target_stats.high.item())
                if is_forest
                else (-math.inf, math.inf)
            )
            return SparkModel(models, list(estimators.values()), limits)

        jobs = zip(
            fits,
            _build_labelled_tables(data, fits, TRAINED),
            data.sizes([fit.split for fit in fits]),
        )
        return run_concurrently(data.spark, *[partial(train, *job) for job in jobs])


def on_spark_ml(spec: ModelSpec) -> ModelSpec:
    """Return a tree-based spec with Spark ML as its backend, or any other spec unchanged."""
    return (
        replace(spec, learner=SparkTrees(spec.learner))
        if isinstance(spec.learner, (Forest, Boosting))
        else spec
    )
