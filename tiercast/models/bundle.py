"""Deployable customer value model: everything needed for scoring and monitoring, fixed at training time."""

import uuid
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, exp, least, lit

from tiercast.config import CleaningConfig
from tiercast.features.cleaning import Cleaner, ColumnStatistics
from tiercast.features.preprocessor import InputTransformer, Preprocessor
from tiercast.functions.aggregates import smearing_factor
from tiercast.functions.columns import tier_by_thresholds
from tiercast.functions.polynomials import term_from_powers
from tiercast.models import storage
from tiercast.models.base import MAX_LOG_VALUE, Estimator, Fit
from tiercast.models.linear import LinearModel
from tiercast.models.saved_forest import SavedForest
from tiercast.operators.metrics import REGRESSION_METRICS
from tiercast.operators.quantiles import summarize
from tiercast.schema import LOYALTY, PREDICTED, TARGET, TIER_LABELS, TIER_PERCENTILES
from tiercast.session import materialize
from tiercast.sources.files import Journal


@dataclass(frozen=True, eq=False)
class Bundle:
    """A log-target model with its preprocessor, smearing factor, tier thresholds and recorded metrics (``scores``)."""

    name: str
    preprocessor: Preprocessor
    estimator: Estimator | SavedForest
    smearing: float = 1.0
    tier_cuts: tuple[float, ...] = ()
    tier_labels: tuple[str, ...] = TIER_LABELS
    scores: dict[str, float | None] = field(default_factory=dict)
    bundle_id: int = 0

    @property
    def cleaner(self) -> Cleaner:
        return self.preprocessor.cleaner

    @property
    def input_columns(self) -> tuple[str, ...]:
        return self.cleaner.config.input_columns

    def with_log_prediction(
        self, df: DataFrame, output_col: str = "predicted_log"
    ) -> DataFrame:
        """Add the log-scale prediction as ``output_col``.

        Linear models use column expressions, large forests use a join, and other models run on row batches.
        """
        if isinstance(self.estimator, SavedForest):
            return self.estimator.with_output(df, output_col, self.preprocessor)
        if isinstance(self.estimator, LinearModel):
            return self.preprocessor.with_weighted_sum(
                df, output_col, self.estimator.weights, self.estimator.intercept
            )
        return self.preprocessor.with_batch_column(
            df, output_col, self.estimator.output, "double"
        )

    def value(self, log_col: str = "predicted_log") -> Column:
        return self.smearing * exp(least(log_col, lit(MAX_LOG_VALUE)))

    def tier(self, value_col: str = PREDICTED) -> Column:
        return tier_by_thresholds(value_col, self.tier_cuts, self.tier_labels)

    def tier_number(self, value_col: str = PREDICTED) -> Column:
        return tier_by_thresholds(
            value_col, self.tier_cuts, range(1, len(self.tier_labels) + 1)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_clv`` and ``tier`` to a batch or streaming DataFrame. Fails if an input column is missing."""
        scored_df = self.with_log_prediction(df, "_log").withColumn(
            PREDICTED, self.value("_log")
        )
        return scored_df.withColumn("tier", self.tier()).drop("_log")

    def with_scorecard(self, test_metrics: Row, heuristic_metrics: Row) -> "Bundle":
        """Return a copy with the test metrics and the heuristic's Spearman correlation as monitoring baselines."""
        test_scores = {
            f"test_{metric}": test_metrics[metric] for metric in REGRESSION_METRICS
        }
        return replace(
            self,
            scores=self.scores
            | test_scores
            | {"heuristic_spearman": heuristic_metrics.spearman},
        )

    @classmethod
    def from_fit(cls, fit: Fit, train_df: DataFrame, bundle_id: int = 0) -> "Bundle":
        """Build a bundle from a fitted log-target model by scoring its raw training rows with the serving code."""
        bundle = cls(
            fit.spec.name,
            fit.preprocessor,
            fit.estimator.for_bundle(),
            bundle_id=bundle_id,
        )
        log_df = materialize(
            bundle.with_log_prediction(train_df).select(TARGET, "predicted_log")
        )
        bundle = replace(
            bundle,
            smearing=log_df.agg(smearing_factor("predicted_log", TARGET)).first()[0],
        )
        quantiles = {
            f"cut_{percentile}": percentile / 100 for percentile in TIER_PERCENTILES
        }
        stats = summarize(
            log_df.select(bundle.value().alias("value")),
            "value",
            (),
            quantiles,
            top_decile_share=True,
        ).first()
        scores = {"train_top_decile_share": stats.top_decile_share}
        return replace(
            bundle, tier_cuts=tuple(stats[name] for name in quantiles), scores=scores
        )

    @classmethod
    def from_row(cls, row: Row) -> "Bundle":
        """Build a bundle from a ``model_bundles`` row. These polynomial models have no missing-value indicators."""
        column_stats = {
            stats.feature: ColumnStatistics(
                missing=int(stats.had_missing),
                fill=stats.median,
                low=stats.low,
                high=stats.high,
                skew=stats.skew,
            )
            for stats in row.inputs
        }
        config = CleaningConfig(numerics=tuple(column_stats), missing_indicators=False)
        cleaner = Cleaner(
            config, column_stats | {LOYALTY: ColumnStatistics(fill=row.loyalty_fill)}
        )
        means, scales, weights = np.array(
            [(term.mean, term.spread, term.weight) for term in row.terms]
        ).T
        terms = tuple(term_from_powers(term.powers) for term in row.terms)
        score_names = (
            "train_top_decile_share",
            "test_spearman",
            "test_decile_mape",
            "heuristic_spearman",
        )
        return cls(
            "poly_ridge",
            Preprocessor(InputTransformer(cleaner), terms, means, scales),
            LinearModel(weights, row.intercept),
            row.smearing,
            tuple(row.tier_cuts),
            tuple(row.tier_labels),
            {name: row[name] for name in score_names},
            row.bundle_id,
        )


def read_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a ``.json`` bundle, or the bundle with the highest ID from a Parquet table."""
    if path.endswith(".json"):
        return storage.load(spark, path)
    latest_row = spark.read.parquet(path).orderBy(desc("bundle_id")).first()
    if latest_row is None:
        raise ValueError(f"{path} holds no bundle")
    return Bundle.from_row(latest_row)


def read_live_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return read_bundle(spark, f"{data_dir}/model_bundles.parquet")


class ModelRegistry:
    """An append-only bundle store with a journal that tracks which bundle is serving.

    A bundle is fully written before a single journal record promotes it, so an interruption always leaves one serving.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/serving")

    def store(self, bundle: Bundle) -> str:
        """Save a bundle without serving it, and return the name to pass to ``promote``."""
        name = f"bundle-{bundle.bundle_id}-{uuid.uuid4().hex[:8]}.json"
        storage.save(self.spark, f"{self.folder}/bundles/{name}", bundle)
        return name

    def promote(self, name: str) -> None:
        current = self._journal.latest()
        self._journal.append(
            {"bundle": name, "previous": current and current["bundle"]}
        )

    def serving(self) -> Bundle | None:
        current = self._journal.latest()
        return current and storage.load(
            self.spark, f"{self.folder}/bundles/{current['bundle']}"
        )
