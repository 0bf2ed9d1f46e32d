"""Base classes and shared utilities for all models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, least, lit, when

from tiercast.config import FeatureConfig, require_choice
from tiercast.features.preprocessor import Preprocessor
from tiercast.features.training_set import TRAINED, Split, TrainingSet
from tiercast.operators.blocks import Block, Sample
from tiercast.operators.joins import join_lookup
from tiercast.operators.moments import Moments
from tiercast.schema import KEY, SEED
from tiercast.sources.reports import create_report_table

REGRESSION = "regression"
CLASSIFICATION = "classification"
CLUSTERING = "clustering"

# Cap extreme log predictions so that their exponentials stay finite and can still be ranked.
MAX_LOG_VALUE = 300.0


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))


class Estimator(ABC):
    """Base class for a fitted model and its learned parameters."""

    @abstractmethod
    def output(
        self, features: np.ndarray | None, rows: Block | None = None
    ) -> np.ndarray:
        """Return the raw output for each row: the target, its log, or the positive-class probability."""

    def decide(self, probability: np.ndarray, rows: Block) -> np.ndarray:
        """Return 1 for rows classified as positive and 0 otherwise."""
        return (probability > 0.5).astype(float)

    def portable(self) -> "Estimator":
        """Return a serializable version of the model that can be saved in a bundle."""
        return self

    def for_bundle(self):
        """Return the ``portable`` model, or a table-backed one if it is too large to collect."""
        return self.portable()


class TableEstimator(Estimator):
    """A distributed model that predicts on whole DataFrames rather than blocks of rows."""

    def output(self, features, rows=None):
        raise TypeError(f"{type(self).__name__} doesn't predict row by row")

    def portable(self) -> Estimator:
        raise ValueError(f"{type(self).__name__} can't be saved in a bundle")

    @abstractmethod
    def stored_bytes(self, fit: "Fit") -> int: ...

    @classmethod
    @abstractmethod
    def predictions(
        cls, data: TrainingSet, fits: Sequence["Fit"], side: str
    ) -> DataFrame:
        """Return predictions in the long format of ``fitting.predict``. All fits must use this estimator type."""


class Learner(ABC):
    """Base class for a learning algorithm and its hyperparameters."""

    @classmethod
    @abstractmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence["Fit"]) -> list[Estimator]:
        """Train all ``fits`` of this algorithm together, sharing each pass over the data."""


@dataclass(frozen=True)
class ModelSpec:
    """A named learner and its feature config. Naive baselines have no ``features`` and read the raw columns."""

    name: str
    learner: Learner
    features: FeatureConfig | None = None
    log_target: bool = False
    task: str = REGRESSION
    kind: str = "model"
    complexity: int = 7
    seed: int = SEED

    def parameter_names(self) -> list[str]:
        return [
            field.name
            for config in (self.learner, self.features)
            if config
            for field in fields(config)
        ]

    def with_settings(self, settings: dict, name: str | None = None) -> "ModelSpec":
        """Return a copy with learner or feature hyperparameters overridden. Unknown names raise an error."""
        for parameter in settings:
            require_choice(
                f"parameter of {self.name}", parameter, self.parameter_names()
            )

        def apply_settings(cfg):
            return cfg and replace(
                cfg,
                **{f.name: settings[f.name] for f in fields(cfg) if f.name in settings},
            )

        return replace(
            self,
            name=name or self.name,
            learner=apply_settings(self.learner),
            features=apply_settings(self.features),
        )


@dataclass(frozen=True, eq=False)
class Fit:
    """One model on one data split. Classifiers are fitted one-vs-rest for the ``positive`` class.

    Training sets the ``estimator`` and, for a log target, the ``smearing`` factor.
    """

    spec: ModelSpec
    split: Split
    preprocessor: Preprocessor | None
    positive: int = 1
    estimator: Estimator | None = None
    smearing: float = 1.0

    @property
    def learner(self):
        return self.spec.learner

    @property
    def classifies(self) -> bool:
        return self.spec.task == CLASSIFICATION

    def examples(
        self, block: Block, side: str = TRAINED
    ) -> tuple[Block, np.ndarray | None]:
        """Return a block's rows and features for one side of the split.

        The result is cached across consecutive fits with the same preprocessor and split.
        """

        def compute():
            rows = self.split.side(block, side)
            return rows, self.preprocessor and self.preprocessor.matrix(rows)

        return block.reuse((self.preprocessor, self.split, side), compute)

    def targets(self, rows: Block) -> np.ndarray:
        if self.classifies:
            return (rows["target"] == self.positive).astype(float)
        return np.log(rows["target"]) if self.spec.log_target else rows["target"]

    def moments(self, data: TrainingSet) -> Moments:
        return data.moments(self.spec.features, self.split, self.spec.log_target)

    def target_moments(self, data: TrainingSet) -> Moments:
        """Return the moments of ``targets`` over the training rows."""
        if not self.classifies:
            return self.moments(data).take([-1])
        (counts,) = data.class_counts([self.split])
        return Moments.of_flag(int(counts[self.positive]), int(counts.sum()))

    def predicted(self, output: np.ndarray, rows: Block) -> np.ndarray:
        """Convert the estimator's raw output to a class or to the target's original scale."""
        if self.classifies:
            return self.estimator.decide(output, rows)
        return (
            np.exp(np.minimum(output, MAX_LOG_VALUE)) * self.smearing
            if self.spec.log_target
            else output
        )


def with_predicted(outputs_df: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Convert the ``output`` column to predictions, like ``Fit.predicted``. ``owner`` is an index into ``fits``."""
    fit_rows = [
        (i, f.spec.name, f.split.number, f.positive, f.spec.log_target, f.smearing)
        for i, f in enumerate(fits)
    ]
    schema = "owner int, model string, fold int, positive int, log_target boolean, smearing double"
    output = col("output")
    back_transformed = exp(least(output, lit(MAX_LOG_VALUE))) * col("smearing")
    value = when(col("log_target"), back_transformed).otherwise(output)
    predicted = (output > 0.5).cast("double") if fits[0].classifies else value
    joined_df = join_lookup(
        outputs_df,
        create_report_table(outputs_df.sparkSession, fit_rows, schema),
        ["owner"],
        len(fits),
    )
    return joined_df.select(
        "model",
        "fold",
        "positive",
        KEY,
        "held_out",
        "actual",
        "output",
        predicted.alias("predicted"),
    )


def sample_features(
    data: TrainingSet, fits: Sequence[Fit], size: int
) -> dict[Preprocessor, np.ndarray]:
    """Sample the features of up to ``size`` random training rows per preprocessor, for landmark selection."""

    def sample_block(fit: Fit, block: Block) -> Sample:
        rows, features = fit.examples(block)
        return Sample.of(size, rows.draws(fit.spec.seed), features)

    distinct_fits = list({fit.preprocessor: fit for fit in fits}.values())
    samples = data.shards.total(
        distinct_fits, sample_block, finish=lambda _, sample: sample.rows
    )
    return {fit.preprocessor: sample for fit, sample in zip(distinct_fits, samples)}
