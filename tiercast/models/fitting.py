"""Fit multiple models across splits and return their predictions as DataFrames."""

from collections import ChainMap, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, min_by, struct

from tiercast.features.training_set import (
    ALL_ROWS,
    EVERY_ROW,
    HELD_OUT,
    HOLDOUT,
    TRAINED,
    Split,
    TrainingSet,
)
from tiercast.functions.aggregates import r_squared, smearing_factor
from tiercast.models.base import Fit, Learner, ModelSpec, TableEstimator
from tiercast.operators.blocks import Block
from tiercast.operators.iteration import group_jobs
from tiercast.operators.joins import has_duplicate_keys, union_all
from tiercast.operators.metrics import label_metrics, spearman
from tiercast.operators.moments import Moments
from tiercast.schema import KEY
from tiercast.session import run_concurrently
from tiercast.sources.reports import create_report_table

_PREDICTIONS_SCHEMA = (
    f"model string, fold int, positive int, {KEY} bigint, held_out boolean, actual double, output double, "
    "predicted double"
)


def _validate_log_targets(data: TrainingSet, fits: Sequence[Fit]) -> None:
    for fit in {fit.split: fit for fit in fits if fit.spec.log_target}.values():
        if data.moments(fit.spec.features, fit.split, log_target=False).low[-1] <= 0:
            invalid_count = data.rows.where(
                fit.split.trains(data.rows) & (col("target") <= 0)
            ).count()
            raise ValueError(
                f"{invalid_count} training targets are zero or negative and have no log; filter them first"
            )


def fit_models(
    data: TrainingSet,
    specs: Sequence[ModelSpec],
    splits: Sequence[Split],
    smear: bool = True,
) -> list[Fit]:
    """Fit each model and its preprocessor on each split's training rows, skipping splits that have none.

    Fits are batched by learner type, and the batches run concurrently. ``smear`` estimates the smearing factors of
    log-target models. Disable it to save a pass when the metric is scale-invariant, such as per-fold rank correlation.
    """
    splits = [
        split for split, row_count in zip(splits, data.sizes(splits)) if row_count
    ]
    feature_sets = list(dict.fromkeys(spec.features for spec in specs))
    sorted_specs = sorted(specs, key=lambda spec: feature_sets.index(spec.features))
    requests = [
        (features, split) for split in splits for features in feature_sets if features
    ]
    preprocessors = dict(zip(requests, data.preprocessors(requests)))
    positive_classes = range(len(data.classes)) if len(data.classes) > 2 else [1]
    planned_fits = [
        Fit(spec, split, preprocessors.get((spec.features, split)), positive_class)
        for split, spec, positive_class in product(
            splits, sorted_specs, positive_classes
        )
    ]
    data.class_counts([fit.split for fit in planned_fits if fit.classifies])
    _validate_log_targets(data, planned_fits)

    def train(learner_type: type[Learner]) -> dict[Fit, Fit]:
        batch = [fit for fit in planned_fits if type(fit.learner) is learner_type]
        return {
            fit: replace(fit, estimator=model)
            for fit, model in zip(batch, learner_type.fit_all(data, batch))
        }

    learner_types = dict.fromkeys(type(fit.learner) for fit in planned_fits)
    trained = ChainMap(
        *run_concurrently(
            data.spark,
            *[partial(train, learner_type) for learner_type in learner_types],
        )
    )
    fits = [trained[fit] for fit in planned_fits]
    return with_smearing(data, fits) if smear else fits


def fit_one(data: TrainingSet, spec: ModelSpec, smear: bool = False) -> Fit:
    """Fit one model on all rows."""
    if not data.size:
        raise ValueError(f"there are no rows to fit {spec.name} on")
    return fit_models(data, [spec], [ALL_ROWS], smear)[0]


def with_smearing(data: TrainingSet, fits: Sequence[Fit]) -> list[Fit]:
    """Set Duan's smearing factor, mean(exp(training residual)), on log-target fits to correct their downward bias."""
    log_target_fits = [fit for fit in fits if fit.spec.log_target]
    if not log_target_fits:
        return list(fits)
    factors_df = (
        predict(data, log_target_fits, TRAINED)
        .groupBy("model", "fold")
        .agg(smearing_factor("output"))
    )
    factors = {(model, fold): factor for model, fold, factor in factors_df.collect()}
    return [
        replace(fit, smearing=factors.get((fit.spec.name, fit.split.number), 1.0))
        for fit in fits
    ]


def predict(data: TrainingSet, fits: Sequence[Fit], side: str = HELD_OUT) -> DataFrame:
    """Return each fit's predictions for the given side of its split, in long format.

    ``output`` is the raw estimator output (a value, log value or probability); ``predicted`` is the value or class.
    Multiclass models use one fit per class (one-vs-rest) and predict the class with the highest probability.
    """

    def predict_block(class_fits: Sequence[Fit], block: Block) -> dict:
        fit = class_fits[0]
        rows, features = fit.examples(block, side)
        outputs = np.array(
            [class_fit.estimator.output(features, rows) for class_fit in class_fits]
        )
        best_idx = np.where(np.isnan(outputs), -np.inf, outputs).argmax(axis=0)
        best_class = np.array([class_fit.positive for class_fit in class_fits])[
            best_idx
        ]
        return {
            "model": fit.spec.name,
            "fold": fit.split.number,
            "positive": best_class,
            KEY: rows[KEY],
            "held_out": fit.split.holds_out(rows),
            "actual": rows["target"],
            "output": outputs.max(axis=0),
            "predicted": (
                best_class if is_multiclass else fit.predicted(outputs[0], rows)
            ),
        }

    def select_best_class(probabilities_df: DataFrame) -> DataFrame:
        best_class = min_by("positive", struct(-col("output"), "positive")).cast(
            "double"
        )
        return probabilities_df.groupBy("model", "fold", KEY, "held_out", "actual").agg(
            F.max("output").alias("output"), best_class.alias("predicted")
        )

    def predict_from_blocks(batch: Sequence[Fit]) -> DataFrame:
        """Score all classes within each task, so selecting the best class needs a shuffle only for duplicate keys."""
        fits_by_job = defaultdict(list)
        for fit_idx, fit in enumerate(batch):
            fits_by_job[
                (fit.spec.name, fit.split) if is_multiclass else fit_idx
            ].append(fit)
        jobs = [
            sorted(class_fits, key=lambda fit: fit.positive)
            for class_fits in fits_by_job.values()
        ]
        scored_df = data.shards.emit(jobs, predict_block, _PREDICTIONS_SCHEMA)
        return (
            select_best_class(scored_df)
            if is_multiclass and has_duplicate_keys(data.rows, [KEY])
            else scored_df
        )

    def predict_from_tables(
        estimator_type: type[TableEstimator], batch: Sequence[Fit]
    ) -> DataFrame:
        scored_df = estimator_type.predictions(data, batch, side)
        return select_best_class(scored_df) if is_multiclass else scored_df

    is_multiclass = len(data.classes) > 2
    fits_by_type = defaultdict(list)
    for fit in fits:
        fits_by_type[
            type(fit.estimator) if isinstance(fit.estimator, TableEstimator) else None
        ].append(fit)
    dfs = [
        predict_from_tables(cls, batch) if cls else predict_from_blocks(batch)
        for cls, batch in fits_by_type.items()
    ]
    return union_all(
        df.drop("positive")
        for df in dfs or [create_report_table(data.spark, [], _PREDICTIONS_SCHEMA)]
    )


def holdout_predictions(data: TrainingSet, specs: Sequence[ModelSpec]) -> DataFrame:
    """Fit with fold 0 held out and predict every row. No smearing correction is applied to log-target models."""
    return predict(data, fit_models(data, specs, [HOLDOUT], smear=False), EVERY_ROW)


@dataclass(frozen=True)
class Scorer:
    """A custom metric, defined as an ``aggregate`` of the actual and predicted columns in the target's units."""

    name: str
    aggregate: Callable[[Column, Column], Column]
    lower_is_better: bool = False

    @property
    def sign(self) -> int:
        """Multiplier applied to scores so that higher is always better."""
        return -1 if self.lower_is_better else 1


Metric = str | Scorer


def depends_on_smearing(metric: Metric) -> bool:
    """Return whether a metric may depend on the smearing factor. Within a split, built-in metrics do not."""
    return isinstance(metric, Scorer)


def score(
    predictions_df: DataFrame,
    metric: Metric,
    group_cols: Sequence[str] = ("model", "fold"),
) -> DataFrame:
    """Compute ``score`` per group with a ``Scorer``, 'spearman', 'f1_macro' or 'r2_log' (for log targets).

    Undefined scores are null.
    """
    match metric:
        case Scorer():
            signed_score = metric.sign * metric.aggregate(
                col("actual"), col("predicted")
            )
            return predictions_df.groupBy(*group_cols).agg(signed_score.alias("score"))
        case "spearman":
            metrics_df = spearman(predictions_df, group_cols)
        case "f1_macro":
            metrics_df = label_metrics(predictions_df, group_cols)
        case "r2_log":
            metrics_df = predictions_df.groupBy(*group_cols).agg(
                r_squared(log("actual"), "output").alias(metric)
            )
        case _:
            raise ValueError(f"unknown metric {metric!r}")
    return metrics_df.select(*group_cols, col(metric).alias("score"))


@dataclass(frozen=True)
class SplitScores:
    """Scores by model and split. Undefined scores are 0 for ranking and classification metrics, and NaN otherwise."""

    found: dict[tuple[str, int], float]
    undefined: float

    def of(self, model: str, splits: Sequence[Split]) -> np.ndarray:
        return np.array(
            [self.found.get((model, split.number), self.undefined) for split in splits]
        )


def _r2_from_sums(
    data: TrainingSet, fits: Sequence[Fit], side: str
) -> dict[tuple[str, int], float]:
    """Compute log-scale R2 from per-task partial sums to avoid shuffling predictions. Fits are processed in batches."""

    def compute_partial_sums(fit: Fit, block: Block) -> tuple:
        rows, features = fit.examples(block, side)
        log_targets = np.log(rows["target"])
        return (
            (log_targets - fit.estimator.output(features, rows)) ** 2
        ).sum(), Moments.of(log_targets[:, None])

    return {
        (fit.spec.name, fit.split.number): float(
            1 - squared_error / moments.scatter.item()
        )
        for batch in group_jobs(data.shards, fits)
        for fit, (squared_error, moments) in zip(
            batch, data.shards.total(batch, compute_partial_sums)
        )
        if moments and moments.varies.item()
    }


def scores_by_split(
    data: TrainingSet, fits: Sequence[Fit], metric: Metric, side: str = HELD_OUT
) -> SplitScores:
    summable_fits = [
        fit
        for fit in fits
        if metric == "r2_log" and not isinstance(fit.estimator, TableEstimator)
    ]
    scores = _r2_from_sums(data, summable_fits, side) if summable_fits else {}
    if remaining_fits := [fit for fit in fits if fit not in summable_fits]:
        score_rows = (
            score(predict(data, remaining_fits, side), metric).dropna().collect()
        )
        scores |= {(row.model, row.fold): row.score for row in score_rows}
    return SplitScores(scores, 0.0 if metric in ("spearman", "f1_macro") else np.nan)


def cross_validate(
    data: TrainingSet, specs: Sequence[ModelSpec], splits: Sequence[Split], metric: str
) -> dict[str, np.ndarray]:
    """Return each model's held-out score per split, fitting both preprocessing and model on the training rows only."""
    scores = scores_by_split(data, fit_models(data, specs, splits, smear=False), metric)
    return {spec.name: scores.of(spec.name, splits) for spec in specs}
