"""Model selection on a user-supplied table, with custom columns, folds, features, search spaces and scorer."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    map_values,
    pmod,
    size,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tiercast.config import CleaningConfig, FeatureConfig
from tiercast.features.training_set import Split, TrainingSet
from tiercast.functions.columns import is_positive
from tiercast.models.base import ModelSpec
from tiercast.models.catalog import (
    TASK_METRICS,
    class_labels,
    infer_task,
    select_models,
    task_models,
)
from tiercast.models.fitting import Metric, Scorer
from tiercast.models.search import (
    Choice,
    Space,
    Trial,
    best_trials,
    grid_trials,
    random_trials,
    run_trials,
)
from tiercast.schema import (
    AOV,
    PURCHASE_COUNT,
    FOLDS,
    KEY,
    DAYS_SINCE_LAST,
    LOYALTY_LEVELS,
    MEMBERSHIP,
    require_columns,
)
from tiercast.session import run_concurrently, materialize
from tiercast.sources.reports import Reports, create_report_table
from tiercast.sources.tables import read_latest_outcomes, snapshots

RELATIVE_ERROR = Scorer(
    "relative_error",
    lambda actual, predicted: try_divide(
        F.sum(F.abs(actual - predicted)), F.sum(actual)
    ),
    True,
)

_PASSTHROUGH_FEATURES = FeatureConfig(
    log=False, degree=1, scale=False, selection="none"
)
_RESERVED_COLUMNS = (KEY, "target", "fold", "lane")
_RESULTS_SCHEMA = (
    "trial int, model string, feature_set string, settings string, n bigint, cv_score double, standard_error double, "
    "best boolean, chosen boolean"
)


@dataclass(frozen=True)
class CustomTable:
    """A table with a unique ``key``, a ``target``, ``numerics``, and ``categories`` whose levels map to 0 or 1.

    Each row's fold is ``fold_by`` (the key by default) modulo ``folds``. Use ``fold_by`` to keep related rows in the
    same fold.
    """

    rows: DataFrame
    key: str
    target: str
    numerics: Sequence[str]
    categories: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    fold_by: str | None = None
    folds: int = FOLDS

    def cleaning(self) -> CleaningConfig:
        categories = tuple(
            (column, tuple(levels.items()))
            for column, levels in self.categories.items()
        )
        return CleaningConfig(
            tuple(self.numerics),
            loyalty_levels=(),
            categories=categories,
            recency_policy="none",
        )

    def _number(self, column: str) -> Column:
        is_integral = isinstance(self.rows.schema[column].dataType, IntegralType)
        return col(column).cast("long") if is_integral else xxhash64(column)

    def standard_rows(self) -> DataFrame:
        """Return the inputs plus the key, ``target`` and ``fold`` columns under the names that training expects."""
        input_columns = [*self.numerics, *self.categories]
        require_columns(
            self.rows, [self.key, self.target, self.fold_by or self.key, *input_columns]
        )
        if conflicts := sorted(set(input_columns) & set(_RESERVED_COLUMNS)):
            raise ValueError(f"rename the input columns {', '.join(conflicts)}")
        fold = pmod(self._number(self.fold_by or self.key), lit(self.folds)).cast("int")
        key = self._number(self.key).alias(KEY)
        return self.rows.select(
            key, *input_columns, col(self.target).alias("target"), fold.alias("fold")
        )


def _run_trials_with_transformer(
    df: DataFrame,
    transformer,
    classes: Sequence,
    trials: Sequence[Trial],
    splits: Sequence[Split],
    metric: Metric,
) -> list[Trial]:
    """Run the trials per fold on the transformer's ``features``, fitting the transformer on training rows only."""
    from pyspark.ml.functions import vector_to_array

    def run_fold(split: Split) -> list[Trial]:
        transformed_df = transformer.fit(df.where(split.trains(df))).transform(df)
        feature_array = vector_to_array("features")
        feature_columns = {
            f"feature_{i}": feature_array[i]
            for i in range(transformed_df.select(size(feature_array)).first()[0])
        }
        passthrough_cleaning = CleaningConfig(
            tuple(feature_columns), loyalty_levels=(), floor=None, outlier_policy="none"
        )
        training_set = TrainingSet(
            transformed_df.withColumns(feature_columns),
            "target",
            passthrough_cleaning,
            classes=classes,
        )
        return run_trials(training_set, trials, [split], metric)

    trials_by_fold = run_concurrently(
        df.sparkSession, *[partial(run_fold, split) for split in splits]
    )
    return [
        replace(
            trial_runs[0], scores=np.concatenate([trial.scores for trial in trial_runs])
        )
        for trial_runs in zip(*trials_by_fold)
    ]


def _standard_error(trial: Trial) -> float:
    return float(trial.scores.std(ddof=1)) / math.sqrt(len(trial.scores))


def select_model(
    table: CustomTable,
    spaces: Mapping[str, Space],
    reports: Reports,
    metric: Metric | None = None,
    feature_sets: Mapping[str, FeatureConfig] | None = None,
    transformer=None,
    draws: int | None = None,
) -> DataFrame:
    """Select a model from ``spaces`` by cross-validated grid search, or random search with ``draws`` samples.

    Every setting is evaluated on each of the ``feature_sets`` (first-order features by default). A ``transformer``,
    any Spark ML estimator that adds a ``features`` vector, replaces them and is refitted in every fold. The task and
    the default ``metric`` are inferred from the target.

    Returns one row per trial. ``best`` marks each model's best trial; ``chosen`` marks the first of these within one
    standard error of the overall best, so ``spaces`` should list the simplest model first.
    """
    df = table.standard_rows()
    task = infer_task(df, "target")
    metric = metric or TASK_METRICS[task][0]
    feature_sets = (
        {"own": _PASSTHROUGH_FEATURES}
        if transformer
        else feature_sets or {"first_order": FeatureConfig(degree=1)}
    )

    def build_trials(spec: ModelSpec, features: FeatureConfig | None) -> list[Trial]:
        spec, space = replace(spec, features=features), spaces[spec.name]
        spec.with_settings(
            {parameter: values.grid()[0] for parameter, values in space.items()}
        )
        return (
            random_trials(spec, space, draws)
            if draws and space
            else grid_trials(spec, space)
        )

    planned_trials = [
        (name, trial)
        for spec in select_models(task_models(task), *spaces)
        for name, features in (feature_sets if spec.features else {None: None}).items()
        for trial in build_trials(spec, features)
    ]
    trials = [
        replace(trial, number=number)
        for number, (_, trial) in enumerate(planned_trials, 1)
    ]
    splits = [Split(fold) for fold in range(table.folds)]
    classes = class_labels(df, "target", task)
    if transformer:
        trials = _run_trials_with_transformer(
            df, transformer, classes, trials, splits, metric
        )
    else:
        trials = run_trials(
            TrainingSet(df, "target", table.cleaning(), classes=classes),
            trials,
            splits,
            metric,
        )

    best_per_model = best_trials(trials)
    best_overall = min(best_per_model, key=lambda trial: trial.standing)
    chosen_trial = next(
        (
            trial
            for trial in best_per_model
            if best_overall.mean_score - trial.mean_score
            <= _standard_error(best_overall)
        ),
        best_overall,
    )
    sign = metric.sign if isinstance(metric, Scorer) else 1
    results = [
        (
            t.number,
            t.model,
            name,
            json.dumps(t.settings),
            t.rows_used,
            sign * t.mean_score,
            _standard_error(t),
        )
        + (t in best_per_model, t is chosen_trial)
        for (name, _), t in zip(planned_trials, trials)
    ]
    run_settings = {
        name: value for name, value in vars(table).items() if name != "rows"
    }
    run_settings |= {
        "task": task,
        "metric": getattr(metric, "name", metric),
        "draws": draws,
        "transformer": transformer,
    }
    grids = {
        model: {name: values.grid() for name, values in space.items()}
        for model, space in spaces.items()
    }
    reports.json(
        "settings", run_settings | {"feature_sets": feature_sets, "spaces": grids}
    )
    return reports.table(
        "search_results", create_report_table(reports.spark, results, _RESULTS_SCHEMA)
    )


def select_model_on_own_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a model to predict the actual value of scored snapshots, by total absolute error over total value.

    Uses three folds grouped by customer, so all of a customer's snapshots are in the same fold.
    """
    numerics = (PURCHASE_COUNT, AOV, DAYS_SINCE_LAST)
    categories = {
        MEMBERSHIP: dict(LOYALTY_LEVELS),
        "campaign": {"always-on": 0, "winter-clearance": 1},
    }
    snapshots_df = snapshots(spark, data_dir, KEY, *numerics, *categories).where(
        col(KEY).isNotNull()
    )
    labelled_df = materialize(
        snapshots_df.join(
            read_latest_outcomes(spark, data_dir).where(is_positive("actual_value")),
            "snapshot_id",
        )
    )
    table = CustomTable(
        labelled_df,
        "snapshot_id",
        "actual_value",
        numerics,
        categories,
        fold_by=KEY,
        folds=3,
    )
    spaces = {
        "mean": {},
        "ridge_log": {"alpha": Choice(0.01, 1.0, 100.0)},
        "knn": {"k": Choice(5, 10, 20)},
    }
    results_df = select_model(
        table,
        spaces,
        Reports(spark, "select_model_on_own_table", output_dir),
        RELATIVE_ERROR,
    )
    setting = get(map_values(from_json("settings", "map<string, double>")), 0).alias(
        "setting"
    )
    return results_df.select(
        "trial", "model", setting, "n", "cv_score", "standard_error", "best", "chosen"
    )
