"""Cross-validation schemes that assign rows to training and validation splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tiercast.config import POOLED_SCHEMES, RunConfig, require_choice
from tiercast.features.training_set import Split, TrainingSet
from tiercast.functions.columns import finite_or_null, id_fold
from tiercast.operators import splits
from tiercast.operators.joins import union_all
from tiercast.operators.ranking import with_random_position
from tiercast.schema import DAYS_SINCE_FIRST, KEY
from tiercast.session import materialize
from tiercast.sources.reports import create_report_table

_REPEATS = 3


def _with_repeat_columns(
    df: DataFrame, assignments_df: DataFrame, repeats: int
) -> DataFrame:
    fold_cols = [
        F.max(when(col("repeat_no") == i, col("fold"))).alias(f"fold_{i}")
        for i in range(1, repeats + 1)
    ]
    return df.join(assignments_df.groupBy(KEY).agg(*fold_cols), KEY)


def _assign_fold_columns(
    df: DataFrame, target: str, config: RunConfig, by_class: bool
) -> tuple[DataFrame, list[Split]]:
    """Return ``df`` with the configured scheme's fold columns, along with the splits defined on them."""
    num_folds = config.folds
    seed = config.seed
    folds = range(1, config.folds + 1)
    match config.fold_scheme:
        case "kfold":
            df = splits.with_folds(df, num_folds, seed)
        case "repeated":
            assignments_df = splits.repeated_folds(
                df.select(KEY), _REPEATS, num_folds, seed
            )
            cv_splits = [
                Split(f, f"fold_{i + 1}", label=i * num_folds + f)
                for i in range(_REPEATS)
                for f in folds
            ]
            return _with_repeat_columns(df, assignments_df, _REPEATS), cv_splits
        case "shuffle":
            assignments_df = splits.shuffle_splits(
                df.select(KEY), num_folds, num_folds, seed
            )
            return _with_repeat_columns(df, assignments_df, num_folds), [
                Split(1, f"fold_{i}", label=i) for i in folds
            ]
        case "timeseries":
            dated_df = df.withColumn(
                "acquired", -coalesce(finite_or_null(DAYS_SINCE_FIRST), lit(0.0))
            )
            return splits.with_time_folds(dated_df, "acquired", KEY, num_folds), [
                Split(f, expanding=True) for f in folds
            ]
        case _ if by_class:
            df = splits.with_folds(df, num_folds, seed, strata=[target])
        case _:
            df = splits.with_target_stratified_folds(df, num_folds, seed, target)
    return df, [Split(fold) for fold in folds]


def build_folds(
    df: DataFrame, target: str, config: RunConfig, classes: Sequence = ()
) -> tuple[TrainingSet, list[Split]]:
    """Build the training set and splits for ``config.fold_scheme``. Pass ``classes`` for classification.

    'auto' and 'stratified' stratify by class or target decile, so fold scores reflect the model rather than sampling
    noise. 'timeseries' validates on customers acquired after those in the training split.
    """
    df, cv_splits = _assign_fold_columns(
        df.drop("fold", "stratum"), target, config, bool(classes)
    )
    return _build_training_set(materialize(df), cv_splits, target, config, classes)


def pooled_folds(
    df: DataFrame, target: str, config: RunConfig, classes: Sequence = ()
) -> tuple[TrainingSet, list[Split]]:
    """Build ``config.folds`` folds that hold out every row exactly once, rejecting schemes that don't.

    With 'auto', classification is stratified and regression derives the fold from the customer id to avoid a shuffle.
    """
    require_choice(
        "fold_scheme for pooled predictions", config.fold_scheme, POOLED_SCHEMES
    )
    if classes or config.fold_scheme != "auto":
        return build_folds(materialize(df), target, config, classes)
    folds_df = df.withColumn("fold", id_fold(config.folds))
    return _build_training_set(
        folds_df, [Split(fold) for fold in range(config.folds)], target, config, classes
    )


def _build_training_set(
    df: DataFrame,
    cv_splits: list[Split],
    target: str,
    config: RunConfig,
    classes: Sequence,
) -> tuple[TrainingSet, list[Split]]:
    passthrough_cols = sorted({split.column for split in cv_splits} - {"fold"})
    if config.search_method == "halving":
        df = materialize(with_random_position(df, config.seed + 1))
        passthrough_cols = [*passthrough_cols, "position"]
    return (
        TrainingSet(df, target, config.cleaning, passthrough_cols, classes),
        cv_splits,
    )


def fold_report(data: TrainingSet, cv_splits: list[Split]) -> DataFrame:
    """Report each validation fold's size, and either its majority class share or its target median and tail."""
    validation_df = union_all(
        data.rows.where(split.holds_out(data.rows)).select(
            lit(split.number).alias("fold"), "target"
        )
        for split in cv_splits
    )
    describe = splits.majority_shares if data.classes else splits.value_shares
    train_sizes = zip((split.number for split in cv_splits), data.sizes(cv_splits))
    train_sizes_df = create_report_table(
        data.spark, train_sizes, "fold int, train_rows bigint"
    )
    return train_sizes_df.join(
        splits.with_fold_sizes(describe(validation_df, "target")).drop("train_rows"),
        "fold",
    )
