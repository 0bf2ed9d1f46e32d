"""Sharded training data, train/test splits, and the preprocessors fitted on each split."""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial
from threading import RLock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, explode, lit, when

from tiercast.config import CleaningConfig, FeatureConfig
from tiercast.features.cleaning import Cleaner, encode_inputs, fit_cleaners
from tiercast.features.imputation import (
    get_missing_fill_columns,
    store_donors,
    with_neighbour_fills,
)
from tiercast.features.preprocessor import InputTransformer, Preprocessor
from tiercast.features.selection import mutual_information, select_features
from tiercast.functions.algebra import ArrayOps
from tiercast.functions.columns import id_fold
from tiercast.functions.polynomials import Term, all_terms, expand_terms
from tiercast.operators.blocks import Block
from tiercast.operators.moments import Moments
from tiercast.operators.shards import Shards
from tiercast.schema import FOLDS, KEY, TARGET
from tiercast.session import materialize

TRAINED = "trained"
HELD_OUT = "held_out"
EVERY_ROW = "every_row"

_NO_FOLD = -1


@dataclass(frozen=True)
class Split:
    """A train/test split. The default trains on all rows.

    Rows whose ``column`` equals ``fold`` are held out. An ``expanding`` split trains on the lower folds only. A limit
    ``(column, bound)`` restricts one side to the rows at or below the bound. ``label`` identifies the split in results
    where ``fold`` alone wouldn't be unique. The predicates work on both DataFrames and blocks.
    """

    fold: int = _NO_FOLD
    column: str = "fold"
    expanding: bool = False
    train_limit: tuple[str, float] | None = None
    test_limit: tuple[str, float] | None = None
    label: int | None = None

    @property
    def number(self) -> int:
        return self.fold if self.label is None else self.label

    def trains(self, rows):
        mask = (
            rows[self.column] < self.fold
            if self.expanding
            else rows[self.column] != self.fold
        )
        return (
            mask & (rows[self.train_limit[0]] <= self.train_limit[1])
            if self.train_limit
            else mask
        )

    def holds_out(self, rows):
        mask = rows[self.column] == self.fold
        return (
            mask & (rows[self.test_limit[0]] <= self.test_limit[1])
            if self.test_limit
            else mask
        )

    def side(self, block: Block, side: str) -> Block:
        if side == EVERY_ROW:
            return block.where(np.ones(len(block), dtype=bool))
        return block.where(
            self.trains(block) if side == TRAINED else self.holds_out(block)
        )


ALL_ROWS = Split()
ID_FOLDS = tuple(Split(fold) for fold in range(FOLDS))
HOLDOUT = ID_FOLDS[0]


def replicate_rows_per_split(rows: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Emit each row once per split that trains on it, with the split's index in the ``fit`` column."""
    split_indices = array(
        *[when(split.trains(rows), i) for i, split in enumerate(splits)]
    )
    return rows.withColumn("fit", explode(split_indices)).where(col("fit").isNotNull())


@dataclass(frozen=True)
class _TermExpansion:
    """Candidate polynomial terms evaluated on the training rows of one split."""

    split: Split
    inputs: InputTransformer
    terms: list[Term]

    def with_targets(self, block: Block) -> np.ndarray:
        """Return the design matrix with the target and log target appended as the last two columns."""
        train_rows = self.split.side(block, TRAINED)
        values = self.inputs.values(train_rows, ArrayOps)
        target = train_rows["target"]
        log_target = np.log(np.where(target > 0, target, 1.0))
        return expand_terms(
            [*values, target, log_target],
            [*self.terms, (len(values),), (len(values) + 1,)],
        )


class TrainingSet:
    """Labelled customer rows, sharded once and reused across models, folds and configurations.

    Fitted state is cached per split: feature configs share its cleaning statistics, and configs with a lower degree
    or excluded columns reuse the moments of the widest expansion. Without a ``fold`` column, the fold is the customer
    id modulo five. ``passthrough_cols`` lists extra columns that splits refer to. With ``classes``, the target is
    encoded as its label's index. KNN imputation draws donors from all rows, regardless of fold.
    """

    def __init__(
        self,
        rows: DataFrame,
        target: str = TARGET,
        cleaning: CleaningConfig = CleaningConfig(),
        passthrough_cols: Sequence[str] = (),
        classes: Sequence = (),
    ):
        self._donors = (
            store_donors(rows, cleaning) if cleaning.numeric_fill == "knn" else None
        )
        if get_missing_fill_columns(rows, cleaning):
            rows = materialize(with_neighbour_fills(rows, rows, cleaning))
        label = (
            array_position(lit(list(classes)), col(target)) - 1
            if classes
            else col(target)
        )
        inputs = [
            column.alias(name) for name, column in encode_inputs(rows, cleaning).items()
        ]
        fold = col("fold") if "fold" in rows.columns else id_fold().alias("fold")
        self.cleaning = cleaning
        self.classes = classes
        self.shards = Shards.of(
            rows.select(
                KEY,
                *inputs,
                label.cast("double").alias("target"),
                fold,
                *passthrough_cols,
            )
        )
        self.rows = self.shards.rows
        self._forget()

    def _forget(self) -> None:
        self._sizes: dict[Split, int] = {ALL_ROWS: self.size}
        self._cleaners: dict[Split, Cleaner] = {}
        self._class_counts: dict[Split, np.ndarray] = {}
        self._expansions: dict[tuple, tuple[_TermExpansion, Moments]] = {}
        self._fitted: dict[
            tuple[FeatureConfig, Split], tuple[Preprocessor, Moments]
        ] = {}
        self._learning = RLock()

    def afresh(self) -> "TrainingSet":
        """Return a copy with the same rows and empty caches, for timing a fit or checking reproducibility."""
        clone = copy(self)
        clone._forget()
        return clone

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def size(self) -> int:
        return self.shards.size

    def sizes(self, splits: Sequence[Split]) -> list[int]:
        """Return the number of training rows in each split."""
        with self._learning:
            self._learn_cleaning(
                [split for split in splits if split not in self._sizes]
            )
            return [self._sizes[split] for split in splits]

    def class_counts(self, splits: Sequence[Split]) -> list[np.ndarray]:
        """Return the training row count per class for each split. Without ``classes``, the labels are 0 and 1."""
        n_classes = max(len(self.classes), 2)

        def count_labels(split: Split, block: Block) -> np.ndarray:
            return (
                split.side(block, TRAINED)["target"] == np.arange(n_classes)[:, None]
            ).sum(axis=1)

        with self._learning:
            if uncached := [
                split
                for split in dict.fromkeys(splits)
                if split not in self._class_counts
            ]:
                self._class_counts.update(
                    zip(uncached, self.shards.total(uncached, count_labels))
                )
            return [self._class_counts[split] for split in splits]

    def preprocessor(
        self, config: FeatureConfig = FeatureConfig(), split: Split = ALL_ROWS
    ) -> Preprocessor:
        return self.preprocessors([(config, split)])[0]

    def preprocessors(
        self, requests: Sequence[tuple[FeatureConfig, Split]]
    ) -> list[Preprocessor]:
        """Fit a preprocessor for each feature config on its split's training rows, sharing passes over the data."""
        with self._learning:
            uncached = [
                request
                for request in dict.fromkeys(requests)
                if request not in self._fitted
            ]
            self._learn_cleaning([split for _, split in uncached])
            self._learn_moments(uncached)
            self._fitted |= {request: self._assemble(*request) for request in uncached}
            return [self._fitted[request][0] for request in requests]

    def moments(self, config: FeatureConfig, split: Split, log_target: bool) -> Moments:
        """Return the training moments of a fitted preprocessor's unscaled terms, followed by the target or its log."""
        preprocessor, moments = self._fitted[config, split]
        return moments.take(
            [*range(preprocessor.width), preprocessor.width + log_target]
        )

    def _learn_cleaning(self, splits: Sequence[Split]) -> None:
        uncached = [
            split for split in dict.fromkeys(splits) if split not in self._cleaners
        ]
        if uncached:
            train_filters = [partial(split.side, side=TRAINED) for split in uncached]
            for split, cleaner in zip(
                uncached, fit_cleaners(self.shards, self.cleaning, train_filters)
            ):
                self._cleaners[split] = replace(cleaner, donors=self._donors)
                self._sizes[split] = cleaner.rows

    def _learn_moments(self, requests: Sequence[tuple[FeatureConfig, Split]]) -> None:
        """Compute, in one pass, the moments of the widest requested expansion for each split and set of inputs."""
        pending = {}
        for config, split in sorted(requests, key=lambda request: request[0].degree):
            key = (split, config.derived, config.log)
            inputs = InputTransformer(self._cleaners[split], config.derived, config.log)
            terms = all_terms(len(inputs.sources()), config.degree)
            if key not in self._expansions or len(self._expansions[key][0].terms) < len(
                terms
            ):
                pending[key] = _TermExpansion(split, inputs, terms)
        if pending:
            totals = self.shards.total(
                list(pending.values()),
                lambda expansion, block: Moments.of(expansion.with_targets(block)),
                finish=lambda _, moments: moments,
            )
            for (key, expansion), moments in zip(pending.items(), totals):
                self._expansions[key] = expansion, moments or Moments.empty(
                    len(expansion.terms) + 2
                )

    def _assemble(
        self, config: FeatureConfig, split: Split
    ) -> tuple[Preprocessor, Moments]:
        """Select and scale the terms for one feature config using the moments of the widest expansion."""
        widest, moments = self._expansions[split, config.derived, config.log]
        allowed = {
            i
            for i, raw in enumerate(widest.inputs.sources().values())
            if set(raw).isdisjoint(config.without)
        }
        eligible = [
            i
            for i, term in enumerate(widest.terms)
            if len(term) <= config.degree and allowed.issuperset(term)
        ]
        candidates = _TermExpansion(
            split, widest.inputs, [widest.terms[i] for i in eligible]
        )
        target_idx = len(widest.terms)
        log_target_idx = len(widest.terms) + 1
        selection = select_features(
            widest.inputs.term_names(candidates.terms),
            moments.take(
                [
                    *eligible,
                    log_target_idx if moments.low[target_idx] > 0 else target_idx,
                ]
            ),
            config,
            lambda: mutual_information(
                self.shards, candidates.with_targets, len(eligible)
            ),
        )
        selected = [eligible[i] for i in selection.kept]
        stats = moments.take(selected)
        centre, scale = (
            (stats.mean, stats.spread)
            if config.scale
            else (np.zeros(len(selected)), np.ones(len(selected)))
        )
        preprocessor = Preprocessor(
            widest.inputs,
            tuple(widest.terms[i] for i in selected),
            centre,
            scale,
            selection,
        )
        return preprocessor, moments.take([*selected, target_idx, log_target_idx])
