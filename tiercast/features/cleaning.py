"""Data cleaning fitted on training rows and applied to any data: flag, floor, impute and clip.

Applying a ``Cleaner`` uses only training statistics, so a row's result never depends on its batch.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame

from tiercast.config import CleaningConfig
from tiercast.functions.algebra import OpsBackend, ArrayOps, ColumnOps
from tiercast.functions.columns import category_code, finite_or_null
from tiercast.operators.blocks import Block
from tiercast.operators.radix_select import select_quantiles_with_sums, select_quantiles
from tiercast.operators.shards import PassRunner, TableScanner
from tiercast.schema import (
    PURCHASE_COUNT,
    DAYS_SINCE_FIRST,
    DAYS_SINCE_LAST,
    LOYALTY,
    require_columns,
)
from tiercast.sources.files import StoredTable

INVALID_RECENCY = "flag_invalid_recency"
FRACTIONAL_COUNT = "flag_fractional_count"
COUNT_BELOW_ONE = "flag_count_below_one"

# Data quality rules, each as (input columns, violation predicate). Missing values never violate a rule.
RULES = {
    INVALID_RECENCY: (
        (DAYS_SINCE_FIRST, DAYS_SINCE_LAST),
        lambda first, last: last > first,
    ),
    FRACTIONAL_COUNT: (
        (PURCHASE_COUNT,),
        lambda count: (count % 1 > 0) | (count % 1 < 0),
    ),
    COUNT_BELOW_ONE: ((PURCHASE_COUNT,), lambda count: count < 1),
}


def violates_rule(rule: str, raw: Mapping):
    columns, condition = RULES[rule]
    return condition(*(raw[name] for name in columns))


def neighbour_fill_name(column: str) -> str:
    """Return the name of the column where ``with_neighbour_fills`` stores each row's KNN-imputed value."""
    return f"neighbour_{column}"


def neighbour_fill_names(config: CleaningConfig) -> list[str]:
    return [
        neighbour_fill_name(name)
        for name in config.numerics
        if config.numeric_fill == "knn"
    ]


def encode_inputs(df: DataFrame, config: CleaningConfig) -> dict[str, Column]:
    """Encode the cleaning inputs as finite-or-null numerics and 0/1 codes. Raise if an input column is missing."""
    knn_fill_columns = neighbour_fill_names(config)
    require_columns(df, [*config.input_columns, *knn_fill_columns])
    codes = {name: category_code(*category) for name, category in config.coded.items()}
    return {
        name: finite_or_null(name) for name in (*config.numerics, *knn_fill_columns)
    } | codes


def _flagged_rules(config: CleaningConfig) -> list[str]:
    enabled_rules = (
        RULES
        if config.quality_flags
        else [INVALID_RECENCY] * (config.recency_policy == "flag")
    )
    return [
        rule for rule in enabled_rules if set(RULES[rule][0]) <= set(config.numerics)
    ]


def apply_numeric_floor(
    raw: Mapping, config: CleaningConfig, ops: OpsBackend = ColumnOps
) -> dict:
    """Apply optional recency clipping and the floor to the numeric columns, preserving missing values."""
    values = {name: raw[name] for name in config.numerics}
    if (
        config.recency_policy == "clip"
        and DAYS_SINCE_FIRST in values
        and DAYS_SINCE_LAST in values
    ):
        values[DAYS_SINCE_LAST] = ops.where(
            violates_rule(INVALID_RECENCY, raw),
            raw[DAYS_SINCE_FIRST],
            raw[DAYS_SINCE_LAST],
        )
    if config.floor is None:
        return values
    return {
        name: ops.where(value < config.floor, config.floor, value)
        for name, value in values.items()
    }


@dataclass(frozen=True)
class ColumnStatistics:
    """Training statistics for one input column. The fill value and bounds are ``None`` if all values were missing."""

    missing: int = 0
    non_positive: int | None = 0
    fill: float | None = None
    raw_low: float | None = None
    raw_high: float | None = None
    low: float | None = None
    high: float | None = None
    skew: float | None = None

    def bounded(
        self, raw_low: float, raw_high: float, config: CleaningConfig
    ) -> "ColumnStatistics":
        factor = 1 + config.outlier_margin
        return replace(
            self,
            raw_low=raw_low,
            raw_high=raw_high,
            low=raw_low / factor,
            high=raw_high * factor,
        )


@dataclass(frozen=True)
class Cleaner:
    """Fitted cleaning transformer. Methods take the ``encode_inputs`` columns, or arrays with ``ops=ArrayOps``.

    With KNN imputation, ``donors`` stores the numeric training columns.
    """

    config: CleaningConfig
    columns: dict[str, ColumnStatistics]
    rows: int = 0
    invalid_recency: int = 0
    donors: StoredTable | None = None

    @property
    def indicated(self) -> list[str]:
        """The inputs that get a missing indicator: those with a missing training value."""
        return [
            name
            for name, stats in self.columns.items()
            if stats.missing and self.config.missing_indicators
        ]

    @property
    def bounds(self) -> dict[str, tuple[float, float]]:
        return {
            name: (stats.low, stats.high)
            for name, stats in self.columns.items()
            if stats.low is not None
        }

    def sources(self) -> dict[str, tuple[str, ...]]:
        """Map each cleaned column, in output order, to its raw source columns."""
        lineage = {name: (name,) for name in self.config.numerics}
        lineage |= {name: (column,) for name, (column, _) in self.config.coded.items()}
        flagged = self.bounds if self.config.outlier_policy == "flag" else ()
        return (
            lineage
            | {rule: RULES[rule][0] for rule in _flagged_rules(self.config)}
            | {f"missing_{name}": lineage[name] for name in self.indicated}
            | {f"outlier_{name}": lineage[name] for name in flagged}
        )

    def filled(self, raw: Mapping, ops: OpsBackend = ColumnOps) -> dict:
        """Return the floored numerics and category codes with missing values imputed, before outlier clipping."""
        values = apply_numeric_floor(raw, self.config, ops)
        if self.config.numeric_fill == "knn":
            values = {
                name: ops.where(
                    ops.is_missing(value), raw[neighbour_fill_name(name)], value
                )
                for name, value in values.items()
            }
        values |= {name: raw[name] for name in self.config.coded}
        default_fill = self.config.floor or 0.0
        fill_values = {
            name: default_fill if stats.fill is None else stats.fill
            for name, stats in self.columns.items()
        }
        return {
            name: ops.where(ops.is_missing(value), fill_values[name], value)
            for name, value in values.items()
        }

    def outside_bounds(self, values: Mapping) -> dict:
        """Return a mask per numeric column marking values strictly outside the clip bounds."""
        return {
            name: (values[name] < low) | (values[name] > high)
            for name, (low, high) in self.bounds.items()
        }

    def clean(self, raw: Mapping, ops: OpsBackend = ColumnOps) -> dict:
        """Return the cleaned columns listed by ``sources`` as finite doubles."""
        values = self.filled(raw, ops)
        flags = {rule: violates_rule(rule, raw) for rule in _flagged_rules(self.config)}
        flags |= {
            f"missing_{name}": ops.is_missing(raw[name]) for name in self.indicated
        }
        if self.config.outlier_policy == "flag":
            flags |= {
                f"outlier_{name}": is_outlier
                for name, is_outlier in self.outside_bounds(values).items()
            }
        if self.config.outlier_policy == "clip":
            values |= {
                name: ops.at_most(ops.at_least(values[name], low), high)
                for name, (low, high) in self.bounds.items()
            }
        return values | {
            name: ops.where(condition, 1.0, 0.0) for name, condition in flags.items()
        }


@dataclass(frozen=True)
class _Seen:
    """Partial aggregates for one input column. ``powers`` sums the first three powers of the raw values."""

    missing: int = 0
    present: int = 0
    non_positive: int = 0
    total: float = 0.0
    powers: np.ndarray | float = 0.0
    lowest: float = math.inf
    highest: float = -math.inf

    @classmethod
    def of(cls, raw: np.ndarray, values: np.ndarray) -> "_Seen":
        is_present = ~np.isnan(raw)
        raw, values = raw[is_present], values[is_present]
        with np.errstate(over="ignore", invalid="ignore"):
            sums = values.sum(), np.array([raw.sum(), raw @ raw, (raw * raw) @ raw])
        min_max = values.min(initial=math.inf), values.max(initial=-math.inf)
        return cls(
            len(is_present) - len(raw),
            len(raw),
            int((raw <= 0).sum()),
            *sums,
            *map(float, min_max),
        )

    def __add__(self, other: "_Seen") -> "_Seen":
        sums = map(operator.add, astuple(self)[:-2], astuple(other)[:-2])
        return _Seen(
            *sums, min(self.lowest, other.lowest), max(self.highest, other.highest)
        )

    @property
    def mean(self) -> float | None:
        return float(self.total / self.present) if self.present else None

    @property
    def skew(self) -> float | None:
        n = self.present
        if n < 3 or self.lowest == self.highest or not np.isfinite(self.powers).all():
            return None
        m1, m2, m3 = (self.powers / n).tolist()
        variance = m2 - m1**2
        third_central_moment = m3 - 3 * m1 * m2 + 2 * m1**3
        return (
            third_central_moment / variance**1.5 * math.sqrt(n * (n - 1)) / (n - 2)
            if variance > 0
            else None
        )


def _build_cleaner(
    config: CleaningConfig,
    aggregates: tuple | None,
    medians: Mapping[int, Sequence[float]],
) -> Cleaner:
    row_count, invalid_recency, *summaries = aggregates or (
        0,
        0,
        *[_Seen()] * len(config.input_columns),
    )
    columns = {}
    for index, (name, summary) in enumerate(zip(config.numerics, summaries)):
        (fill,) = medians.get(index, [summary.mean])
        stats = ColumnStatistics(
            summary.missing, summary.non_positive, fill, skew=summary.skew
        )
        columns[name] = (
            stats.bounded(summary.lowest, summary.highest, config)
            if summary.present
            else stats
        )
    for name, summary in zip(config.coded, summaries[len(config.numerics) :]):
        fill_override = config.loyalty_fill if name == LOYALTY else None
        mode = summary.total > summary.present / 2
        columns[name] = ColumnStatistics(
            summary.missing,
            None,
            float(mode if fill_override is None else fill_override),
        )
    return Cleaner(config, columns, row_count, invalid_recency)


def fit_cleaners(
    data: PassRunner,
    config: CleaningConfig,
    subsets: Sequence[Callable[[Block], Block]],
) -> list[Cleaner]:
    """Fit one cleaner per subset of the rows encoded by ``encode_inputs``, sharing passes over the data."""

    def aggregate_block(subset: Callable, block: Block) -> tuple:
        raw = subset(block)
        invalid_count = (
            int(violates_rule(INVALID_RECENCY, raw).sum())
            if {DAYS_SINCE_FIRST, DAYS_SINCE_LAST} <= set(config.numerics)
            else 0
        )
        values = apply_numeric_floor(raw, config, ArrayOps) | {
            name: raw[name] for name in config.coded
        }
        return (
            len(raw),
            invalid_count,
            *(_Seen.of(raw[name], value) for name, value in values.items()),
        )

    def floor_numerics(subset: Callable, block: Block) -> list[np.ndarray]:
        return list(apply_numeric_floor(subset(block), config, ArrayOps).values())

    def impute_numerics(
        job: tuple[Callable, Cleaner], block: Block
    ) -> list[np.ndarray]:
        subset, cleaner = job
        return list(cleaner.filled(subset(block), ArrayOps).values())[
            : len(config.numerics)
        ]

    if config.numeric_fill == "median":
        aggregates, medians = select_quantiles_with_sums(
            data, subsets, floor_numerics, [0.5], aggregate_block
        )
    else:
        aggregates, medians = data.total(subsets, aggregate_block), [{}] * len(subsets)
    cleaners = [
        _build_cleaner(config, *subset_stats)
        for subset_stats in zip(aggregates, medians)
    ]
    if config.outlier_quantiles == (0, 1):
        return cleaners
    # Interior quantiles are computed on the imputed column, so the fill values must be fitted first.
    clip_quantiles = select_quantiles(
        data, list(zip(subsets, cleaners)), impute_numerics, config.outlier_quantiles
    )
    for cleaner, quantiles in zip(cleaners, clip_quantiles):
        for index, bounds in quantiles.items():
            name = config.numerics[index]
            cleaner.columns[name] = cleaner.columns[name].bounded(*bounds, config)
    return cleaners


def fit_cleaner(df: DataFrame, config: CleaningConfig = CleaningConfig()) -> Cleaner:
    """Fit imputation values and clip bounds on raw customer rows."""
    encoded_df = df.select(
        [column.alias(name) for name, column in encode_inputs(df, config).items()]
    )
    return fit_cleaners(TableScanner(encoded_df), config, [lambda block: block])[0]
