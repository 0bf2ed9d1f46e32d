"""Derived behavioural features. Formulas accept either Spark columns or NumPy arrays."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiercast.functions.algebra import OpsBackend, ColumnOps
from tiercast.schema import (
    AOV,
    PURCHASE_COUNT,
    DAYS_SINCE_FIRST,
    FLOOR,
    DAYS_SINCE_LAST,
)


@dataclass(frozen=True)
class DerivedFeature:
    """A feature computed by applying a formula to input columns.

    ``adds_rank`` is false for products and ratios, whose log is a linear combination of the log-transformed inputs.
    """

    inputs: tuple[str, ...]
    formula: Callable
    adds_rank: bool = False
    is_flag: bool = False

    def compute(self, columns):
        return self.formula(*(columns[name] for name in self.inputs))


DERIVED_FEATURES = {
    "purchase_value": DerivedFeature(
        (PURCHASE_COUNT, AOV), lambda count, aov: count * aov
    ),
    "purchase_rate": DerivedFeature(
        (PURCHASE_COUNT, DAYS_SINCE_FIRST), lambda count, first: count / first
    ),
    "inter_purchase_days": DerivedFeature(
        (PURCHASE_COUNT, DAYS_SINCE_FIRST), lambda count, first: first / count
    ),
    "value_per_day": DerivedFeature(
        (PURCHASE_COUNT, AOV, DAYS_SINCE_FIRST),
        lambda count, aov, first: count * aov / first,
    ),
    "recency_ratio": DerivedFeature(
        (DAYS_SINCE_FIRST, DAYS_SINCE_LAST), lambda first, last: last / first
    ),
    "dormancy": DerivedFeature(
        (PURCHASE_COUNT, DAYS_SINCE_FIRST, DAYS_SINCE_LAST),
        lambda count, first, last: last * count / first,
    ),
    "recency_span": DerivedFeature(
        (DAYS_SINCE_FIRST, DAYS_SINCE_LAST),
        lambda first, last: first - last,
        adds_rank=True,
    ),
    "is_lapsed": DerivedFeature(
        (PURCHASE_COUNT, DAYS_SINCE_FIRST, DAYS_SINCE_LAST),
        lambda count, first, last: last > 2 * (first / count),
        adds_rank=True,
        is_flag=True,
    ),
}

FEATURE_SETS = {
    "none": (),
    "default": ("purchase_value", "recency_span"),
    "independent": ("recency_span", "is_lapsed"),
    "all": tuple(DERIVED_FEATURES),
}


def resolve_derived(features: str | Sequence[str]) -> tuple[str, ...]:
    """Resolve a feature set name, comma-separated string or list to unique feature names. Raise on unknown names."""
    names = (
        FEATURE_SETS.get(features, features.replace(",", " ").split())
        if isinstance(features, str)
        else features
    )
    if unknown_names := sorted(set(names) - set(DERIVED_FEATURES)):
        raise ValueError(f"no such derived feature: {', '.join(unknown_names)}")
    return tuple(dict.fromkeys(names))


def get_buildable_features(
    names: Sequence[str], available: Collection[str]
) -> list[str]:
    """Return the features whose inputs are available and whose names don't collide with existing columns."""
    return [
        name
        for name in names
        if name not in available
        and all(c in available for c in DERIVED_FEATURES[name].inputs)
    ]


def derive(
    columns: Mapping, names: Sequence[str], ops: OpsBackend, floor: float = FLOOR
) -> dict:
    """Compute features from cleaned columns. Flags are 0 or 1; all others are clipped to a minimum of ``floor``."""
    results = {
        name: DERIVED_FEATURES[name].compute(columns)
        for name in get_buildable_features(names, columns)
    }
    return {
        name: (
            ops.where(result, 1.0, 0.0)
            if DERIVED_FEATURES[name].is_flag
            else ops.at_least(result, floor)
        )
        for name, result in results.items()
    }


def with_derived_features(
    df: DataFrame, features: str | Sequence[str] = "all", floor: float = FLOOR
) -> DataFrame:
    """Add the requested features to a cleaned DataFrame, skipping any that lack input columns or already exist."""
    derived = derive(
        {name: df[name] for name in df.columns},
        resolve_derived(features),
        ColumnOps,
        floor,
    )
    feature_columns = [
        (column.cast("int") if DERIVED_FEATURES[name].is_flag else column).alias(name)
        for name, column in derived.items()
    ]
    return df.select("*", *feature_columns)
