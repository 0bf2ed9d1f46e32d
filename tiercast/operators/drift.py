"""Row-level checks for drift from a bundle's training data. They also work on streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tiercast.features.cleaning import Cleaner, apply_numeric_floor
from tiercast.functions.columns import any_of, finite_or_null, holds
from tiercast.schema import LOYALTY_LEVELS, MEMBERSHIP

# Alert thresholds: the fraction of clipped rows, the relative shift of a median, the growth in calibration error, and
# the number of consecutive days of excessive clipping after which retraining is needed.
CLIPPED_SHARE = 0.01
MEDIAN_SHIFT = 0.2
CALIBRATION_GROWTH = 2
CLIPPED_DAYS = 7


def clipped_columns(cleaner: Cleaner) -> dict[str, Column]:
    """For each numeric column, flag values that are outside the clip bounds after the numeric floor is applied."""
    values = apply_numeric_floor(
        {name: finite_or_null(name) for name in cleaner.config.numerics}, cleaner.config
    )
    return {
        name: holds(out_of_bounds)
        for name, out_of_bounds in cleaner.outside_bounds(values).items()
    }


def is_clipped(cleaner: Cleaner) -> Column:
    return any_of(clipped_columns(cleaner).values())


def is_newly_missing(cleaner: Cleaner) -> Column:
    """Flag rows with a null or non-finite value in a numeric column that had no missing values in training."""
    return any_of(
        finite_or_null(name).isNull()
        for name in cleaner.config.numerics
        if not cleaner.columns[name].missing
    )


def has_unseen_level() -> Column:
    return holds(~col(MEMBERSHIP).isin([level for level, _ in LOYALTY_LEVELS]))


def schema_changes(df: DataFrame, cleaner: Cleaner) -> list[str]:
    """Describe each input column that is missing or whose type differs from the training schema."""
    actual_types = dict(df.dtypes)
    expected_types = dict.fromkeys(cleaner.config.numerics, "double") | {
        MEMBERSHIP: "string"
    }
    return [
        f"{name} is {actual_types.get(name, 'absent')}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
