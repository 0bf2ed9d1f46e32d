"""Aggregate expressions that return null for undefined statistics instead of raising or returning rounding noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    exp,
    kurtosis,
    log,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tiercast.functions.columns import ColumnLike, as_column


def varies(column: ColumnLike) -> Column:
    return F.min(column) < F.max(column)


def sample_skew(column: ColumnLike) -> Column:
    """Return the bias-corrected sample skewness. Spark's built-in computes population skewness."""
    n = count(column).cast("double")
    return when(
        (n > 2) & varies(column), skewness(column) * sqrt(n * (n - 1)) / (n - 2)
    )


def sample_kurtosis(column: ColumnLike) -> Column:
    """Return the bias-corrected excess kurtosis."""
    n = count(column).cast("double")
    corrected = ((n + 1) * kurtosis(column) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return when((n > 3) & varies(column), corrected)


def correlation(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Pearson correlation of two columns, which must not contain nulls."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        varies(left) & varies(right), try_divide(covar_pop(left, right), stddev_product)
    )


def mean_squared_error(actual: ColumnLike, predicted: ColumnLike) -> Column:
    error = as_column(actual) - as_column(predicted)
    return avg(error * error)


def mean_absolute_error(actual: ColumnLike, predicted: ColumnLike) -> Column:
    return avg(F.abs(as_column(actual) - as_column(predicted)))


def r_squared(actual: ColumnLike, predicted: ColumnLike) -> Column:
    return when(
        varies(actual),
        1 - try_divide(mean_squared_error(actual, predicted), var_pop(actual)),
    )


def smearing_factor(predicted_log: ColumnLike, actual: ColumnLike = "actual") -> Column:
    """Return Duan's smearing factor, mean(exp(residual)), which corrects the downward bias of exp(log prediction)."""
    return avg(exp(log(actual) - as_column(predicted_log)))
