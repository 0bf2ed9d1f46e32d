"""A common interface for the operations that differ between Spark columns and NumPy arrays.

Cleaning and feature rules are written once against this interface. Scoring and reports run them as column expressions
in the JVM; training runs them on arrays within a task, where each fold applies its own statistics to the same rows.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnull, least, lit, when


class ColumnOps:
    """Spark column backend. Missing values are represented as null."""

    log = staticmethod(F.log)
    is_missing = staticmethod(isnull)

    @staticmethod
    def where(condition: Column, then, otherwise) -> Column:
        return when(condition, then).otherwise(otherwise)

    @staticmethod
    def at_least(value: Column, bound: float) -> Column:
        return greatest(value, lit(bound))

    @staticmethod
    def at_most(value: Column, bound: float) -> Column:
        return least(value, lit(bound))


class ArrayOps:
    """NumPy array backend. Missing values are represented as NaN."""

    log = staticmethod(np.log)
    is_missing = staticmethod(np.isnan)
    where = staticmethod(np.where)
    at_least = staticmethod(np.fmax)
    at_most = staticmethod(np.fmin)


OpsBackend = type[ColumnOps] | type[ArrayOps]
