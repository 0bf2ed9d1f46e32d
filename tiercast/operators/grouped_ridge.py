"""Per-group ridge regression on a few features, for any number of groups of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, count, covar_pop

from tiercast.operators.blocks import to_arrow, to_numpy
from tiercast.session import ship_package


def ridge_per_group(
    df: DataFrame, group_col: str, features: Sequence[str], target: str, alpha: float
) -> DataFrame:
    """Fit ``intercept`` and ``weights`` for each group with at least two rows. Features are not standardised.

    A built-in aggregation reduces each group to its covariances, so its rows are never collected in one task.
    """
    ship_package(df.sparkSession)
    n_features = len(features)

    @arrow_udf("array<double>")
    def solve(scatter_matrices: pa.Array) -> pa.Array:
        systems = to_numpy(scatter_matrices).reshape(-1, n_features, n_features + 1)
        return to_arrow(
            np.linalg.solve(
                systems[:, :, :-1] + alpha * np.eye(n_features), systems[:, :, -1:]
            )[:, :, 0]
        )

    scatter = array(
        *[
            covar_pop(left, right) * count("*")
            for left in features
            for right in (*features, target)
        ]
    )
    means = [avg(name).alias(name) for name in (*features, target)]
    group_stats = df.groupBy(group_col).agg(
        count("*").alias("_rows"), scatter.alias("_scatter"), *means
    )
    linear_term = sum(col("weights")[i] * col(name) for i, name in enumerate(features))
    fitted = group_stats.where(col("_rows") >= 2).withColumn(
        "weights", solve("_scatter")
    )
    return fitted.select(
        group_col, (col(target) - linear_term).alias("intercept"), "weights"
    )
