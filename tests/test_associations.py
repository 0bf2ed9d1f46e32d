"""Test that pre-aggregating low-cardinality columns before ranking preserves results. All data is synthetic."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from tests.spying import capture_checkpoints
from tiercast.operators import associations
from tiercast.schema import KEY
from tiercast.session import get_shuffle_partitions


@pytest.mark.parametrize("pooled_values, ranked_columns", [(1000, 1), (10, 2), (0, 4)])
def test_preaggregation_respects_limit_and_preserves_results(
    spark, monkeypatch, pooled_values, ranked_columns
):
    monkeypatch.setattr(associations, "POOLED_VALUES", pooled_values)
    monkeypatch.setattr(associations, "CELLS_PER_TASK", 600)
    checkpoints = capture_checkpoints(spark, monkeypatch)
    signal, noise = np.random.default_rng(5).normal(size=(2, 900))
    features = pd.DataFrame(
        {
            "smooth": signal,
            "steps": (4 * signal).round(),
            "flag": (noise > 1) * 1.0,
            "constant": 2.5,
        }
    )
    outcome = pd.Series(signal + noise).round(1).rank()
    input_df = spark.createDataFrame(
        features.assign(outcome=outcome, **{KEY: features.index // 2})
    )
    stats = associations.rank_associations(
        input_df, [col(name) for name in features], "outcome"
    )
    actual = pd.DataFrame(
        [stats[i] for i in range(4)], columns=["share_zero", "spearman"]
    )
    assert_allclose(actual["share_zero"], (features == 0).mean())
    assert_allclose(
        actual["spearman"],
        [*features.drop(columns="constant").rank().corrwith(outcome), np.nan],
        rtol=1e-12,
    )
    cell_counts = [
        df.count() for df in checkpoints if {KEY, "position"} <= set(df.columns)
    ]
    assert sum(cell_counts) == ranked_columns * len(features) and max(
        cell_counts
    ) <= 600 * get_shuffle_partitions(spark)
