"""Tests for KNN imputation across all missing-value patterns, using synthetic data."""

import numpy as np
import pandas as pd
import pytest

from tests import spying
from tiercast.config import CleaningConfig
from tiercast.features.imputation import compute_neighbour_fills
from tiercast.schema import KEY, NUMERIC_COLUMNS


def test_donors_are_not_checkpointed_per_missing_value_pattern(spark, monkeypatch):
    rng = np.random.default_rng(8)
    donors = rng.integers(1, 12, (3000, 5)) * 1.0
    donors[rng.random(donors.shape) < 0.02] = np.nan
    recipients = np.where(
        np.arange(32)[:, None] >> np.arange(5) & 1, rng.integers(1, 12, (32, 5)), np.nan
    )
    input_dfs = [
        pd.DataFrame(rows, columns=list(NUMERIC_COLUMNS)).rename_axis(KEY).reset_index()
        for rows in (recipients, donors)
    ]
    checkpoints = spying.capture_checkpoints(spark, monkeypatch)
    fills = compute_neighbour_fills(*map(spark.createDataFrame, input_dfs)).collect()

    assert len(fills) == np.isnan(recipients).sum()
    for key, column, imputed, neighbour_count in fills:
        donor_values = donors[:, NUMERIC_COLUMNS.index(column)]
        squared_diffs = (donors - recipients[key]) ** 2
        shared_feature_counts = np.isfinite(squared_diffs).sum(axis=1)
        eligible = np.flatnonzero(
            np.isfinite(donor_values) & (shared_feature_counts > 0)
        )
        distances = np.sqrt(
            5
            / shared_feature_counts[eligible]
            * np.nansum(squared_diffs[eligible], axis=1)
        )
        nearest = eligible[
            np.argsort(distances, kind="stable")[: CleaningConfig().fill_neighbours]
        ]
        assert neighbour_count == len(nearest)
        assert imputed == pytest.approx(
            donor_values[nearest].mean()
            if neighbour_count
            else np.nanmean(donor_values)
        )
    assert max(df.count() for df in checkpoints) < 2 * len(donors)
