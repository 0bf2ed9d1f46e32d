"""Tests for distributed Spearman rank correlation. All data is synthetic."""

import numpy as np
import pandas as pd
import pytest

from tiercast.operators.rank_sums import spearman_by_job
from tiercast.operators.shards import Shards
from tiercast.schema import KEY


@pytest.mark.parametrize("range_rows", [100, 10_000])
def test_correlations_are_exact_across_ranges_and_ties(spark, range_rows):
    rng = np.random.default_rng(4)
    target = pd.Series(rng.integers(300, size=3000) * 1.0)
    noisy = target + rng.normal(0, 80, len(target))
    columns = {
        "smooth": noisy,
        "heaped": np.maximum(noisy, 150).round(),
        "falling": -target,
        "constant": 0 * target,
    }
    pdf = pd.DataFrame(columns | {"rank": target.rank()}).rename_axis(KEY).reset_index()
    shards = Shards.of(spark.createDataFrame(pdf))
    actual = spearman_by_job(
        shards,
        list(columns),
        lambda name, block: (block, block[name], block["rank"]),
        range_rows,
    )
    expected = {
        i: pdf[name].rank().corr(pdf["rank"])
        for i, name in enumerate(list(columns)[:3])
    }
    assert actual == pytest.approx(expected, abs=1e-12)
