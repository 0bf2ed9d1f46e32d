"""Tests for saving and scoring with a forest that is too large to collect to the driver."""

import pytest

from tests.comparing import assert_same_rows
from tests.large_tables import make_nonlinear_training_set
from tiercast.config import FeatureConfig
from tiercast.models import branches, forest, storage
from tiercast.models.base import ModelSpec
from tiercast.models.bundle import Bundle
from tiercast.models.fitting import fit_one
from tiercast.schema import KEY, TARGET


@pytest.mark.parametrize("branch_rows", [1000, branches.BRANCH_ROWS])
def test_large_forest_is_saved_as_table_and_matches_collected_forest(
    spark, monkeypatch, tmp_path, branch_rows
):
    data = make_nonlinear_training_set(spark)
    spec = ModelSpec("forest", forest.Forest(trees=12), FeatureConfig().for_trees())
    exprs = (
        "double(id % 39 + 1) AS a",
        "double(nullif(id % 31, 0)) AS b",
        "if(id % 9 = 0, 'yes', 'no') AS flag",
    )
    df = spark.range(300).selectExpr(
        f"nullif(id % 100, 0) AS {KEY}", *exprs, f"9D AS {TARGET}"
    )
    collected = Bundle.from_fit(fit_one(data, spec), df)

    monkeypatch.setattr(branches, "BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(forest, "COLLECTED_BYTES", 0)
    path = tmp_path / "bundle.json"
    reloaded = storage.save_and_reload(
        spark, str(path), Bundle.from_fit(fit_one(data, spec), df)
    )
    assert path.stat().st_size < 50_000
    assert reloaded.tier_cuts == pytest.approx(collected.tier_cuts)
    dup_df = df.union(df)
    assert_same_rows(
        reloaded.with_log_prediction(dup_df).toArrow(),
        collected.with_log_prediction(dup_df).toArrow(),
    )
    assert reloaded.score(df.where("false")).count() == 0
