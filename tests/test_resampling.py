import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_array_equal

from tests import brute_force, shop
from tiercast.config import RunConfig
from tiercast.models.schemes import fold_report, build_folds
from tiercast.plans import resampling
from tiercast.schema import DAYS_SINCE_FIRST, KEY, TARGET
from tiercast.sources.tables import read_customers_with_valid_target


def is_uncorrelated(left, right) -> bool:
    return abs(brute_force.spearman(left, right)) < 4 / math.sqrt(len(left))


def test_split_holds_out_20_percent_of_each_value_decile(run, customers):
    target = shop.filter_valid_target(customers)[TARGET]
    result = run(resampling.stratified_split)
    actual = result.by(KEY)
    bin_edges = np.unique(np.quantile(target, np.arange(11) / 10).round(9))
    assert_array_equal(
        actual["stratum"], np.maximum(1, np.searchsorted(bin_edges, target))
    )
    is_test = (actual["split"] == "test") * 1
    assert is_test.sum() == math.ceil(len(target) / 5)
    assert all(
        abs(group.sum() - len(group) / 5) < 1
        for _, group in is_test.groupby(actual["stratum"])
    )
    assert is_uncorrelated(is_test, target) and is_uncorrelated(is_test, target.index)


def test_split_reports_train_and_test_statistics(run, customers):
    split_stats = run(resampling.stratified_split).report("sides")
    assert sum(stats["n"] for stats in split_stats) == len(
        shop.filter_valid_target(customers)
    )
    assert split_stats[0]["median"] == pytest.approx(split_stats[1]["median"], rel=0.02)


def test_folds_are_balanced_overall_and_per_stratum(run, customers):
    actual = run(resampling.stratified_folds).by("scheme", KEY)
    target = shop.filter_valid_target(customers)[TARGET]
    deciles = np.ceil(10 * (target.rank(method="first") - 1) / (len(target) - 1)).clip(
        lower=1
    )
    assert_array_equal(actual.loc["value", "stratum"], deciles)
    for scheme in ("value", "class"):
        assignments = actual.loc[scheme]
        fold_sizes = pd.crosstab(assignments["stratum"], assignments["fold"])
        assert list(fold_sizes.columns) == [1, 2, 3, 4, 5]
        assert np.ptp(fold_sizes, axis=1).max() <= 1 and np.ptp(fold_sizes.sum()) <= 1
        assert is_uncorrelated(assignments["fold"], assignments.index)


def test_repeated_splits_have_exact_sizes_and_are_independent(run, customers):
    assignments = (
        run(resampling.repeated_resampling)
        .by("scheme", "repeat_no", KEY)["fold"]
        .unstack([0, 1])
    )
    assert assignments.shape == (len(shop.filter_valid_target(customers)), 8)
    assert all(
        np.ptp(folds.value_counts()) <= 1
        for _, folds in assignments["repeated"].items()
    )
    assert (assignments["shuffle"].sum() == math.ceil(len(assignments) / 5)).all()
    assert is_uncorrelated(assignments["repeated", 1], assignments["repeated", 2])
    assert is_uncorrelated(assignments["shuffle", 1], assignments["shuffle", 2])


def test_filtering_writes_valid_rows_and_reports_removal_counts(run, customers):
    result = run(resampling.filter_training_rows)
    removal_counts = result.report("removals")["removed"]
    assert list(removal_counts) == [
        "duplicate",
        "invalid_recency",
        "non_positive_target",
    ]
    assert len(result.written("kept_rows")) == len(customers) - sum(
        removal_counts.values()
    )


@pytest.mark.parametrize(
    ("scheme", "count"),
    [("kfold", 3), ("repeated", 9), ("shuffle", 3), ("timeseries", 3)],
)
def test_fold_schemes_have_disjoint_training_and_validation_sets(
    spark, data_dir, scheme, count
):
    config = RunConfig(fold_scheme=scheme, folds=3)
    data, splits = build_folds(
        read_customers_with_valid_target(spark, data_dir), TARGET, config
    )
    pdf = data.rows.toPandas()
    assert len({split.number for split in splits}) == count
    assert not any((split.trains(pdf) & split.holds_out(pdf)).any() for split in splits)
    assert np.ptp([split.holds_out(pdf).sum() for split in splits]) <= 1
    if scheme == "timeseries":
        assert all(
            pdf[s.trains(pdf)][DAYS_SINCE_FIRST].min()
            >= pdf[s.holds_out(pdf)][DAYS_SINCE_FIRST].max()
            for s in splits
        )
        report = fold_report(data, splits).orderBy("fold").collect()
        assert [row.train_rows for row in report] == [
            split.trains(pdf).sum() for split in splits
        ]
