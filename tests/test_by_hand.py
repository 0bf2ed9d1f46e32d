"""Test jobs against hand-computed results on small synthetic datasets."""

import math
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from tiercast.plans import monitoring, order_log
from tiercast.schema import AOV, PURCHASE_COUNT, NUMERIC_COLUMNS, TIER_LABELS
from tiercast.sources.tables import SCHEMAS

BUNDLE_SCHEMA = (
    "bundle_id bigint, inputs array<struct<feature string, median double, low double, high double, skew double, "
    "had_missing boolean>>, loyalty_fill double, terms array<struct<powers array<int>, mean double, spread double, "
    "weight double>>, intercept double, smearing double, tier_cuts array<double>, tier_labels array<string>, "
    "train_top_decile_share double, test_spearman double, test_decile_mape double, heuristic_spearman double"
)
# The predicted customer value is the average order value, imputed with 10 if missing and clipped to [1, 100].
BUNDLE = (
    1,
    [(name, 10.0, 1.0, 100.0, 1.0, False) for name in NUMERIC_COLUMNS],
    0.0,
    [([0, 1, 0, 0, 0, 0, 0], 0.0, 1.0, 1.0)],
    0.0,
    1.0,
    [11.0, 25.0, 50.0],
    list(TIER_LABELS),
    0.5,
    0.9,
    0.1,
    0.5,
)
MONDAY = datetime(2025, 1, 6)


def line(line_id, order_id, customer_id, product_id, booked_at, amount):
    booked_at = datetime.fromisoformat(booked_at)
    return (
        line_id,
        order_id,
        customer_id,
        product_id,
        booked_at,
        booked_at,
        Decimal(amount),
    )


def make_snapshot(snapshot_id, order_value, membership="Enrolled"):
    return (
        snapshot_id,
        snapshot_id,
        MONDAY.date(),
        MONDAY,
        MONDAY,
        10.0,
        order_value,
        10.0,
        10.0,
        10.0,
        membership,
    )


TABLES = {
    "purchase_lines": [
        line(1, 1, 7, 1, "2022-12-22", "30"),
        line(2, 1, 7, 2, "2022-12-22", "20"),
        line(2, 1, 7, 2, "2022-12-22", "20"),
        line(3, 1, 7, 1, "2023-01-05", "-10"),
        line(4, 2, 7, 1, "2023-12-31 23:59:59.999999", "60"),
        line(5, 3, 7, 3, "2024-01-01", "500"),
        line(6, 4, 8, 9, "2023-12-02", "5"),
        line(7, 5, 9, 1, "2023-06-01", "0"),
        line(8, 6, None, 1, "2023-06-01", "99"),
    ],
    "product_catalog": [(1, "tea"), (2, "cups"), (3, "pots"), (4, "tins"), (5, None)],
    "loyalty_events": [
        (1, 7, datetime(2023, 3, 1), "Enrolled"),
        (2, 7, datetime(2024, 1, 1), "Not Enrolled"),
    ],
    "scoring_batches": [
        *[make_snapshot(1, 5.0)] * 2,
        make_snapshot(2, 20.0),
        make_snapshot(3, 400.0),
        make_snapshot(4, None, "?"),
    ],
    "realized_values": [
        (1, 1, MONDAY, 1.0),
        (2, 1, datetime(2025, 2, 1), 50.0),
        (3, 2, MONDAY, 40.0),
        (4, 3, MONDAY, 30.0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by_hand")
    spark.createDataFrame([BUNDLE], BUNDLE_SCHEMA).write.parquet(
        str(path / "model_bundles.parquet")
    )
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_order_summaries(spark, folder):
    assert sorted(order_log.summarize_purchase_log(spark, folder).collect()) == [
        (7, 2, 50, 375, 1, 0.5, "Enrolled"),
        (8, 1, 5, 30, 30, 0, "Not Enrolled"),
    ]
    assert sorted(order_log.calibration_holdout_split(spark, folder).collect()) == [
        (7, 2, 40, 60, 50, 500, True),
        (8, 1, 5, 5, 5, 0, False),
    ]
    assert sorted(
        order_log.repeat_purchase_summary(spark, folder, date(2024, 1, 2)).collect()
    ) == [(7, 2, 376, 375, 280), (8, 0, 31, 0, None)]


def test_input_drift(spark, folder):
    drift_by_column = {
        row.column_name: row[2:]
        for row in monitoring.detect_input_drift(spark, folder).collect()
    }
    assert drift_by_column[AOV] == (
        4,
        1,
        0.25,
        20,
        pytest.approx(1.7233, abs=1e-4),
        1,
        True,
        True,
        False,
        True,
    )
    assert drift_by_column[PURCHASE_COUNT] == (
        4,
        0,
        0,
        10,
        None,
        0,
        False,
        False,
        False,
        False,
    )


def test_prediction_drift(spark, folder):
    *metrics, tier_ratios = monitoring.detect_prediction_drift(spark, folder).first()[
        1:
    ]
    assert metrics == pytest.approx(
        [4, 15, 135 / 4, 135, 15 / 11, 100 / 135, 200 / 135]
    )
    assert tier_ratios == pytest.approx([0.5 / 0.5, 0.25 / 0.3, 0, 0.25 / 0.05])


def test_retraining_triggered_by_accuracy_drop_not_single_day_of_clipping(
    spark, folder
):
    assert monitoring.retrain_triggers(spark, folder).collect() == [
        (MONDAY.date(), 0.25, 1, False, True, True, True)
    ]


def test_accuracy_drift_uses_latest_report(spark, folder):
    (week,) = monitoring.detect_accuracy_drift(spark, folder).collect()
    assert (
        week[:3] == (MONDAY.date(), 3, pytest.approx(-1))
        and week.ranking_alert
        and week.calibration_alert
    )
    assert week.decile_mape == pytest.approx((45 / 50 + 20 / 40 + 70 / 30) / 3)
