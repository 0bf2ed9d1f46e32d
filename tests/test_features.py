import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import brute_force, shop
from tiercast.config import FeatureConfig, RunConfig, config_from_dict
from tiercast.features.derived import resolve_derived, with_derived_features
from tiercast.features.selection import select_features
from tiercast.features.training_set import TrainingSet
from tiercast.functions.polynomials import all_terms, exponent_digits
from tiercast.operators.moments import Moments
from tiercast.plans import cleaning
from tiercast.schema import AOV, PURCHASE_COUNT, DAYS_SINCE_FIRST, NUMERIC_COLUMNS
from tiercast.sources.files import to_json_compatible
from tiercast.sources.tables import read_customers_with_valid_target


def test_new_customers_are_transformed_with_training_statistics(
    run, customers, data_dir
):
    result_df = run(cleaning.transform_new_customers).by("snapshot_id")
    snapshots_df = pd.read_parquet(
        f"{data_dir}/scoring_batches.parquet"
    ).drop_duplicates("snapshot_id")
    _, expected = brute_force.features(
        shop.filter_valid_target(customers),
        shop.add_encoded_columns(snapshots_df.sort_values("snapshot_id")),
    )
    assert_allclose(np.stack(result_df["features"]), expected, atol=1e-8)


@pytest.mark.parametrize(
    "settings",
    [
        {"cleaning": {"numeric_fill": "guess"}},
        {"cleaning": {"outlier_quantiles": [0.9, 0.1]}},
        {"features": {"degree": 0}},
        {"features": {"derived": "purchase_value, shoe_size"}},
        {"fold_scheme": "by_moon"},
        {"search_method": "luck"},
        {"skip": ["everything"]},
        {"sead": 1},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        config_from_dict(settings)


def test_config_round_trips_through_json():
    config = RunConfig(
        features=FeatureConfig(derived="independent"),
        expected_widths=(7, 35, 119),
        skip=("tuning",),
    )
    assert config_from_dict(to_json_compatible(config)) == config


def test_derived_features_skip_missing_inputs_and_existing_columns(spark):
    input_df = spark.createDataFrame(
        [(4.0, 25.0, 100.0, -1.0)],
        [PURCHASE_COUNT, AOV, DAYS_SINCE_FIRST, "purchase_rate"],
    )
    expected_derived = {
        "purchase_value": 100.0,
        "inter_purchase_days": 25.0,
        "value_per_day": 1.0,
    }
    assert (
        with_derived_features(input_df).first().asDict()
        == input_df.first().asDict() | expected_derived
    )
    assert resolve_derived("dormancy, is_lapsed") == ("dormancy", "is_lapsed")


@pytest.mark.parametrize(
    ("strategy", "with_target", "kept"),
    [
        ("none", True, ["signal", "copy", "constant", "noise"]),
        ("variance", True, ["signal", "copy", "noise"]),
        ("correlation", True, ["signal", "noise"]),
        ("vif", True, ["signal", "noise"]),
        ("model", True, ["signal", "copy"]),
        ("mutual_info", False, ["signal", "copy", "noise"]),
    ],
)
def test_selection_strategies(strategy, with_target, kept):
    signal, noise = np.random.default_rng(0).normal(size=(2, 120))
    moments = Moments.of(
        np.column_stack(
            [signal, 2 * signal, np.ones(120), noise, 3 * signal][: 4 + with_target]
        )
    )
    selection = select_features(
        ["signal", "copy", "constant", "noise"],
        moments,
        FeatureConfig(selection=strategy),
    )
    assert selection.kept_names == kept
    assert (selection.report()["note"] is None) == with_target


def test_selection_is_never_empty_and_applies_to_unseen_rows(spark):
    assert select_features(
        ["a", "b"], Moments.of(np.ones((5, 2))), FeatureConfig()
    ).kept == (0, 1)
    selection = select_features(
        ["a", "b"], Moments.of(np.array([[1.0, 2.0], [1.0, 3.0]])), FeatureConfig()
    )
    assert selection.apply(
        spark.sql("SELECT array(8D, 9D) AS features")
    ).first().features == [9.0]


def test_preprocessor_applies_supervised_selection(spark, data_dir):
    training_set = TrainingSet(read_customers_with_valid_target(spark, data_dir))
    for strategy in ("mutual_info", "model"):
        names = training_set.preprocessor(
            FeatureConfig(degree=1, selection=strategy, select_k=4)
        ).feature_names
        assert len(names) == 4 and f"log_{AOV}" in names


def terms(customers: pd.DataFrame, degree: int) -> pd.DataFrame:
    complete_df = shop.filter_complete_cases(customers)
    values = brute_force.products(
        np.c_[
            np.log(complete_df[list(NUMERIC_COLUMNS)]), complete_df[["loyalty", "flag"]]
        ],
        degree,
    )
    return pd.DataFrame(
        values,
        complete_df.index,
        [exponent_digits(term, 7) for term in all_terms(7, degree)],
    )


def expected_vif(features_df: pd.DataFrame) -> pd.Series:
    x = np.linalg.qr(
        brute_force.standardise_features(
            features_df.to_numpy(), features_df.to_numpy()
        ),
        mode="r",
    )

    def compute_vif(i: int) -> float:
        predictors = np.delete(x, i, axis=1)
        residual_variance = (
            (x[:, i] - predictors @ np.linalg.lstsq(predictors, x[:, i], 1e-10)[0]) ** 2
        ).sum() / len(features_df)
        return 1 / residual_variance if residual_variance >= 1e-9 else np.inf

    return pd.Series(map(compute_vif, range(x.shape[1])), features_df.columns)
