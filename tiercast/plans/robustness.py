"""Robustness checks for the deployed scorer against input variations expected in production."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from tiercast.functions.columns import finite_or_null, holds, seeded_hash
from tiercast.models import storage
from tiercast.models.bundle import Bundle, read_live_bundle
from tiercast.schema import (
    PURCHASE_COUNT,
    INPUT_COLUMNS,
    MEMBERSHIP,
    NUMERIC_COLUMNS,
    PREDICTED,
    SEED,
    MissingColumnsError,
)
from tiercast.session import run_concurrently, materialize
from tiercast.sources.reports import Reports, create_report_table
from tiercast.sources.tables import snapshots

_ROW_KEY = "snapshot_id"
_TOLERANCE = 1e-9


def _check_predictions(
    scored: Callable[[], DataFrame], expected: Callable[[], DataFrame] | None = None
) -> tuple:
    """Check that all predictions are finite and, if ``expected`` is given, match it within tolerance.

    Returns the count and mean of the finite predictions, whether the check passed, and ``None`` for the detail.
    """
    predictions_df = scored().select(_ROW_KEY, finite_or_null(PREDICTED).alias("found"))
    is_valid = col("found").isNotNull()
    if expected:
        predictions_df = predictions_df.join(
            expected().select(_ROW_KEY, PREDICTED), _ROW_KEY, "full"
        )
        is_valid = holds(
            F.abs(col("found") - col(PREDICTED)) <= _TOLERANCE * F.abs(PREDICTED)
        )
    return (
        *predictions_df.agg(
            count("found"), avg("found"), count_if(~is_valid) == 0
        ).first(),
        None,
    )


def _check_input_rejected(bundle: Bundle, rows: DataFrame, column: str) -> tuple:
    try:
        bundle.score(rows.drop(column))
    except MissingColumnsError as error:
        return 0, None, column in str(error), str(error)
    return 0, None, False, "the scorer accepted the input"


def _run_check(variant: str, test: Callable[[], tuple]) -> tuple:
    try:
        return variant, *test()
    except Exception as error:
        return variant, 0, None, False, repr(error)


def transform_robustness_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore all snapshots with different layouts and dirty values, returning one row per variant.

    Layout changes and reloading the bundle must not affect predictions, dirty values must yield finite predictions,
    an extreme purchase count must score the same as the upper clip bound, and a missing column must raise an error
    that names it. A failing variant does not stop the others.
    """
    reports = Reports(spark, "transform_robustness_checks", output_dir)
    bundle = read_live_bundle(spark, data_dir)
    snapshots_df = materialize(snapshots(spark, data_dir, *INPUT_COLUMNS))
    baseline_df = materialize(bundle.score(snapshots_df).select(_ROW_KEY, PREDICTED))

    def make_invariance_check(scored: Callable[[], DataFrame]) -> Callable[[], tuple]:
        return partial(_check_predictions, scored, lambda: baseline_df)

    def make_scorer(overrides: dict[str, Column]) -> Callable[[], DataFrame]:
        return lambda: bundle.score(snapshots_df.withColumns(overrides))

    def make_count_scorer(purchase_count: float) -> Callable[[], DataFrame]:
        return make_scorer({PURCHASE_COUNT: lit(purchase_count)})

    def score_reordered() -> DataFrame:
        return bundle.score(
            materialize(
                snapshots_df.select(snapshots_df.columns[::-1]).orderBy(
                    seeded_hash(SEED, _ROW_KEY)
                )
            )
        )

    def score_with_reloaded_bundle() -> DataFrame:
        return storage.save_and_reload(
            spark, reports.path("bundle.json"), bundle
        ).score(snapshots_df)

    score_at_upper_bound = make_count_scorer(
        bundle.cleaner.columns[PURCHASE_COUNT].high
    )
    variants = {
        "original": make_invariance_check(lambda: bundle.score(snapshots_df)),
        "reordered": make_invariance_check(score_reordered),
        "extra_columns": make_invariance_check(
            make_scorer({"channel": lit("web"), "noise": seeded_hash(SEED, _ROW_KEY)})
        ),
        "reloaded": make_invariance_check(score_with_reloaded_bundle),
        "unseen_level": partial(
            _check_predictions, make_scorer({MEMBERSHIP: lit("Platinum")})
        ),
        "missing_values": partial(
            _check_predictions,
            make_scorer(dict.fromkeys(NUMERIC_COLUMNS, lit(None).cast("double"))),
        ),
        "zero_count": partial(_check_predictions, make_count_scorer(0.0)),
        "negative_count": partial(_check_predictions, make_count_scorer(-5.0)),
        "absurd_count": partial(
            _check_predictions, make_count_scorer(1e9), score_at_upper_bound
        ),
        "count_at_bound": partial(_check_predictions, score_at_upper_bound),
        "absent_column": partial(
            _check_input_rejected, bundle, snapshots_df, PURCHASE_COUNT
        ),
    }
    results = run_concurrently(
        spark, *[partial(_run_check, *variant) for variant in variants.items()]
    )
    schema = "variant string, finite_rows bigint, mean_predicted double, passed boolean, detail string"
    checks_df = create_report_table(spark, results, schema)
    reports.json("robustness_report", checks_df.collect())
    return checks_df.drop("detail")
