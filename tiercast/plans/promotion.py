"""Model retraining and promotion to serving."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tiercast.config import RunConfig
from tiercast.models.bundle import Bundle, ModelRegistry, read_live_bundle
from tiercast.models.catalog import poly_ridge
from tiercast.models.fitting import fit_one
from tiercast.operators.joins import union_all
from tiercast.operators.metrics import regression_scorecard
from tiercast.operators.splits import with_id_split
from tiercast.plans.candidates import rule_board
from tiercast.plans.preparation import pass_gate, process_splits, with_fills
from tiercast.schema import KEY, PREDICTED, TARGET
from tiercast.session import run_concurrently
from tiercast.sources.reports import Reports, create_report_table
from tiercast.sources.tables import read_customers_with_valid_target
from tiercast.validation.data import OutputChecks


def _compute_scorecards(
    bundles: dict[str, Bundle], customers_df: DataFrame
) -> dict[str, Row]:
    predictions_df = union_all(
        bundle.score(customers_df)
        .select(lit(name), KEY, TARGET, PREDICTED)
        .toDF("model", KEY, "actual", "predicted")
        for name, bundle in bundles.items()
    )
    return {row.model: row for row in regression_scorecard(predictions_df).collect()}


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = RunConfig(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Run data quality checks, retrain, and promote the new model only if it ranks held-out customers better.

    ``registry_dir`` persists bundles across runs; an empty registry is seeded from the live row of
    ``model_bundles``. Every fifth customer id is held out.
    """
    reports = Reports(spark, "retrain_and_promote", output_dir)
    registry = ModelRegistry(spark, registry_dir or reports.path("registry"))
    if (deployed := registry.serving()) is None:
        deployed = read_live_bundle(spark, data_dir)
        registry.promote(registry.store(deployed))

    data = process_splits(
        with_fills(
            with_id_split(read_customers_with_valid_target(spark, data_dir)), config
        ),
        config,
        reports,
    )
    pass_gate(OutputChecks(data).run(spark), config, reports)

    retrained = Bundle.from_fit(
        fit_one(data.training, poly_ridge(config.features)),
        data.train,
        deployed.bundle_id + 1,
    )
    scorecards, heuristic_scorecard = run_concurrently(
        spark,
        lambda: _compute_scorecards(
            {"deployed": deployed, "retrained": retrained}, data.test
        ),
        lambda: rule_board(data.training, "heuristic").first(),
    )
    registry_entry = registry.store(
        retrained.with_scorecard(scorecards["retrained"], heuristic_scorecard)
    )

    serving_name = "deployed"
    old_spearman, new_spearman = (
        scorecards[name].spearman for name in ("deployed", "retrained")
    )
    if (
        old_spearman is not None
        and new_spearman is not None
        and new_spearman > old_spearman
    ):
        registry.promote(registry_entry)
        serving_name = "retrained"
    comparison_rows = [
        {"candidate": name, "serving": name == serving_name, **row.asDict()}
        for name, row in scorecards.items()
    ]
    schema = "candidate string, n bigint, spearman double, decile_mape double, mae_raw double, serving boolean"
    return reports.table(
        "comparison", create_report_table(spark, comparison_rows, schema)
    )
