"""Customer scoring with a deployed model bundle. Each row's prediction and tier are independent of other rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
)

from tiercast.config import CleaningConfig
from tiercast.features.cleaning import neighbour_fill_names
from tiercast.features.imputation import ensure_neighbour_fills
from tiercast.features.training_set import TrainingSet
from tiercast.models import storage
from tiercast.models.bundle import Bundle, read_live_bundle, read_bundle
from tiercast.models.catalog import poly_ridge
from tiercast.models.fitting import fit_one
from tiercast.operators.joins import latest_per_key
from tiercast.operators.score_report import summarize_scores, get_top_scored_rows
from tiercast.schema import KEY, PREDICTED, TARGET, require_columns
from tiercast.session import run_concurrently, materialize
from tiercast.sources import csv_files
from tiercast.sources.arrivals import iter_pending_increments
from tiercast.sources.files import Journal
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.reports import Reports
from tiercast.sources.tables import read_table, read_customers_with_valid_target

DEFAULT_TOP_N = 10

_PARSING_COLUMNS = ("status", "missing_columns", "reason", "line_text")
_SNAPSHOT_ORDER = ("extracted_at", "snapshot_id")


def scored_snapshots(
    spark: SparkSession, data_dir: str, bundle: Bundle, *extra_columns: str
) -> DataFrame:
    """Return deduplicated snapshots with ``batch_date``, any ``extra_columns`` and ``predicted_clv``.

    Scoring runs before deduplication so that the shuffle carries one prediction instead of six input columns.
    """
    scored_df = bundle.score(read_table(spark, data_dir, "scoring_batches"))
    return scored_df.select(
        "snapshot_id", "batch_date", *extra_columns, PREDICTED
    ).distinct()


def score_table(
    spark: SparkSession,
    input_path: str,
    bundle_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a Parquet table with any column order, and write all its columns plus ``predicted_clv`` and ``tier``."""
    scored_df = read_bundle(spark, bundle_path).score(spark.read.parquet(input_path))
    return Reports(spark, "score_customers", output_dir).table(
        "scored_customers", scored_df
    )


def score_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every extracted row with the live bundle and assign tiers using the thresholds fixed at training time."""
    scored_df = score_table(
        spark,
        f"{data_dir}/scoring_batches.parquet",
        f"{data_dir}/model_bundles.parquet",
        output_dir,
    )
    return scored_df.select(
        "snapshot_id", KEY, "batch_date", "campaign", "note", PREDICTED, "tier"
    )


def score_with_neighbour_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a bundle with KNN imputation from the training set, then score using only the reloaded bundle.

    ``filled_values`` lists the values imputed for each snapshot's missing numeric features.
    """
    writer = Reports(spark, "score_with_neighbour_fill", output_dir)
    train_df = read_customers_with_valid_target(spark, data_dir)
    cleaning_config = CleaningConfig(numeric_fill="knn")
    fitted_bundle = Bundle.from_fit(
        fit_one(TrainingSet(train_df, TARGET, cleaning_config), poly_ridge()), train_df
    )
    bundle = storage.save_and_reload(spark, writer.path("bundle.json"), fitted_bundle)

    imputed_df = ensure_neighbour_fills(
        bundle.cleaner, read_table(spark, data_dir, "scoring_batches").distinct()
    )
    fill_columns = neighbour_fill_names(cleaning_config)
    scored_df = (
        bundle.score(imputed_df)
        .withColumn("filled_values", array_compact(array(*fill_columns)))
        .drop(*fill_columns)
    )
    return writer.table("scored_customers", scored_df).select(
        "snapshot_id", "filled_values", PREDICTED, "tier"
    )


def report_scores(
    scored_df: DataFrame, bundle: Bundle, writer: Reports, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Write a scored table's summary and its top ``places`` rows by predicted value, and return the summary."""
    writer.table(
        "top_customers",
        get_top_scored_rows(scored_df, places, ties=bundle.input_columns),
    )
    return writer.table("report", summarize_scores(scored_df, bundle.tier_labels))


def _score_records(lines_df: DataFrame, bundle: Bundle, writer: Reports) -> DataFrame:
    """Return every line with its status. Scored rows have inputs, prediction, tier and other columns in ``carried``.

    Scored rows are written as CSV; bad rows and rejected files are written to separate tables.
    """
    known_columns = (KEY, "remark")
    headers = csv_files.parse_headers(lines_df, bundle.input_columns, known_columns)
    scored_df = bundle.score(
        csv_files.parse_records(lines_df, headers, bundle.input_columns)
    )
    reserved_columns = (
        "file_name",
        "line_no",
        *bundle.input_columns,
        *known_columns,
        PREDICTED,
        "tier",
        "place",
    )
    passthrough_columns = {
        name: csv_files.get_field(name) for name in known_columns
    } | csv_files.extra_columns(headers, reserved_columns)
    passthrough_struct = struct(
        [
            nullif(text, lit("")).alias(name)
            for name, text in passthrough_columns.items()
        ]
    )

    is_valid = col("status") == csv_files.OK
    output_columns = {
        PREDICTED: col(PREDICTED),
        "tier": col("tier"),
        "carried": passthrough_struct,
    }
    masked_df = scored_df.withColumns(
        {name: when(is_valid, value) for name, value in output_columns.items()}
    )
    records_df = materialize(masked_df.drop(*csv_files.LAYOUT_COLUMNS))
    run_concurrently(
        writer.spark,
        lambda: writer.csv(
            "scored_customers", _to_output_columns(records_df.where(is_valid))
        ),
        lambda: writer.table("bad_rows", csv_files.bad_rows(records_df)),
        lambda: writer.table("rejected_files", csv_files.rejected_files(headers)),
    )
    return records_df


def _to_output_columns(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        *records_df.drop(*_PARSING_COLUMNS, "carried").columns, "carried.*"
    )


def score_lines(lines_df: DataFrame, bundle: Bundle, writer: Reports) -> DataFrame:
    """Score CSV lines. The written output preserves the name and values of every column from every file."""
    customer_ref = col("carried")[KEY].alias("customer_ref")
    records_df = _score_records(lines_df, bundle, writer)
    return records_df.select(
        "file_name",
        "line_no",
        "status",
        customer_ref,
        "carried.remark",
        PREDICTED,
        "tier",
    )


def score_and_report_lines(
    lines_df: DataFrame, bundle: Bundle, writer: Reports, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Score CSV lines, then write and return a per-file report that includes files with no scored rows."""
    records_df = _score_records(lines_df, bundle, writer)
    top_rows_df = writer.table(
        "top_customers",
        _to_output_columns(
            get_top_scored_rows(records_df, places, ["file_name"], ["line_no"])
        ),
    )
    ranked_rows = sort_array(collect_list(struct("place", "line_no", PREDICTED)))
    top_by_file_df = top_rows_df.groupBy("file_name").agg(
        ranked_rows["line_no"], ranked_rows[PREDICTED]
    )
    top_by_file_df = top_by_file_df.toDF("file_name", "top_lines", "top_values")
    summary_df = summarize_scores(records_df, bundle.tier_labels, ["file_name"])
    report_df = (
        lines_df.select("file_name")
        .distinct()
        .join(summary_df, "file_name", "left")
        .join(top_by_file_df, "file_name", "left")
    )
    tier_zeros = [0] * len(bundle.tier_labels)
    defaults = {
        "customers": 0,
        "unscored": 0,
        "total_predicted": 0,
        "top_lines": [],
        "top_values": [],
    }
    defaults |= {"tier_customers": tier_zeros, "tier_value_shares": tier_zeros}
    filled_df = report_df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )
    return writer.table("report", filled_df)


def scored_file_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Score each uploaded file and report its predicted value overall, by tier, and for its top customers."""
    writer = Reports(spark, "scored_file_report", output_dir)
    return score_and_report_lines(
        read_table(spark, data_dir, "upload_lines"),
        read_live_bundle(spark, data_dir),
        writer,
        places,
    )


def score_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score uploaded CSV files. Missing values are imputed, but a file missing an input column is rejected."""
    writer = Reports(spark, "score_customer_files", output_dir)
    return score_lines(
        read_table(spark, data_dir, "upload_lines"),
        read_live_bundle(spark, data_dir),
        writer,
    )


def upsert_scores(
    increments: Iterable[DataFrame], bundle: Bundle, table: KeyedTable
) -> None:
    """Score each increment and upsert it into the current values table.

    The latest snapshot per customer is kept, so late or replayed increments are safe. An increment missing a required
    column fails before it modifies the table.
    """
    snapshot_columns = (KEY, *_SNAPSHOT_ORDER, "batch_date")
    for increment_df in increments:
        valid_df = require_columns(
            increment_df, (*snapshot_columns, *bundle.input_columns)
        ).where(col(KEY).isNotNull())
        scored_df = bundle.score(valid_df).select(
            *snapshot_columns,
            PREDICTED,
            "tier",
            lit(bundle.bundle_id).cast("long").alias("bundle_id"),
        )
        table.upsert(latest_per_key(scored_df, [KEY], _SNAPSHOT_ORDER))


def current_values(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, [KEY], _SNAPSHOT_ORDER)


def nightly_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, parts: int = 3
) -> DataFrame:
    """Maintain a table of each customer's current value and tier by upserting extracts in arrival order.

    A rerun with the same ``output_dir``, including after an interruption, scores only the pending increments.
    """
    writer = Reports(spark, "nightly_score_upsert", output_dir)
    table = current_values(spark, writer.path("current_values"))
    journal = Journal(spark, writer.path("delivered"))
    increments = iter_pending_increments(
        read_table(spark, data_dir, "scoring_batches"), parts, journal
    )
    upsert_scores(increments, read_live_bundle(spark, data_dir), table)
    return table.read().select(
        KEY, "snapshot_id", "batch_date", PREDICTED, "tier", "bundle_id"
    )


def batch_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each nightly batch's customer count and predicted value by tier, including empty tiers."""
    bundle = read_live_bundle(spark, data_dir)
    scored_df = scored_snapshots(spark, data_dir, bundle).withColumn(
        "tier_no", bundle.tier_number()
    )

    def build_tier_summary(tier_no: int, label: str):
        in_tier = col("tier_no") == tier_no
        tier_total = F.sum(when(in_tier, col(PREDICTED)).otherwise(0.0))
        return struct(
            lit(tier_no).alias("tier_no"),
            lit(label).alias("tier"),
            count_if(in_tier).alias("customers"),
            tier_total.alias("total_predicted"),
            (count_if(in_tier) / count("*")).alias("customer_share"),
            try_divide(tier_total, F.sum(PREDICTED)).alias("value_share"),
        )

    tier_summaries = array(
        *[
            build_tier_summary(tier_no, label)
            for tier_no, label in enumerate(bundle.tier_labels, 1)
        ]
    )
    return (
        scored_df.groupBy("batch_date")
        .agg(tier_summaries.alias("tiers"))
        .select("batch_date", inline("tiers"))
    )


def top_customers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` snapshots by predicted value in each batch."""
    bundle = read_live_bundle(spark, data_dir)
    top_rows_df = get_top_scored_rows(
        scored_snapshots(spark, data_dir, bundle, KEY),
        places,
        ["batch_date"],
        ["snapshot_id"],
    )
    return top_rows_df.select(
        "batch_date",
        "place",
        "snapshot_id",
        KEY,
        PREDICTED,
        bundle.tier().alias("tier"),
    )
