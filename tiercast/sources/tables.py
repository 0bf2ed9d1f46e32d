"""Input table schemas and readers for the base datasets used by jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tiercast.functions.columns import all_of, is_finite, is_positive, loyalty
from tiercast.operators.joins import latest_per_key
from tiercast.schema import (
    CHURNED,
    INPUT_COLUMNS,
    KEY,
    LOYALTY,
    MEMBERSHIP,
    NUMERIC_COLUMNS,
    TARGET,
    require_columns,
)

_INPUT_FIELDS = (
    ", ".join(f"{name} double" for name in NUMERIC_COLUMNS) + f", {MEMBERSHIP} string"
)

# Required columns for each table. Timestamps are UTC, stored without a time zone.
SCHEMAS = {
    "customer_summary": f"customer_id bigint, {_INPUT_FIELDS}, {TARGET} double",
    "customer_labels": "customer_id bigint, churned int, segment string",
    "scoring_batches": (
        "snapshot_id bigint, customer_id bigint, batch_date date, extracted_at timestamp_ntz, "
        f"arrived_at timestamp_ntz, {_INPUT_FIELDS}"
    ),
    "realized_values": "report_id bigint, snapshot_id bigint, observed_at timestamp_ntz, actual_value double",
    "upload_lines": "file_name string, line_no int, line_text string",
    "purchase_lines": (
        "line_id bigint, order_id bigint, customer_id bigint, product_id bigint, booked_at timestamp_ntz, "
        "arrived_at timestamp_ntz, amount decimal(12,2)"
    ),
    "loyalty_events": "event_id bigint, customer_id bigint, changed_at timestamp_ntz, membership string",
    "product_catalog": "product_id bigint, category string",
    "value_predictions": (
        "customer_id bigint, model string, fold int, actual double, predicted double, predicted_log double"
    ),
    "class_predictions": "customer_id bigint, model string, actual int, predicted int, probability double",
    "model_catalog": "model string, kind string, complexity int, fit_seconds double",
    "model_bundles": "bundle_id bigint",
}


def get_declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, raising an error that lists any missing columns. Extra columns are kept."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"),
        get_declared_schema(table).names,
    )


def read_customers_with_valid_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers with a finite, positive target, as required to train a value model."""
    return read_table(spark, data_dir, "customer_summary").where(is_positive(TARGET))


def read_customers_with_valid_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers whose five numeric columns are finite and positive, so they can be log-transformed directly."""
    return read_table(spark, data_dir, "customer_summary").where(
        all_of(map(is_positive, NUMERIC_COLUMNS))
    )


def read_encoded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers with valid numeric columns and a known membership, which is encoded as ``loyalty``."""
    return (
        read_customers_with_valid_numerics(spark, data_dir)
        .withColumn(LOYALTY, loyalty())
        .where(col(LOYALTY).isNotNull())
    )


def read_complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers whose inputs and target are all valid and need no cleaning."""
    return read_encoded_customers(spark, data_dir).where(is_positive(TARGET))


def read_churn_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer inputs joined to their 0/1 churn label. Customer value is excluded because it is not a feature."""
    labels = read_table(spark, data_dir, "customer_labels").where(
        col(CHURNED).isin(0, 1)
    )
    return (
        read_table(spark, data_dir, "customer_summary")
        .select(KEY, *INPUT_COLUMNS)
        .join(labels.select(KEY, CHURNED), KEY)
    )


def snapshots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated scoring snapshots.

    Only ``snapshot_id`` and ``columns`` are read and shuffled, since duplicates have identical values in all of them.
    """
    return (
        read_table(spark, data_dir, "scoring_batches")
        .select("snapshot_id", *columns)
        .distinct()
    )


def read_latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest finite ``actual_value`` reported for each snapshot."""
    outcomes = read_table(spark, data_dir, "realized_values").where(
        is_finite("actual_value")
    )
    return latest_per_key(
        outcomes, ["snapshot_id"], ["observed_at", "report_id"]
    ).select("snapshot_id", "actual_value")


def read_logged_predictions(
    spark: SparkSession, data_dir: str, prediction_col: str = "predicted"
) -> DataFrame:
    """Read deduplicated logged predictions where both ``actual`` and ``prediction_col`` are finite."""
    valid_df = read_table(spark, data_dir, "value_predictions").where(
        is_finite("actual") & is_finite(prediction_col)
    )
    return valid_df.select("model", KEY, "fold", "actual", prediction_col).distinct()
