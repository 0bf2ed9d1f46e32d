"""Standalone data cleaning jobs: fit a cleaner, apply it to new customers, or run more aggressive variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from tiercast.config import CleaningConfig
from tiercast.features.cleaning import (
    INVALID_RECENCY,
    RULES,
    encode_inputs,
    fit_cleaner,
)
from tiercast.features.derived import DERIVED_FEATURES, with_derived_features
from tiercast.features.imputation import compute_neighbour_fills
from tiercast.features.training_set import TrainingSet
from tiercast.functions.columns import matching_condition_names
from tiercast.models import storage
from tiercast.schema import INPUT_COLUMNS, KEY, LOYALTY, NUMERIC_COLUMNS
from tiercast.sources.reports import Reports, create_report_table
from tiercast.sources.tables import (
    read_table,
    snapshots,
    read_customers_with_valid_target,
)

AGGRESSIVE_CLEANING = CleaningConfig(
    recency_policy="clip",
    quality_flags=True,
    numeric_fill="mean",
    outlier_quantiles=(0.001, 0.999),
)


def fit_cleaning_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each input's imputation value and clip bounds from the training data, and report quality issues."""
    reports = Reports(spark, "fit_cleaning_statistics", output_dir)
    cleaner = fit_cleaner(read_customers_with_valid_target(spark, data_dir))
    storage.save(spark, reports.path("cleaner.json"), cleaner)
    reports.json("quality_report", cleaner)
    return create_report_table(
        spark,
        [
            (
                name,
                stats.missing,
                name in cleaner.indicated,
                stats.non_positive,
                stats.fill,
            )
            + (
                stats.raw_low,
                stats.raw_high,
                stats.low,
                stats.high,
                cleaner.invalid_recency,
            )
            for name, stats in cleaner.columns.items()
        ],
        "column_name string, missing bigint, has_indicator boolean, non_positive bigint, fill double, "
        "raw_low double, raw_high double, low double, high double, invalid_recency bigint",
    )


def clean_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every scoring snapshot using the training statistics, and report imputed and clipped values."""
    rows = snapshots(spark, data_dir, *INPUT_COLUMNS)
    cleaner = fit_cleaner(read_customers_with_valid_target(spark, data_dir))
    raw = encode_inputs(rows, cleaner.config)
    cleaned = cleaner.clean(raw)
    outlier_flags = cleaner.outside_bounds(cleaner.filled(raw))
    return rows.select(
        "snapshot_id",
        *[cleaned[name].alias(name) for name in NUMERIC_COLUMNS],
        *[cleaned[name].cast("int").alias(name) for name in (LOYALTY, INVALID_RECENCY)],
        sum((flag.cast("int") for flag in outlier_flags.values()), lit(0)).alias(
            "clipped_values"
        ),
        matching_condition_names(
            {name: raw[name].isNull() for name in cleaner.indicated}
        ).alias("missing_indicators"),
    )


def repair_and_winsorize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean aggressively: clip invalid recency, flag anomalous counts, impute with means and winsorize outliers."""
    rows = read_table(spark, data_dir, "customer_summary")
    cleaner = fit_cleaner(rows, AGGRESSIVE_CLEANING)
    raw = encode_inputs(rows, AGGRESSIVE_CLEANING)
    cleaned = cleaner.clean(raw)
    outlier_flags = cleaner.outside_bounds(cleaner.filled(raw))
    counts = rows.agg(
        count("*"),
        *[count_if(flag).alias(name) for name, flag in outlier_flags.items()],
    ).first()
    report = {
        name: {"bounds": bounds, "out_of_range": counts[name]}
        for name, bounds in cleaner.bounds.items()
    }
    Reports(spark, "repair_and_winsorize", output_dir).json("outliers", report)
    return rows.select(
        KEY,
        *[cleaned[name].alias(name) for name in NUMERIC_COLUMNS],
        *[cleaned[rule].cast("boolean").alias(rule) for rule in RULES],
        matching_condition_names(outlier_flags).alias("outlier_columns"),
    )


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing numeric value with the mean over the five nearest customers that have a value."""
    customers = read_table(spark, data_dir, "customer_summary")
    return compute_neighbour_fills(customers, customers)


def transform_new_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessing pipeline on the training table, save and reload it, then apply it to every snapshot."""
    rows = snapshots(spark, data_dir, *INPUT_COLUMNS)
    path = Reports(spark, "transform_new_customers", output_dir).path(
        "preprocessor.json"
    )
    preprocessor = TrainingSet(
        read_customers_with_valid_target(spark, data_dir)
    ).preprocessor()
    return (
        storage.save_and_reload(spark, path, preprocessor)
        .transform(rows)
        .select("snapshot_id", "features")
    )


def add_derived_features(
    spark: SparkSession, data_dir: str, features: str | list[str] = "all"
) -> DataFrame:
    """Add engineered behavioural features, such as spend rate, dormancy and lapse, for every customer.

    ``features`` is a list of feature names or one of the presets ``none``, ``default``, ``independent`` or ``all``.
    """
    rows = read_table(spark, data_dir, "customer_summary")
    cleaner = fit_cleaner(rows)
    imputed = cleaner.filled(encode_inputs(rows, cleaner.config))
    enriched = with_derived_features(
        rows.select(KEY, *[imputed[name].alias(name) for name in NUMERIC_COLUMNS]),
        features,
    )
    return enriched.select(
        KEY, *[name for name in enriched.columns if name in DERIVED_FEATURES]
    )
