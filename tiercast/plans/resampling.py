"""Row filtering, train/test split and cross-validation plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tiercast.functions.columns import first_matching_label, id_fold
from tiercast.operators import splits
from tiercast.operators.filtering import KEPT, kept_rows, removal_report, with_outcome
from tiercast.operators.quantiles import summarize
from tiercast.schema import CHURNED, KEY, TARGET
from tiercast.session import materialize
from tiercast.sources.reports import Reports
from tiercast.sources.tables import read_table, read_customers_with_valid_target


def filter_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each row as kept or with its removal reason: duplicate, invalid recency or no positive target.

    Writes the kept rows unchanged, along with the row count for each removal reason.
    """
    reports = Reports(spark, "filter_training_rows", output_dir)
    customers_df = read_table(spark, data_dir, "customer_summary")
    outcomes_df = materialize(
        with_outcome(customers_df, drop_duplicates=True, drop_invalid_recency=True)
    )
    report = removal_report(outcomes_df)
    reports.table("kept_rows", kept_rows(outcomes_df))
    reports.json("removals", report)
    counts = report["removed"] | {KEPT: report["rows_kept"]}
    outcome_count = first_matching_label(
        [col("outcome") == outcome for outcome in counts], [*counts.values(), 0]
    )
    return outcomes_df.select(
        KEY, "outcome", outcome_count.cast("long").alias("outcome_rows")
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split customers 80/20, stratified by value decile so both splits represent the heavy tail."""
    reports = Reports(spark, "stratified_split", output_dir)
    split_df = reports.table(
        "split",
        splits.with_stratified_split(
            read_customers_with_valid_target(spark, data_dir).select(KEY, TARGET)
        ),
    )
    reports.json(
        "sides",
        summarize(split_df, TARGET, ["split"], {"median": 0.5, "q90": 0.9}).collect(),
    )
    return split_df.select(KEY, "stratum", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five folds stratified by value decile (scheme 'value') or churn class (scheme 'class')."""
    value_folds_df = splits.with_target_stratified_folds(
        read_customers_with_valid_target(spark, data_dir).select(KEY, TARGET)
    )
    labels_df = (
        read_table(spark, data_dir, "customer_labels")
        .select(KEY, col(CHURNED).alias("stratum"))
        .dropna()
    )
    class_folds_df = splits.with_folds(labels_df, strata=["stratum"])
    columns = (KEY, "stratum", "fold")
    return value_folds_df.select(lit("value").alias("scheme"), *columns).union(
        class_folds_df.select(lit("class"), *columns)
    )


def repeated_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three independent five-fold assignments and five shuffle splits, for assessing small score differences."""
    customers_df = read_customers_with_valid_target(spark, data_dir).select(KEY)
    columns = ("repeat_no", KEY, "fold")
    repeated_folds_df = splits.repeated_folds(customers_df).select(
        lit("repeated").alias("scheme"), *columns
    )
    return repeated_folds_df.union(
        splits.shuffle_splits(customers_df).select(lit("shuffle"), *columns)
    )


def fold_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the folds assigned by customer id, and report whether their sizes and the heavy tail are balanced."""
    customers_df = read_customers_with_valid_target(spark, data_dir).select(
        KEY, TARGET, id_fold().alias("fold")
    )
    labelled_df = customers_df.join(read_table(spark, data_dir, "customer_labels"), KEY)
    majority_shares_df = splits.majority_shares(labelled_df, CHURNED).drop("val_rows")
    fold_stats_df = splits.with_fold_sizes(splits.value_shares(customers_df)).join(
        majority_shares_df, "fold", "left"
    )
    return fold_stats_df.select(
        "fold",
        "train_rows",
        "val_rows",
        "median_value",
        "top_decile_share",
        "majority_share",
        "sizes_even",
        "tail_balanced",
    )
