"""Column names and business constants for the customer table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

KEY = "customer_id"
PURCHASE_COUNT = "total_purchase_count"
AOV = "average_order_value"
DAYS_SINCE_FIRST = "days_since_first_purchase"
DAYS_SINCE_LAST = "days_since_last_purchase"
DIVERSITY = "product_category_diversity"
MEMBERSHIP = "loyalty_program_membership"
TARGET = "estimated_lifetime_value"
CHURNED = "churned"
PREDICTED = "predicted_clv"

NUMERIC_COLUMNS = (PURCHASE_COUNT, AOV, DAYS_SINCE_FIRST, DAYS_SINCE_LAST, DIVERSITY)
INPUT_COLUMNS = (*NUMERIC_COLUMNS, MEMBERSHIP)
DATA_COLUMNS = (*INPUT_COLUMNS, TARGET)

# Known membership levels and the binary column that encodes them.
ENROLLED = "Enrolled"
NOT_ENROLLED = "Not Enrolled"
LOYALTY_LEVELS = ((ENROLLED, 1), (NOT_ENROLLED, 0))
LOYALTY = "loyalty"

# Numeric features are clipped to this lower bound to keep their logarithms finite.
FLOOR = 0.001

# Value tiers in ascending order, and the percentile boundaries between them.
TIER_LABELS = (
    "Standard (bottom 50%)",
    "Growth (50-80%)",
    "High value (80-95%)",
    "VIP (top 5%)",
)
TIER_PERCENTILES = (50, 80, 95)

SEED = 42
FOLDS = 5

# Maximum tree depth supported by Spark ML, used in place of unlimited depth.
MAX_TREE_DEPTH = 30


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns. Missing columns are never imputed."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing the missing columns in sorted order."""
    missing_columns = sorted(set(required_columns) - set(df.columns))
    if missing_columns:
        raise MissingColumnsError(
            f"missing required columns: {', '.join(missing_columns)}"
        )
    return df
