"""The tables of a small, deliberately dirty shop. All customers here are made up for the tests."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tiercast.schema import (
    AOV,
    PURCHASE_COUNT,
    DIVERSITY,
    DAYS_SINCE_FIRST,
    KEY,
    DAYS_SINCE_LAST,
    LOYALTY_LEVELS,
    MEMBERSHIP,
    NUMERIC_COLUMNS,
    TARGET,
)

# Log-scale means of the five numeric features for each of the four customer segments.
_SEGMENT_LOG_MEANS = np.log(
    [
        [1, 45, 350, 130, 0.1],
        [40, 70, 800, 12, 0.5],
        [3, 240, 500, 60, 0.25],
        [2, 60, 30, 15, 0.12],
    ]
)

# Per event table: the primary key columns, the column to skew (one hot value in a third of the rows), and the
# nullable columns.
_EVENT_TABLE_SPECS = {
    "purchase_lines": (["line_id"], KEY, [KEY, "product_id", "booked_at", "amount"]),
    "loyalty_events": (["event_id"], KEY, ["membership"]),
    "scoring_batches": (
        ["snapshot_id"],
        KEY,
        [KEY, *NUMERIC_COLUMNS, MEMBERSHIP, "note"],
    ),
    "realized_values": (["report_id"], "snapshot_id", ["actual_value"]),
    "value_predictions": (
        [KEY, "model"],
        "actual",
        ["actual", "predicted", "predicted_log"],
    ),
    "class_predictions": (
        [KEY, "model"],
        "probability",
        ["actual", "predicted", "probability"],
    ),
}


def make_customers(count: int = 2800, seed: int = 7) -> pd.DataFrame:
    """Generate customers whose target is a smooth function of their numeric features, then inject edge cases."""
    rng = np.random.default_rng(seed)
    segment_ids = rng.choice(len(_SEGMENT_LOG_MEANS), count, p=[0.4, 0.25, 0.2, 0.15])
    log_features = _SEGMENT_LOG_MEANS[segment_ids] + rng.normal(size=(count, 5)) * [
        0.6,
        0.25,
        0.35,
        0.45,
        0.25,
    ]
    df = pd.DataFrame(np.exp(log_features).round(3), columns=NUMERIC_COLUMNS)
    df.insert(0, KEY, rng.permutation(np.arange(-40, 4 * count))[:count])
    df[MEMBERSHIP] = np.where(
        rng.random(count) < 0.3 + 0.3 * (segment_ids == 1), "Enrolled", "Not Enrolled"
    )
    log_value = (
        3
        + log_features @ [0.2, 0.85, 0, -0.3, 0.05]
        + 0.05 * log_features[:, 0] ** 2
        + rng.normal(0, 0.05, count)
    )
    df[TARGET] = np.maximum(np.exp(log_value), 80).round(2)
    churn_logit = 2.2 * (log_features[:, 3] - 4.6) - 0.6 * log_features[:, 0]
    df["churned"] = pd.array(
        rng.random(count) < 1 / (1 + np.exp(-churn_logit)), "Int32"
    )
    df["segment"] = np.array(["general", "frequent", "big basket", "welcome"], object)[
        segment_ids
    ]

    def sample_mask(fraction: float) -> np.ndarray:
        return rng.random(count) < fraction

    for column, value, fraction in [
        (AOV, np.nan, 0.02),
        (AOV, np.inf, 0.002),
        (DIVERSITY, np.nan, 0.03),
        (DIVERSITY, 0.0, 0.003),
        (PURCHASE_COUNT, -2.0, 0.003),
        (DAYS_SINCE_FIRST, -np.inf, 0.004),
        (DAYS_SINCE_LAST, 0.0, 0.003),
        (TARGET, np.nan, 0.005),
        (TARGET, 0.0, 0.005),
        (TARGET, -12.5, 0.003),
        (MEMBERSHIP, None, 0.01),
        (MEMBERSHIP, "enrolled ", 0.005),
        ("churned", None, 0.02),
        ("segment", None, 0.03),
        ("segment", "General", 0.01),
    ]:
        df.loc[sample_mask(fraction), column] = value
    data_columns = [*NUMERIC_COLUMNS, MEMBERSHIP, TARGET]
    df.loc[100:139, data_columns] = [
        1.2,
        44.0,
        340.0,
        120.0,
        0.1,
        "Not Enrolled",
        110.0,
    ]
    df.loc[140, list(NUMERIC_COLUMNS)] = np.nan
    df.loc[141, [*NUMERIC_COLUMNS, TARGET, "segment"]] = [
        400.0,
        900.0,
        9.0,
        300.0,
        0.9,
        np.nan,
        "house",
    ]
    return df


def _inject_skew_and_dirty_rows(
    table: pa.Table,
    key_columns: list[str],
    skew_column: str,
    nullable_columns: list[str],
) -> pa.Table:
    """Inject a hot value, nulls and duplicate rows into an event table, and randomize the row order."""
    rng = np.random.default_rng(3)
    table = table.filter(~table.select(key_columns).to_pandas().duplicated().to_numpy())

    def replace_random_values(
        source: pa.Table, name: str, fraction: float, value
    ) -> pa.Table:
        column = pc.if_else(rng.random(len(source)) < fraction, value, source[name])
        return source.set_column(source.column_names.index(name), name, column)

    table = replace_random_values(
        table, skew_column, 1 / 3, table[skew_column].drop_null()[0]
    )
    for name in nullable_columns:
        table = replace_random_values(table, name, 0.02, None)
    return table.take(rng.permutation(np.r_[: len(table), : len(table) : 15]))


def write_tables(output_dir: Path, sample_dir: Path) -> str:
    customers_df = make_customers()
    customers_df.drop(columns=["churned", "segment"]).to_parquet(
        output_dir / "customer_summary.parquet", index=False
    )
    labels_df = customers_df[[KEY, "churned", "segment"]].iloc[20:].copy()
    labels_df.iloc[:5, 0] += 10**9
    labels_df.to_parquet(output_dir / "customer_labels.parquet", index=False)
    for name in (
        *_EVENT_TABLE_SPECS,
        "upload_lines",
        "product_catalog",
        "model_catalog",
        "model_bundles",
    ):
        table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            (
                _inject_skew_and_dirty_rows(table, *_EVENT_TABLE_SPECS[name])
                if name in _EVENT_TABLE_SPECS
                else table
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def add_encoded_columns(df: pd.DataFrame) -> pd.DataFrame:
    df = df.replace([np.inf, -np.inf], np.nan)
    return df.assign(
        loyalty=df[MEMBERSHIP].map(dict(LOYALTY_LEVELS)),
        flag=(df[DAYS_SINCE_LAST] > df[DAYS_SINCE_FIRST]) * 1.0,
    )


def read_customers(data_dir: str) -> pd.DataFrame:
    """Read all customers with their labels and fold, indexed by ID, with NaN for missing values."""
    customers_df = add_encoded_columns(
        pd.read_parquet(f"{data_dir}/customer_summary.parquet")
    )
    labels_df = pd.read_parquet(f"{data_dir}/customer_labels.parquet").astype(
        {"churned": float}
    )
    return (
        customers_df.merge(labels_df, how="left")
        .assign(fold=lambda df: df[KEY] % 5)
        .set_index(KEY)
        .sort_index()
    )


def filter_valid_target(df: pd.DataFrame) -> pd.DataFrame:
    return df[df[TARGET] > 0]


def filter_valid_numerics(df: pd.DataFrame) -> pd.DataFrame:
    return df[(df[list(NUMERIC_COLUMNS)] > 0).all(axis=1)]


def filter_complete_cases(df: pd.DataFrame) -> pd.DataFrame:
    return filter_valid_target(filter_valid_numerics(df)).dropna(subset="loyalty")


def labelled(df: pd.DataFrame) -> pd.DataFrame:
    return df[df["churned"].isin([0, 1])]
