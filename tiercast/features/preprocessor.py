"""Fitted preprocessing pipeline from raw columns to features: clean, derive, log-transform, expand, scale, select."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tiercast.config import require_choice
from tiercast.features.cleaning import Cleaner, encode_inputs
from tiercast.features.derived import DERIVED_FEATURES, get_buildable_features, derive
from tiercast.features.imputation import (
    get_missing_fill_columns,
    ensure_neighbour_fills,
)
from tiercast.features.selection import FeatureSelection
from tiercast.functions.algebra import OpsBackend, ArrayOps, ColumnOps
from tiercast.functions.polynomials import Term, expand_terms, polynomial_column
from tiercast.operators.blocks import to_arrow, to_numpy
from tiercast.session import ship_package


@dataclass(frozen=True)
class InputTransformer:
    """Cleans, derives and log-transforms columns to produce the inputs for polynomial expansion."""

    cleaner: Cleaner
    derived: tuple[str, ...] = ()
    log: bool = True

    def sources(self) -> dict[str, tuple[str, ...]]:
        """Map each input, in order, to its raw source columns."""
        cleaned = self.cleaner.sources()
        return cleaned | {
            name: DERIVED_FEATURES[name].inputs
            for name in get_buildable_features(self.derived, cleaned)
        }

    def is_flag(self, name: str) -> bool:
        """Return whether an input is binary (always 0 or 1)."""
        return name not in self.cleaner.config.numerics and (
            name not in DERIVED_FEATURES or DERIVED_FEATURES[name].is_flag
        )

    def is_logged(self, name: str) -> bool:
        return self.log and not self.is_flag(name)

    def term_names(self, terms: Sequence[Term]) -> list[str]:
        names = [
            f"log_{name}" if self.is_logged(name) else name for name in self.sources()
        ]
        return ["*".join(names[i] for i in term) for term in terms]

    def unlogged(self, raw: Mapping, ops: OpsBackend = ColumnOps) -> dict:
        cleaned = self.cleaner.clean(raw, ops)
        return cleaned | derive(cleaned, self.derived, ops, self.cleaner.config.floor)

    def values(self, raw: Mapping, ops: OpsBackend = ColumnOps) -> list:
        return [
            ops.log(value) if self.is_logged(name) else value
            for name, value in self.unlogged(raw, ops).items()
        ]


@dataclass(frozen=True, eq=False)
class Preprocessor:
    """Fitted pipeline that computes feature j as ``(product of terms[j] - centre[j]) / spread[j]``."""

    inputs: InputTransformer
    terms: tuple[Term, ...]
    centre: np.ndarray
    spread: np.ndarray
    selection: FeatureSelection | None = None

    @property
    def cleaner(self) -> Cleaner:
        return self.inputs.cleaner

    @property
    def width(self) -> int:
        return len(self.terms)

    @property
    def feature_names(self) -> list[str]:
        return self.inputs.term_names(self.terms)

    def matrix(self, raw: Mapping) -> np.ndarray:
        """Return the feature matrix for a block of encoded rows."""
        features = expand_terms(self.inputs.values(raw, ArrayOps), self.terms)
        features -= self.centre
        features /= self.spread
        return features

    def _with_columns(
        self, df: DataFrame, build_fn: Callable[[dict[str, Column]], dict[str, Column]]
    ) -> DataFrame:
        """Add the columns that ``build_fn`` computes from the encoded inputs of a raw DataFrame."""
        filled_df = ensure_neighbour_fills(self.cleaner, df)
        columns = build_fn(encode_inputs(filled_df, self.cleaner.config))
        return filled_df.withColumns(columns).drop(
            *get_missing_fill_columns(df, self.cleaner.config)
        )

    def with_batch_column(
        self, df: DataFrame, name: str, batch_fn: Callable, result_type: str
    ) -> DataFrame:
        """Add ``batch_fn(features)`` as a column. Only the input columns are sent to Python, in Arrow batches."""
        ship_package(df.sparkSession)

        def build_columns(raw: dict[str, Column]) -> dict[str, Column]:
            names = list(raw)

            def compute_batch(*columns: pa.Array) -> pa.Array:
                return to_arrow(
                    batch_fn(self.matrix(dict(zip(names, map(to_numpy, columns)))))
                )

            return {name: arrow_udf(compute_batch, result_type)(*raw.values())}

        return self._with_columns(df, build_columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` to a raw DataFrame. Other columns pass through; a missing input column raises an error."""
        return self.with_batch_column(df, "features", np.asarray, "array<double>")

    def with_inputs(self, df: DataFrame, until: str = "log") -> DataFrame:
        """Run the pipeline through the 'clean', 'derive' or 'log' step and replace the raw columns with its output."""
        require_choice("step", until, ("clean", "derive", "log"))
        derived = () if until == "clean" else self.inputs.derived
        transformer = InputTransformer(
            self.cleaner, derived, self.inputs.log and until == "log"
        )
        return self._with_columns(
            df, lambda raw: dict(zip(transformer.sources(), transformer.values(raw)))
        )

    def with_weighted_sum(
        self, df: DataFrame, name: str, weights: np.ndarray, intercept: float
    ) -> DataFrame:
        """Add a linear function of the features as a native column expression evaluated entirely in the JVM."""
        coefficients = weights / self.spread
        polynomial = defaultdict(
            float, {(): intercept - float(coefficients @ self.centre)}
        )
        for term, coefficient in zip(self.terms, coefficients):
            polynomial[term] += coefficient
        factor_cols = [
            f"_factor_{position}" for position in range(len(self.inputs.sources()))
        ]
        df = self._with_columns(
            df, lambda raw: dict(zip(factor_cols, self.inputs.values(raw)))
        )
        return df.withColumn(name, polynomial_column(factor_cols, polynomial)).drop(
            *factor_cols
        )

    def report(self) -> dict:
        """Summarise the training statistics and selected features of the fitted pipeline."""
        return {
            "training_rows": self.cleaner.rows,
            "invalid_recency": self.cleaner.invalid_recency,
            "columns": self.cleaner.columns,
            "missing_indicators": self.cleaner.indicated,
            "inputs": list(self.inputs.sources()),
            "selection": self.selection and self.selection.report(),
            "feature_names": self.feature_names,
        }
