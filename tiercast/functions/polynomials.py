"""Polynomial features. A term is a sorted tuple of feature indices: ``(0, 0, 2)`` represents x0 * x0 * x2."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, transform

Term = tuple[int, ...]


def all_terms(num_features: int, degree: int) -> list[Term]:
    """Return all terms of degree 1 to ``degree``, ordered by degree, then by exponent list descending."""
    return [
        term
        for size in range(1, degree + 1)
        for term in combinations_with_replacement(range(num_features), size)
    ]


def term_from_powers(powers: Sequence[int]) -> Term:
    return tuple(index for index, power in enumerate(powers) for _ in range(power))


def exponent_digits(term: Term, num_features: int) -> str:
    """Format a term as one exponent per feature: ``(0, 0, 2)`` with four features is '2010'."""
    return "".join(str(term.count(index)) for index in range(num_features))


def expand_terms(features: Sequence[np.ndarray], terms: Sequence[Term]) -> np.ndarray:
    """Build the design matrix, with one row per sample and one column per term."""
    products = np.ones((len(terms), len(features[0])))
    for product, term in zip(products, terms):
        for index in term:
            product *= features[index]
    return products.T


def terms_column(feature_cols: Sequence[str], terms: Sequence[Term]) -> Column:
    """Evaluate the terms as an array column. Adding zero normalizes -0.0 to 0.0."""
    products = (
        " * ".join(f"`{feature_cols[index]}`" for index in term) + " + 0D"
        for term in terms
    )
    return expr(f"array({', '.join(products)})")


def polynomial_column(
    feature_cols: Sequence[str], weights: Mapping[Term, float]
) -> Column:
    """Evaluate a weighted sum of terms using Horner's method. The empty term is the intercept.

    Whole-stage codegen would put all terms in one method that is too large to JIT-compile and about ten times slower.
    Passing the intercept through a lambda forces separate codegen for the projection, which Spark splits into methods.
    """

    def build_horner_expr(term_weights: Mapping[Term, float]) -> str:
        by_first_factor = defaultdict(dict)
        for term, weight in term_weights.items():
            if term:
                by_first_factor[term[0]][term[1:]] = weight
        nested = [
            f"`{feature_cols[index]}` * ({build_horner_expr(rest)})"
            for index, rest in by_first_factor.items()
        ]
        return " + ".join([f"{float(term_weights.get((), 0.0))!r}D", *nested])

    intercept = transform(lit([float(weights.get((), 0.0))]), lambda value: value)[0]
    return coalesce(intercept, lit(0.0)) + expr(build_horner_expr({**weights, (): 0.0}))
