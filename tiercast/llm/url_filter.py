"""URL filtering by explicit rules, falling back to the host's empirical-Bayes reputation when no rule matches.

A host's share of good pages has a beta prior centered on that of its registered domain, a domain's on its suffix's,
and a suffix's on the corpus's. The strength of each prior is estimated from the labels. A host with many labelled
pages is therefore scored on its own labels, while one with few or none is shrunk toward its parent's estimate.

Everything here is a DataFrame expression; only a few sums per level are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    when,
)

from tiercast.llm.addresses import (
    host_name,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from tiercast.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from tiercast.llm.joins import join_broadcast_or_salted
from tiercast.session import materialize_as_parquet

# Prior strength as a pseudo-count of labelled pages: its bounds, and the default when it can't be estimated.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*cases, lit(None).cast("struct<rule string, verdict string>"))


def prior_strength(level: DataFrame) -> float:
    """Estimate the beta prior's alpha plus beta from the overdispersion of siblings' shares relative to a binomial."""
    labelled = col("labelled")
    share = F.sum("good") / F.sum(labelled)
    variance = share * (1 - share)
    degrees_of_freedom = count("*") - 1
    sum_of_squares = F.sum(col("good") ** 2 / labelled) - F.sum("good") * share
    by_parent = level.where(labelled > 0).groupBy("parent")
    moments = by_parent.agg(
        (sum_of_squares - variance * degrees_of_freedom).alias("excess"),
        (
            variance
            * (
                F.sum(labelled)
                - F.sum(labelled**2) / F.sum(labelled)
                - degrees_of_freedom
            )
        ).alias("most"),
    )
    excess, max_excess = moments.agg(F.sum("excess"), F.sum("most")).first()
    if (max_excess or 0) < 1e-9:
        return _DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
        if excess > 0
        else _MAX_STRENGTH
    )


def _label_weight(strength: float) -> Column:
    """Return a child's per-label weight in its parent. It decreases with label count, so no host dominates a domain."""
    return (strength + 1) / (col("labelled") + strength)


def _aggregate_by_parent(level: DataFrame, strength: float) -> DataFrame:
    sums = [
        F.sum(_label_weight(strength) * col(name)).alias(name)
        for name in ("labelled", "good")
    ]
    return level.groupBy(col("parent").alias("name")).agg(*sums)


def _posteriors(level: DataFrame, strength: float, parents: DataFrame) -> DataFrame:
    """Compute each child's ``alpha`` and ``total`` (alpha plus beta), using a leave-one-out prior from its parent."""
    joined = join_broadcast_or_salted(
        level, parents.select(col("name").alias("parent"), "alpha", "total"), "parent"
    )
    prior_alpha = col("alpha") - _label_weight(strength) * col("good")
    prior_total = col("total") - _label_weight(strength) * col("labelled")
    prior_weight = strength / (strength + prior_total + 1)
    alpha = prior_weight * prior_alpha + col("good")
    total = prior_weight * prior_total + col("labelled")
    return materialize_as_parquet(
        joined.select("name", "labelled", alpha.alias("alpha"), total.alias("total"))
    )


def host_reputation(
    pages: DataFrame, outcomes: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute the posterior share of good pages for every host ``name`` in either table's ``url`` column.

    ``outcomes`` has a boolean ``good`` column; null means unlabelled, and duplicate rows are all counted. Returns
    ``host_labels``, the mean ``reputation``, and its one-sided ``reputation_lower`` and ``reputation_upper`` bounds,
    which approximate the beta quantiles with the Wilson score interval.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("good"))
    by_host = unlabelled.union(outcomes.select("url", "good")).groupBy(
        host_name(col("url")).alias("name")
    )
    level = by_host.agg(count("good").alias("labelled"), count_if("good").alias("good"))
    levels = []
    for parent in (registered_domain(col("name")), public_suffix(col("name")), lit("")):
        level = materialize_as_parquet(level.withColumn("parent", parent))
        levels.append((level, prior_strength(level)))
        level = _aggregate_by_parent(*levels[-1])
    posteriors = materialize_as_parquet(
        level.select(
            "name",
            (col("good") + 1).alias("alpha"),
            (col("labelled") + 2).alias("total"),
        )
    )
    for level, strength in reversed(levels):
        posteriors = _posteriors(level, strength, posteriors)

    mean = col("alpha") / col("total")
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / col("total")
    margin = sqrt(z2_over_n * mean * (1 - mean) + z2_over_n**2 / 4)
    return posteriors.select(
        "name",
        col("labelled").alias("host_labels"),
        mean.alias("reputation"),
        ((mean + z2_over_n / 2 - margin) / (1 + z2_over_n)).alias("reputation_lower"),
        ((mean + z2_over_n / 2 + margin) / (1 + z2_over_n)).alias("reputation_upper"),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    min_good_share: float = 0.6,
    bound: Literal["lower", "upper"] = "upper",
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the reputation columns for each row's ``url``.

    If no rule matches, a page is blocked when the host's ``bound`` is below ``min_good_share``: the upper bound blocks
    hosts known to be bad, and the lower bound allows only hosts known to be good.

    A null URL, or one without ``://``, has an empty host and path; such rows share one reputation. Duplicate rows are
    preserved, empty input produces empty output, and the new columns overwrite any with the same name. With no labels,
    the upper bound blocks nothing.
    """
    reputation = host_reputation(pages, outcomes, confidence)
    url = col("url")
    df = join_broadcast_or_salted(
        pack_passthrough_columns(
            pages, host=url_host(url), path=url_path(url), name=host_name(url)
        ),
        reputation,
        "name",
    )
    df = df.withColumn("fit", longest_matching_rule(col("host"), col("path"), rules))
    reputation_verdict = when(
        col(f"reputation_{bound}") < min_good_share, "block"
    ).otherwise("allow")
    df = df.withColumn("verdict", coalesce("fit.verdict", reputation_verdict))
    return unpack_passthrough_columns(
        df, "host", "path", "fit.rule", "verdict", *reputation.drop("name").columns
    )
