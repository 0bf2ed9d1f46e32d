"""Customer feature vectors (points) and their segment assignments."""

from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, log, stddev_pop, when

from tiercast.functions.aggregates import varies
from tiercast.operators.blocks import Block, Sample
from tiercast.operators.shards import Shards
from tiercast.schema import KEY, NUMERIC_COLUMNS, SEED

# Points with their assigned segment. One table holds multiple labellings so they can be evaluated in the same passes.
LABELLED_POINTS_SCHEMA = (
    f"labelling int, {KEY} bigint, segment bigint, point array<double>"
)


class Labeller(Protocol):
    """A fitted segmentation model that assigns a segment to any point."""

    def labels(self, points: np.ndarray) -> np.ndarray: ...


def standardise(features: Sequence[Column], fit_df: DataFrame) -> Column:
    """Build a ``point`` column of z-scores from the mean and population stddev in ``fit_df`` (stddev 1 if constant)."""
    stat_exprs = [
        array(avg(feature), when(varies(feature), stddev_pop(feature)))
        for feature in features
    ]
    stats = fit_df.agg(*stat_exprs).first()
    scaled = [
        (feature - (mean or 0.0)) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return array(*scaled).alias("point")


def build_behaviour_points(
    customers: DataFrame, *extra_cols: str, fit_df: DataFrame | None = None
) -> DataFrame:
    """Log-transform and standardise the five numeric columns, which must be positive.

    Scaling statistics come from ``fit_df`` if given, otherwise from ``customers``.
    """
    return customers.select(
        KEY,
        *extra_cols,
        standardise([log(name) for name in NUMERIC_COLUMNS], fit_df or customers),
    )


def squared_distance(left: str, right: str, dimensions: int) -> Column:
    diffs = [col(left)[axis] - col(right)[axis] for axis in range(dimensions)]
    return sum(diff * diff for diff in diffs)


def members(block: Block, subset: str | None) -> Block:
    """Filter a block by the boolean column ``subset``, or return all rows if it is ``None``."""
    return block.where(block[subset]) if subset else block


def sample_points(
    points: Shards, subsets: Sequence[str | None], size: int, seed: int = SEED
) -> dict:
    """Randomly sample up to ``size`` points from each subset to initialise model fitting."""

    def sample_block(job: tuple[str | None], block: Block) -> Sample:
        rows = members(block, *job)
        return Sample.of(size, rows.draws(seed), rows["point"])

    unique_subsets = list(dict.fromkeys(subsets))
    samples = points.total(
        [(subset,) for subset in unique_subsets],
        sample_block,
        lambda _, sample: sample.rows,
    )
    if any(sample is None or not len(sample) for sample in samples):
        raise ValueError("there are no points to segment")
    return dict(zip(unique_subsets, samples))


def label_points(
    points: Shards,
    labellers: Sequence[Labeller],
    subsets: Mapping[int, str] | None = None,
) -> DataFrame:
    """Apply each labeller to its subset (all points by default). ``labelling`` holds the labeller's index."""

    def label_block(job: tuple[int, Labeller], block: Block) -> dict:
        index, labeller = job
        rows = members(block, (subsets or {}).get(index))
        segments = labeller.labels(rows["point"])
        return {
            "labelling": index,
            KEY: rows[KEY],
            "segment": segments,
            "point": rows["point"],
        }

    return points.emit(list(enumerate(labellers)), label_block, LABELLED_POINTS_SCHEMA)
