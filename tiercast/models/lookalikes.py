"""k-nearest-neighbour models, which predict by running a distributed neighbour search over the training rows."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, size, transform, try_divide, when

from tiercast.features.training_set import TRAINED, TrainingSet
from tiercast.models.base import Estimator, Fit, Learner, TableEstimator, with_predicted
from tiercast.operators.blocks import Block
from tiercast.operators.joins import join_lookup
from tiercast.operators.neighbours import (
    distance_weighted_value,
    mean_value,
    nearest_neighbours,
)
from tiercast.schema import KEY
from tiercast.session import materialize
from tiercast.sources.reports import create_report_table

_BYTES_PER_VALUE = 8


@dataclass(frozen=True, eq=False)
class TrainingRows(TableEstimator):
    """A fitted k-NN estimator, whose only state is the training set."""

    data: TrainingSet

    def stored_bytes(self, fit: Fit) -> int:
        return self.data.size * (fit.preprocessor.width + 1) * _BYTES_PER_VALUE

    @classmethod
    def predictions(
        cls, data: TrainingSet, fits: Sequence[Fit], side: str
    ) -> DataFrame:
        return _predict_knn(data, fits, side)


@dataclass(frozen=True)
class KNearestNeighbours(Learner):
    """Predicts the mean target of the ``k`` nearest training rows, optionally ``weighted`` by inverse distance."""

    k: int = 10
    weighted: bool = False

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        return [TrainingRows(data)] * len(fits)


def _as_points(data: TrainingSet, fits: Sequence[Fit], side: str) -> DataFrame:
    def build_points(job: tuple[int, Fit], block: Block) -> dict:
        space_id, fit = job
        rows, features = fit.examples(block, side)
        targets = rows["target"] if fit.classifies else fit.targets(rows)
        metadata = {
            "value": targets,
            "actual": rows["target"],
            "held_out": fit.split.holds_out(rows),
        }
        return {"space": space_id, "id": rows[KEY], "point": features, **metadata}

    jobs = [
        (space_id, replace(fit, estimator=None)) for space_id, fit in enumerate(fits)
    ]
    schema = "space int, id bigint, point array<double>, value double, actual double, held_out boolean"
    return data.shards.emit(jobs, build_points, schema)


def _class_vote(near: Column) -> Column:
    return near.withField("value", (near["value"] == col("voted_for")).cast("double"))


def _knn_output(fits: Sequence[Fit]) -> Column:
    """Return the mean value of the first ``k`` ``neighbours``, or for classifiers the fraction in class ``voted_for``."""
    nearest = F.slice("neighbours", 1, col("k"))
    mean = mean_value(nearest)
    if fits[0].classifies:
        # Higher-order functions are interpreted per element in Spark, so count unweighted votes without them.
        other_class_count = size(
            array_remove(nearest["value"], col("voted_for").cast("double"))
        )
        mean = try_divide(size(nearest) - other_class_count, size(nearest))
        nearest = transform(nearest, _class_vote)
    # Round so that equal means tie in rankings regardless of floating-point summation order.
    mean = F.round(mean, 10)
    if not any(fit.learner.weighted for fit in fits):
        return mean
    return when(col("weighted"), distance_weighted_value(nearest)).otherwise(mean)


def _predict_knn(data: TrainingSet, fits: Sequence[Fit], side: str) -> DataFrame:
    """Predict one side of ``data``. Fits that differ only in k or weighting share one search for the largest k."""
    fit_indices_by_space = defaultdict(list)
    for fit_idx, fit in enumerate(fits):
        fit_indices_by_space[fit.preprocessor, fit.split, fit.spec.log_target].append(
            fit_idx
        )
    representative_fits = [
        fits[fit_indices[0]] for fit_indices in fit_indices_by_space.values()
    ]
    queries_df = materialize(_as_points(data, representative_fits, side))
    points_df = _as_points(
        representative_fits[0].estimator.data, representative_fits, TRAINED
    )
    neighbours_df = nearest_neighbours(
        queries_df, points_df, max(fit.learner.k for fit in fits)
    )
    joined_df = neighbours_df.join(
        queries_df.drop("point", "value").hint("merge"), ["space", "id"]
    )

    settings = [
        (
            space_id,
            fit_idx,
            fits[fit_idx].positive,
            fits[fit_idx].learner.k,
            fits[fit_idx].learner.weighted,
        )
        for space_id, fit_indices in enumerate(fit_indices_by_space.values())
        for fit_idx in fit_indices
    ]
    settings = create_report_table(
        data.spark,
        settings,
        "space int, owner int, voted_for int, k int, weighted boolean",
    )
    outputs_df = join_lookup(joined_df, settings, ["space"], len(fits)).withColumns(
        {KEY: col("id"), "output": _knn_output(fits)}
    )
    return with_predicted(outputs_df, fits)
