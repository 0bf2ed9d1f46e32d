"""K-means with multiple initialisations. All runs of all problems share each pass over the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from tiercast.functions.geometry import find_nearest_centres, sample_kmeans_plus_plus
from tiercast.operators.blocks import Block
from tiercast.operators.iteration import report_unconverged
from tiercast.operators.shards import Shards
from tiercast.schema import KEY, SEED
from tiercast.segments.points import label_points, members, sample_points

INIT_SAMPLE_SIZE = 2_048
MAX_PASSES = 300

_WARM_UP_STEPS = 20
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class Centres:
    """Assigns each point to its nearest centre, or to that centre's group if ``groups`` is set."""

    positions: np.ndarray
    groups: np.ndarray | None = None

    def labels(self, points: np.ndarray) -> np.ndarray:
        nearest, _ = find_nearest_centres(points, self.positions)
        return nearest if self.groups is None else self.groups[nearest]

    def tally(self, points: np.ndarray) -> tuple:
        """Return the count and sum of the points assigned to each centre, and the total squared distance."""
        nearest, sq_distances = find_nearest_centres(points, self.positions)
        k = len(self.positions)
        sums = np.column_stack(
            [np.bincount(nearest, coordinate, k) for coordinate in points.T]
        )
        return np.bincount(nearest, minlength=k), sums, sq_distances.sum()

    def moved(self, counts: np.ndarray, sums: np.ndarray) -> "Centres":
        """Return centres updated to the mean of their assigned points. Empty clusters keep their current centre."""
        return Centres(
            np.where(
                counts[:, None] > 0,
                sums / np.maximum(counts, 1)[:, None],
                self.positions,
            )
        )


def init_centres(sample: np.ndarray, k: int, seed) -> Centres:
    """Initialise centres with k-means++ and a few Lloyd iterations on a sample, avoiding most full-data passes."""
    centres = Centres(sample_kmeans_plus_plus(sample, k, seed))
    for _ in range(_WARM_UP_STEPS):
        centres = centres.moved(*centres.tally(sample)[:2])
    return centres


@dataclass
class _LloydRun:
    """State of Lloyd's algorithm for a single initialisation."""

    subset: str | None
    centres: Centres
    cost: float = math.inf
    settled: bool = False

    def tally(self, block: Block) -> tuple:
        return self.centres.tally(
            block.reuse(("subset", self.subset), lambda: members(block, self.subset))[
                "point"
            ]
        )

    def advance(self, counts: np.ndarray, sums: np.ndarray, cost: float) -> None:
        new_centres = self.centres.moved(counts, sums)
        self.settled = (
            (new_centres.positions - self.centres.positions) ** 2
        ).sum() < _CONVERGENCE_TOLERANCE
        self.centres, self.cost = new_centres, cost


def fit_kmeans(
    points: Shards,
    problems: Sequence[tuple[int, str | None]],
    starts: int = 10,
    seed: int = SEED,
    max_passes: int = MAX_PASSES,
) -> list[Centres]:
    """Fit k-means for each ``(k, subset)``, keeping the run with the lowest inertia over the full subset."""
    samples = sample_points(
        points, [subset for _, subset in problems], INIT_SAMPLE_SIZE, seed
    )
    runs_by_problem = [
        [
            _LloydRun(subset, init_centres(samples[subset], k, (seed, run_index)))
            for run_index in range(starts)
        ]
        for k, subset in problems
    ]
    for _ in range(max_passes):
        active_runs = [
            run for runs in runs_by_problem for run in runs if not run.settled
        ]
        if not active_runs:
            break
        for run, totals in zip(
            active_runs, points.total(active_runs, _LloydRun.tally, small_sums=True)
        ):
            run.advance(*totals)
    best_runs = [min(runs, key=lambda run: run.cost) for runs in runs_by_problem]
    report_unconverged("k-means", sum(not run.settled for run in best_runs), max_passes)
    return [run.centres for run in best_runs]


def renumber_by_lowest_id(points: Shards, models: Sequence[Centres]) -> list[Centres]:
    """Renumber each model's non-empty segments from 1, ordered by their lowest customer ID."""
    min_id_rows = (
        label_points(points, models)
        .groupBy("labelling", "segment")
        .agg(F.min(KEY).alias("lowest"))
        .collect()
    )
    label_maps = [np.zeros(len(centres.positions), int) for centres in models]
    for row in sorted(min_id_rows, key=lambda row: row.lowest):
        label_maps[row.labelling][row.segment] = label_maps[row.labelling].max() + 1
    return [
        Centres(
            centres.positions,
            label_map if centres.groups is None else label_map[centres.groups],
        )
        for centres, label_map in zip(models, label_maps)
    ]
