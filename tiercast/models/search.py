"""Hyperparameter search: random, grid and successive halving.

All trials of all models go through ``fit_models`` as one batch, so fits of the same family share passes over the data.
"""

import json
import math
import random
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby, product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tiercast.config import SEARCH_METHODS, require_choice
from tiercast.features.training_set import Split, TrainingSet
from tiercast.models.base import Fit, ModelSpec
from tiercast.models.fitting import (
    Metric,
    fit_models,
    depends_on_smearing,
    scores_by_split,
)
from tiercast.schema import SEED
from tiercast.sources.reports import create_report_table

HALVING_FACTOR = 3


class Choice:
    """A categorical distribution over the given values."""

    def __init__(self, *values):
        self.values = values

    def draw(self, rng: random.Random):
        return rng.choice(self.values)

    def grid(self) -> Sequence:
        return self.values


@dataclass(frozen=True)
class Uniform:
    """A uniform distribution over a range. Grid search uses its endpoints and midpoint."""

    low: float
    high: float

    def at(self, quantile: float):
        return self.low + quantile * (self.high - self.low)

    def draw(self, rng: random.Random):
        return self.at(rng.random())

    def grid(self) -> Sequence:
        return list(dict.fromkeys(map(self.at, (0.0, 0.5, 1.0))))


class LogUniform(Uniform):
    """A log-uniform distribution over a positive range: every order of magnitude is equally likely."""

    def at(self, quantile: float) -> float:
        return self.low * (self.high / self.low) ** quantile


class Integers(Uniform):
    """A uniform distribution over the integers from ``low`` to ``high``, inclusive."""

    def at(self, quantile: float) -> int:
        return min(self.low + int(quantile * (self.high - self.low + 1)), self.high)


Space = Mapping[str, Choice | Uniform]


@dataclass(frozen=True, eq=False)
class Trial:
    """One hyperparameter configuration. A run records its split scores, row count and, for the best trial, its fits."""

    base: ModelSpec
    number: int
    settings: dict
    fits: tuple[Fit, ...] = ()
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))
    rows_used: int = 0
    stage: int = 1

    @property
    def model(self) -> str:
        return self.base.name

    @property
    def spec(self) -> ModelSpec:
        return self.base.with_settings(self.settings)

    @property
    def mean_score(self) -> float:
        return float(self.scores.mean())

    @property
    def standing(self) -> tuple:
        """Sort key, best first: latest stage, then highest score (NaN last), then lowest trial number."""
        return (
            -self.stage,
            -round(np.nan_to_num(self.mean_score, nan=-math.inf).item(), 12),
            self.number,
        )


def random_trials(
    spec: ModelSpec, space: Space, num_trials: int, seed: int = SEED
) -> list[Trial]:
    rng = random.Random(seed)
    samples = [
        {name: distribution.draw(rng) for name, distribution in space.items()}
        for _ in range(num_trials)
    ]
    return [Trial(spec, number, settings) for number, settings in enumerate(samples, 1)]


def grid_trials(spec: ModelSpec, space: Space) -> list[Trial]:
    """Return one trial per grid combination. An empty space gives a single trial with the model's current settings."""
    combinations = product(*(distribution.grid() for distribution in space.values()))
    return [
        Trial(spec, number, dict(zip(space, values)))
        for number, values in enumerate(combinations, 1)
    ]


def run_trials(
    data: TrainingSet, trials: Sequence[Trial], splits: Sequence[Split], metric: Metric
) -> list[Trial]:
    """Cross-validate all trials together. Unknown hyperparameters are rejected before fitting starts."""
    specs = [replace(trial.spec, name=str(index)) for index, trial in enumerate(trials)]
    fits = fit_models(data, specs, splits, depends_on_smearing(metric))
    scores = scores_by_split(data, fits, metric)
    scored = [
        replace(t, scores=scores.of(spec.name, splits), rows_used=data.size)
        for t, spec in zip(trials, specs)
    ]
    best = best_trials(scored)
    return [
        (
            replace(
                trial,
                fits=tuple(
                    replace(fit, spec=trial.spec) for fit in fits if fit.spec is spec
                ),
            )
            if trial in best
            else trial
        )
        for trial, spec in zip(scored, specs)
    ]


def ranked_by_model(trials: Sequence[Trial]) -> dict[str, list[Trial]]:
    """Group trials by model, sorted best first."""
    models = list(dict.fromkeys(trial.model for trial in trials))
    sorted_trials = sorted(
        trials, key=lambda trial: (models.index(trial.model), trial.standing)
    )
    return {
        model: list(group)
        for model, group in groupby(sorted_trials, lambda trial: trial.model)
    }


def run_halving(
    data: TrainingSet, trials: Sequence[Trial], splits: Sequence[Split], metric: Metric
) -> list[Trial]:
    """Run successive halving: each stage keeps each model's best third and triples the sample, up to all rows.

    ``data`` must include a random ``position`` column. Returns every trial once per stage that it reached.
    """
    num_stages = 1
    max_candidates = max(Counter(trial.model for trial in trials).values())
    while HALVING_FACTOR**num_stages <= max_candidates:
        num_stages += 1
    history = []
    for stage in range(1, num_stages + 1):
        limit = math.ceil(data.size / HALVING_FACTOR ** (num_stages - stage))
        stage_splits = [
            replace(
                split, train_limit=("position", limit), test_limit=("position", limit)
            )
            for split in splits
        ]
        scored = [
            replace(t, stage=stage, rows_used=limit)
            for t in run_trials(data, trials, stage_splits, metric)
        ]
        history += scored
        trials = [
            t
            for group in ranked_by_model(scored).values()
            for t in group[: math.ceil(len(group) / HALVING_FACTOR)]
        ]
    return history


def search(
    data: TrainingSet,
    specs: Sequence[ModelSpec],
    spaces: Mapping[str, Space],
    splits: Sequence[Split],
    metric: Metric,
    trial_counts: Mapping[str, int],
    method: str = "random",
    seed: int = SEED,
) -> list[Trial]:
    """Tune models that have a search space, and score the rest with their current settings on the same splits."""
    require_choice("search method", method, SEARCH_METHODS)
    trials = []
    for spec in specs:
        space = spaces.get(spec.name, {})
        use_random = space and method != "grid"
        trials += (
            random_trials(spec, space, trial_counts[spec.name], seed)
            if use_random
            else grid_trials(spec, space)
        )
    return (run_halving if method == "halving" else run_trials)(
        data, trials, splits, metric
    )


def best_trials(trials: Sequence[Trial]) -> list[Trial]:
    return [group[0] for group in ranked_by_model(trials).values()]


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    best = best_trials(trials)
    return create_report_table(
        spark,
        [
            (
                t.model,
                t.number,
                t.stage,
                t.rows_used,
                json.dumps(t.settings),
                t.mean_score,
                t.scores.std(),
                t in best,
            )
            for t in trials
        ],
        "model string, trial int, stage int, rows_used bigint, settings string, cv_score double, cv_score_sd double, "
        "best boolean",
    )
