"""Random forests and single decision trees.

A fully grown forest is larger than its training data, so trees are written to shared storage as they are completed.
Small forests are broadcast for scoring like any other model; larger ones are joined to the input rows.
On large datasets even one tree is too large for a task, so it is trained and scored as subtrees (see ``branches``).
"""

import pickle
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from tiercast.features.training_set import EVERY_ROW, HELD_OUT, TRAINED, TrainingSet
from tiercast.models import branches
from tiercast.models.base import Estimator, Fit, Learner, TableEstimator, with_predicted
from tiercast.models.growing import Drawn, grow_full_trees
from tiercast.models.linear import class_weights
from tiercast.models.saved_forest import SavedForest
from tiercast.models.trees import (
    Binning,
    Ensemble,
    Growth,
    GrowthRules,
    Trees,
    fit_binnings,
    quantize,
)
from tiercast.operators.blocks import Block
from tiercast.operators.iteration import Iteration, iterate_to_table
from tiercast.operators.joins import join_lookup, union_all
from tiercast.operators.shards import MAX_SHARD_ROWS, Shards
from tiercast.schema import KEY, MAX_TREE_DEPTH
from tiercast.session import get_shuffle_partitions, materialize_as_parquet
from tiercast.sources.reports import create_report_table

COLLECTED_BYTES = 64 << 20

_BYTES_PER_LEAF = 30
_TREES_PER_JOB = 10
_JOBS_PER_TASK = 16
_VOTES_SCHEMA = (
    f"owner int, {KEY} bigint, held_out boolean, actual double, votes double"
)


@dataclass(frozen=True, eq=False)
class _Grove(Iteration):
    """Training state for one batch of a forest's trees, fitted to the standardised target."""

    fit: Fit
    binning: Binning
    mean: float
    spread: float
    growth: Growth

    @property
    def is_done(self) -> bool:
        return not len(self.growth.open)

    def columns(self, block: Block) -> tuple[Block, np.ndarray]:
        """Return a block's training rows and their bin indices in feature-major order."""
        rows, features = self.fit.examples(block)
        return rows, rows.reuse(
            _Grove, lambda: np.ascontiguousarray(self.binning.codes(features).T)
        )

    def amounts(
        self, rows: Block, trees: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        targets = self.fit.targets(rows)
        weight = (
            class_weights(self.mean, True)[targets.astype(int)]
            if self.fit.learner.balanced
            else 1.0
        )
        return self.growth.amounts(
            rows, weight * (targets - self.mean) / self.spread, weight, trees
        )

    def open(self, block: Block) -> Drawn:
        rows, columns = self.columns(block)
        return Drawn.at_roots(columns, *self.amounts(rows))

    def statistics(self, samples: Drawn) -> tuple:
        routed = samples.descended(self.growth.trees, self.growth.trees.depth)
        return self.growth.sums_at(
            routed.nodes, routed.columns, routed.pull, routed.weight
        )

    def advance(self, total: tuple) -> "_Grove":
        return replace(self, growth=self.growth.split(*total))

    def result(self) -> Trees:
        return replace(self.growth.trees, value=quantize(self.growth.trees.value))

    def finished(self, block: Block) -> Trees:
        return grow_full_trees(self.growth, self.open(block))


def _stored_bytes(trees: DataFrame) -> int:
    return trees.agg(F.sum(length("payload"))).first()[0] or 0


class _ForestPart(NamedTuple):
    """A task-sized subset of the trees of the fit at index ``owner``."""

    owner: int
    fit: Fit
    jobs: range


def _trees_by_part(parts: Sequence[_ForestPart]) -> DataFrame:
    jobs_by_table = defaultdict(list)
    for part_id, part in enumerate(parts):
        jobs_by_table[part.fit.estimator.table] += [
            (job, part.owner, part_id) for job in part.jobs
        ]
    return union_all(
        join_lookup(
            df,
            create_report_table(df.sparkSession, jobs, "job int, owner int, part int"),
            ["job"],
            len(jobs),
        )
        for df, jobs in jobs_by_table.items()
    )


def _rows_by_part(rows: DataFrame, fits: Sequence[Fit], side: str) -> DataFrame:
    """Replicate each row for every forest part that scores it. ``fits`` holds one fit per part."""
    part_ids_by_split = defaultdict(list)
    for part_id, fit in enumerate(fits):
        part_ids_by_split[fit.split].append(part_id)
    part_id_arrays = [
        when(
            {
                TRAINED: split.trains(rows),
                HELD_OUT: split.holds_out(rows),
                EVERY_ROW: lit(True),
            }[side],
            lit(ids),
        )
        for split, ids in part_ids_by_split.items()
    ]
    return rows.withColumn(
        "part", explode(flatten(array_compact(array(*part_id_arrays))))
    )


def _compute_votes(fits: Broadcast, piece: pa.Table, trees: pa.Table) -> pa.Table:
    fit = fits.value[trees["owner"][0].as_py()]
    rows, binned = fit.estimator.binning.examples(fit, Block.of(piece), EVERY_ROW)
    votes = sum(
        pickle.loads(payload.as_py()).total(binned.codes)
        for payload in trees["payload"]
    )
    metadata = {
        KEY: rows[KEY].astype(int),
        "held_out": fit.split.holds_out(rows),
        "actual": rows["target"],
    }
    return pa.table(
        {"owner": pa.repeat(trees["owner"][0], len(rows)), **metadata, "votes": votes}
    )


def _predictions_from_votes(votes: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Convert each forest's summed tree outputs to predictions by rescaling and clipping them."""
    ensembles = (fit.estimator.without_trees for fit in fits)
    scales = [
        (fit_idx, model.base, model.scale, *model.limits)
        for fit_idx, model in enumerate(ensembles)
    ]
    schema = "owner int, base double, scale double, low double, high double"
    output = least(greatest(col("base") + col("scale") * col("votes"), "low"), "high")
    joined_df = join_lookup(
        votes,
        create_report_table(votes.sparkSession, scales, schema),
        ["owner"],
        len(fits),
    )
    return with_predicted(joined_df.withColumn("output", output), fits)


@dataclass(frozen=True, eq=False)
class StoredForest(TableEstimator):
    """An ensemble whose serialised trees are stored in ``table`` under the job IDs in ``jobs``."""

    without_trees: Ensemble
    table: DataFrame
    jobs: range

    def _own_rows(self) -> DataFrame:
        return self.table.where(col("job").between(self.jobs[0], self.jobs[-1]))

    def stored_bytes(self, fit: Fit) -> int:
        return _stored_bytes(self._own_rows())

    def portable(self) -> Ensemble:
        batches = self._own_rows().orderBy("job").toLocalIterator()
        return replace(
            self.without_trees,
            batches=tuple(pickle.loads(row.payload) for row in batches),
        )

    def for_bundle(self) -> Ensemble | SavedForest:
        """Collect the forest if it is small; otherwise save each job's trees as one branch under a placeholder root."""
        if _stored_bytes(self._own_rows()) <= COLLECTED_BYTES:
            return self.portable()
        select_exprs = (
            "0L AS part",
            f"bigint(job - {self.jobs.start}) AS job",
            "1L AS path",
            "0L AS node",
            "payload",
        )
        top_trees = [branches.TopTrees(Trees.roots(1), {0: 0})] * len(self.jobs)
        return SavedForest.write(
            self.without_trees, top_trees, self._own_rows().selectExpr(*select_exprs)
        )

    @classmethod
    def predictions(
        cls, data: TrainingSet, fits: Sequence[Fit], side: str
    ) -> DataFrame:
        """Cogroup each forest part with each hash bucket of rows, both of bounded size, and sum the votes."""
        spark = data.spark
        fits_bc = spark.sparkContext.broadcast(
            [replace(fit, estimator=fit.estimator.without_trees) for fit in fits]
        )
        parts = [
            _ForestPart(
                fit_idx, fit, fit.estimator.jobs[start : start + _JOBS_PER_TASK]
            )
            for fit_idx, fit in enumerate(fits)
            for start in range(0, len(fit.estimator.jobs), _JOBS_PER_TASK)
        ]
        num_buckets = data.size // MAX_SHARD_ROWS + 1
        rows_df = _rows_by_part(data.rows, [part.fit for part in parts], side)
        rows_df = rows_df.withColumn("piece", pmod(F.hash(KEY), num_buckets))
        trees_df = _trees_by_part(parts).withColumn(
            "piece", explode(sequence(lit(0), lit(num_buckets - 1)))
        )
        keys = ("piece", "part")
        rows_df, trees_df = (
            df.repartition(4 * get_shuffle_partitions(spark), *keys).groupBy(*keys)
            for df in (rows_df, trees_df)
        )
        votes_df = rows_df.cogroup(trees_df).applyInArrow(
            lambda piece, part: _compute_votes(fits_bc, piece, part), _VOTES_SCHEMA
        )
        return _predictions_from_votes(
            votes_df.groupBy("owner", KEY, "held_out", "actual").agg(
                F.sum("votes").alias("votes")
            ),
            fits,
        )


def _prepare_scoring_block(
    owner: int, fit: Fit, block: Block
) -> tuple[np.ndarray, dict]:
    rows, features = fit.examples(block, EVERY_ROW)
    metadata = {
        KEY: rows[KEY].astype(int),
        "held_out": fit.split.holds_out(rows),
        "actual": rows["target"],
    }
    return fit.estimator.binning.codes(features), {
        "owner": np.full(len(rows), owner, np.int32),
        **metadata,
    }


@dataclass(frozen=True, eq=False)
class LazyForest(TableEstimator):
    """A forest that stores only its top levels and deterministically recomputes subtrees from ``shards`` on demand."""

    without_trees: Ensemble
    shards: Shards
    groves: Sequence[branches.PartialForest]

    @property
    def table(self) -> DataFrame:
        return branches.branch_table(self.shards, [self.groves])

    @property
    def crowns(self) -> list[branches.TopTrees]:
        return [partial_forest.crown for partial_forest in self.groves]

    def most_bytes(self) -> int:
        states = (partial_forest.grove.growth for partial_forest in self.groves)
        return _BYTES_PER_LEAF * sum(
            state.trees.count * min(2**state.rules.depth, self.shards.size)
            for state in states
        )

    def stored_bytes(self, fit: Fit) -> int:
        return _stored_bytes(self.table)

    def portable(self) -> Ensemble:
        return _collect_forests([self])[self]

    def for_bundle(self) -> Ensemble | SavedForest:
        saved = SavedForest.write(self.without_trees, self.crowns, self.table)
        branches_df = self.shards.frame.sparkSession.read.parquet(saved.branches.path)
        return (
            saved if _stored_bytes(branches_df) > COLLECTED_BYTES else self.portable()
        )

    @classmethod
    def predictions(
        cls, data: TrainingSet, fits: Sequence[Fit], side: str
    ) -> DataFrame:
        """Return predictions, materialising the votes so that later actions do not recompute the subtrees."""
        forests, batches_by_shards = [], defaultdict(dict)
        for fit_idx, fit in enumerate(fits):
            forest = fit.estimator
            forests.append(
                (
                    partial(
                        _prepare_scoring_block,
                        fit_idx,
                        replace(fit, estimator=forest.without_trees),
                    ),
                    forest.crowns,
                )
            )
            batches_by_shards[forest.shards][fit_idx] = forest.groves
        batches_bc = data.spark.sparkContext.broadcast(
            [fit.estimator.groves for fit in fits]
        )
        votes_df = branches.branch_votes(
            forests,
            _rows_by_part(data.rows, fits, side),
            data.size,
            union_all(
                branches.pack_training_rows(*entry)
                for entry in batches_by_shards.items()
            ),
            lambda packed_rows: branches.grow_branches(batches_bc.value, packed_rows),
            _VOTES_SCHEMA,
        )
        return _predictions_from_votes(materialize_as_parquet(votes_df), fits)


def _collect_forests(forests: Sequence[LazyForest]) -> dict[LazyForest, Ensemble]:
    """Collect lazy forests to the driver as complete ensembles. All forests must use the same shards."""
    subtrees = defaultdict(dict)
    if forests:
        for row in sorted(
            branches.branch_table(
                forests[0].shards, [forest.groves for forest in forests]
            ).collect()
        ):
            subtrees[forests[row.part].groves[row.job]][row.node] = pickle.loads(
                row.payload
            )
    return {
        forest: replace(
            forest.without_trees,
            batches=tuple(
                batch.crown.grafted(subtrees[batch]) for batch in forest.groves
            ),
        )
        for forest in forests
    }


def _collect_smallest_forests(forests: Sequence[LazyForest]) -> list[Estimator]:
    by_size = sorted(forests, key=LazyForest.most_bytes)
    cumulative_bytes = accumulate(forest.most_bytes() for forest in by_size)
    collected = _collect_forests(
        [
            forest
            for forest, total in zip(by_size, cumulative_bytes)
            if total <= COLLECTED_BYTES
        ]
    )
    return [collected.get(forest, forest) for forest in forests]


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest that averages trees fitted to bootstrap samples of all rows.

    Each node considers a subset of the features, set by ``feature_share`` (a fraction or 'sqrt'). On 0/1 labels,
    squared error is equivalent to Gini impurity and a leaf's mean is a probability, so the same trees also classify.
    """

    trees: int = 300
    depth: int = MAX_TREE_DEPTH
    min_leaf: int = 1
    feature_share: float | str = 1.0
    balanced: bool = False
    bootstrap: bool = True

    @classmethod
    def single_tree(cls, depth: int) -> "Forest":
        return cls(trees=1, depth=depth, bootstrap=False)

    def rules(self) -> GrowthRules:
        return GrowthRules(
            self.depth,
            self.min_leaf,
            self.feature_share,
            None if self.bootstrap else 1.0,
        )

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> list[Estimator]:
        binnings = fit_binnings(data, fits)
        training_jobs = []
        forests = []
        for fit in fits:
            binning = binnings[fit.preprocessor]
            target_moments = fit.target_moments(data)
            num_trees = fit.learner.trees
            mean = target_moments.mean.item()
            std = target_moments.spread.item()
            first_job = len(training_jobs)
            for offset in range(0, num_trees, _TREES_PER_JOB):
                batch_size = min(_TREES_PER_JOB, num_trees - offset)
                growth = Growth.start(
                    batch_size,
                    fit.preprocessor.width,
                    fit.learner.rules(),
                    (fit.spec.seed, offset),
                )
                training_jobs.append(_Grove(fit, binning, mean, std, growth))
            limits = (target_moments.low.item(), target_moments.high.item())
            forests.append(
                (
                    Ensemble(binning, (), mean, std / num_trees, limits),
                    range(first_job, len(training_jobs)),
                )
            )
        if data.size > branches.BRANCH_ROWS:
            partial_forests = branches.grow_top_trees(data.shards, training_jobs)
            lazy_forests = [
                LazyForest(model, data.shards, partial_forests[jobs.start : jobs.stop])
                for model, jobs in forests
            ]
            return _collect_smallest_forests(lazy_forests)
        trees_df = iterate_to_table(data.shards, training_jobs)
        if _stored_bytes(trees_df) > COLLECTED_BYTES:
            return [
                StoredForest(ensemble, trees_df, jobs) for ensemble, jobs in forests
            ]
        batches = tuple(pickle.loads(row.payload) for row in sorted(trees_df.collect()))
        return [
            replace(ensemble, batches=batches[jobs.start : jobs.stop])
            for ensemble, jobs in forests
        ]
