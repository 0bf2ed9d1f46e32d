"""Train and score deep trees on large tables without holding a full tree in any task or on the driver.

Shared passes grow only the top levels of each tree, down to *frontier nodes* with a bounded number of rows. A single
task then grows the entire *subtree* below a frontier node. Trees in a batch have similar top levels, so frontier nodes
with the same *path* of left and right splits share a task and one copy of their rows.

At prediction time, rows are routed the same way: through the top levels to a frontier node, where they are cogrouped
with its subtree. Subtrees are much larger than their training rows, so they can be grown on demand and then discarded.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from tiercast.models.growing import Drawn, grow_full_trees
from tiercast.models.trees import Growth, Trees
from tiercast.operators.blocks import Block
from tiercast.operators.iteration import Iteration, iterate
from tiercast.operators.shards import MAX_SHARD_ROWS, Shards
from tiercast.schema import KEY
from tiercast.session import get_shuffle_partitions

BRANCH_ROWS = MAX_SHARD_ROWS
BRANCHES = "part bigint, job bigint, path bigint, node bigint, payload binary"

_SHUFFLE_BATCH_ROWS = 65_536
_SUBTREES_PER_TASK = 64
_VOTES_PER_PIECE = 2_000_000
_PACKED_BATCH_SCHEMA = (
    "part bigint, job bigint, path bigint, piece bigint, payload binary"
)
_GROUP_KEYS = ("part", "job", "path")
# Sentinel ``job`` value for the record holding a bucket's row keys and its votes from leaves in the top levels.
_ROW_METADATA_PATH = -1


@dataclass(frozen=True, eq=False)
class TopTrees:
    """The top levels of a batch of trees. ``stumps`` maps frontier nodes, whose values are 0, to their depths."""

    trees: Trees
    stumps: Mapping[int, int]

    @cached_property
    def paths(self) -> dict[int, dict[int, int]]:
        """Frontier nodes keyed by path, then by tree. A path is encoded as a leading 1 and one bit per split."""
        nodes_by_path = defaultdict(dict)
        stack = [(tree, tree, 1) for tree in range(self.trees.count)]
        while stack:
            tree, node, path = stack.pop()
            if node in self.stumps:
                nodes_by_path[path][tree] = node
            elif (left := int(self.trees.left[node])) != node:
                stack += [(tree, left, 2 * path), (tree, left + 1, 2 * path + 1)]
        return dict(nodes_by_path)

    def rows_by_path(self, leaves: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each frontier path and the indices of the rows that follow it in any tree, skipping unused paths."""
        nodes = leaves.ravel()
        order = np.argsort(
            nodes.astype(np.min_scalar_type(len(self.trees.left))), kind="stable"
        )
        offsets = np.append(
            0, np.cumsum(np.bincount(nodes, minlength=len(self.trees.left)))
        )
        for path, frontier_nodes in self.paths.items():
            row_mask = np.zeros(leaves.shape[1], bool)
            for tree, node in frontier_nodes.items():
                row_mask[
                    order[offsets[node] : offsets[node + 1]] - tree * len(row_mask)
                ] = True
            if row_mask.any():
                yield path, np.flatnonzero(row_mask)

    def grafted(self, subtrees: Mapping[int, Trees]) -> Trees:
        """Assemble the full trees by attaching each frontier node's subtree."""
        node_arrays = {
            name: [getattr(self.trees, name).copy()]
            for name in ("feature", "cut", "left", "value")
        }
        size = len(self.trees.left)
        depth = self.trees.depth
        for node, subtree in subtrees.items():
            reindexed = replace(
                subtree,
                left=np.where(
                    subtree.left > 0, subtree.left + (size - 1), np.int32(node)
                ),
            )
            for name, arrays in node_arrays.items():
                arrays[0][node] = getattr(reindexed, name)[0]
                arrays.append(getattr(reindexed, name)[1:])
            size = size + len(subtree.left) - 1
            depth = max(depth, self.stumps[node] + subtree.depth)
        return Trees(
            self.trees.count,
            depth,
            **{name: np.concatenate(arrays) for name, arrays in node_arrays.items()},
        )


@dataclass(frozen=True, eq=False)
class _Top(Iteration):
    """Grows a batch of a forest's trees, stopping at the children of any node whose weight is at most ``limit``."""

    grove: Iteration
    limit: int
    stumps: Mapping[int, int]

    @property
    def is_done(self) -> bool:
        return self.grove.is_done

    def open(self, block: Block) -> Drawn:
        return self.grove.open(block)

    def statistics(self, local: Drawn) -> tuple:
        return self.grove.statistics(local)

    def advance(self, total: tuple) -> "_Top":
        small_nodes = self.grove.growth.open[total[1] <= self.limit]
        growth = self.grove.growth.split(*total)
        left_children = growth.trees.left[small_nodes]
        is_frontier = np.isin(
            growth.open,
            np.append(left_children, left_children[left_children != small_nodes] + 1),
        )
        frontier_depths = dict(
            zip(growth.open[is_frontier].tolist(), growth.depths[is_frontier].tolist())
        )
        remaining = replace(
            growth,
            open=growth.open[~is_frontier],
            depths=growth.depths[~is_frontier],
            tried=growth.tried[~is_frontier],
        )
        return replace(
            self,
            grove=replace(self.grove, growth=remaining),
            stumps=self.stumps | frontier_depths,
        )

    def result(self) -> TopTrees:
        trees = self.grove.result()
        trees.value[list(self.stumps)] = 0
        return TopTrees(trees, self.stumps)


def _repartition_and_group(
    rows: DataFrame, keys: Sequence[str], top_trees: Sequence[TopTrees]
) -> GroupedData:
    num_tasks = sum(len(top.stumps) for top in top_trees) // _SUBTREES_PER_TASK
    return rows.repartition(
        max(num_tasks, 2 * get_shuffle_partitions(rows.sparkSession)), *keys
    ).groupBy(*keys)


def _unpacked(parcels: pa.Table) -> Iterator:
    return (pickle.loads(payload.as_py()) for payload in parcels["payload"])


def _get_group_key(parcels: pa.Table) -> list[int]:
    return [parcels[name][0].as_py() for name in _GROUP_KEYS]


@dataclass(frozen=True, eq=False)
class PartialForest:
    """A tree batch with fitted top levels (``crown``). These and the training rows determine every subtree."""

    grove: Iteration
    crown: TopTrees

    def parcels(self, block: Block) -> dict:
        rows, columns = self.grove.columns(block)
        paths, payloads = [], []
        for path, indices in self.crown.rows_by_path(
            self.crown.trees.leaves(np.ascontiguousarray(columns.T))
        ):
            paths.append(path)
            payloads.append(
                pickle.dumps(
                    (
                        rows[KEY][indices],
                        rows["target"][indices],
                        columns.take(indices, axis=1),
                    )
                )
            )
        return {"path": np.array(paths, int), "payload": np.array(payloads, object)}

    def branches(self, path: int, parcels: pa.Table) -> Iterator[tuple[int, Trees]]:
        """Lazily grow and yield ``(node, subtree)`` for each frontier node at ``path``.

        ``parcels`` must contain all serialized training rows for that path.
        """
        keys, targets, columns = (
            np.concatenate(chunks, axis=-1) for chunks in zip(*_unpacked(parcels))
        )
        codes = np.ascontiguousarray(columns.T)
        top = self.crown.trees
        growth = self.grove.growth
        for tree, node in self.crown.paths[path].items():
            depth = self.crown.stumps[node]
            row_nodes = np.full(len(keys), tree)
            for _ in range(depth):
                row_nodes = top.descend(codes, row_nodes)
            indices = np.flatnonzero(row_nodes == node)
            rows = Block(
                {KEY: keys[indices], "target": targets[indices]}.get, len(indices)
            )
            sample = Drawn.at_roots(
                columns.take(indices, axis=1),
                *self.grove.amounts(rows, slice(tree, tree + 1)),
            )
            rules = replace(growth.rules, depth=growth.rules.depth - depth)
            yield node, grow_full_trees(
                Growth.start(1, len(columns), rules, (*growth.seed, node)), sample
            )


def grow_top_trees(shards: Shards, batches: Sequence[Iteration]) -> list[PartialForest]:
    return list(
        map(
            PartialForest,
            batches,
            iterate(shards, [_Top(batch, BRANCH_ROWS, {}) for batch in batches]),
        )
    )


def pack_training_rows(
    shards: Shards, forests: Mapping[int, Sequence[PartialForest]]
) -> DataFrame:
    """Serialize the training rows by path. ``part`` identifies the forest and ``job`` the tree batch within it."""

    def pack_block(indexed_batch: tuple, block: Block) -> dict:
        part, job, batch = indexed_batch
        return {"part": part, "job": job, **batch.parcels(block)}

    jobs = [
        (part, *indexed_batch)
        for part, batches in forests.items()
        for indexed_batch in enumerate(batches)
    ]
    return shards.emit(
        jobs,
        pack_block,
        "part bigint, job bigint, path bigint, payload binary",
        _SHUFFLE_BATCH_ROWS,
    )


def grow_branches(
    forests: Sequence[Sequence[PartialForest]], parcels: pa.Table
) -> Iterator[tuple[int, Trees]]:
    """Grow the subtrees for one path from its ``pack_training_rows`` output."""
    part, job, path = _get_group_key(parcels)
    return forests[part][job].branches(path, parcels)


def branch_table(
    shards: Shards, forests: Sequence[Sequence[PartialForest]]
) -> DataFrame:
    """Return all pickled subtrees with schema ``BRANCHES``. They are grown when the DataFrame is evaluated."""
    forests_bc = shards.frame.sparkSession.sparkContext.broadcast(forests)

    def grow_subtrees(parcels: pa.Table) -> pa.Table:
        subtrees = grow_branches(forests_bc.value, parcels)
        rows = [
            (*_get_group_key(parcels), node, pickle.dumps(subtree))
            for node, subtree in subtrees
        ]
        return pa.table(
            list(map(pa.array, zip(*rows))), [*_GROUP_KEYS, "node", "payload"]
        )

    top_trees = [batch.crown for batches in forests for batch in batches]
    return _repartition_and_group(
        pack_training_rows(shards, dict(enumerate(forests))), _GROUP_KEYS, top_trees
    ).applyInArrow(grow_subtrees, BRANCHES)


def _sum_votes(parcels: pa.Table) -> pa.Table:
    payloads = _unpacked(parcels.sort_by("job"))
    row_metadata = next(payloads)
    for positions, values in payloads:
        row_metadata["votes"][positions] += values
    return pa.table(row_metadata)


def branch_votes(
    forests: Sequence[tuple[Callable, Sequence[TopTrees]]],
    rows: DataFrame,
    size: int,
    sources_df: DataFrame,
    get_subtrees: Callable[[pa.Table], Iterator[tuple[int, Trees]]],
    schema: str,
) -> DataFrame:
    """Sum the outputs of all trees for up to ``size`` rows per forest. ``part`` is the forest index in both inputs.

    Each forest is a pair: a function mapping a block to its bin codes and the columns to return alongside ``votes``,
    and the forest's top trees. ``get_subtrees`` yields ``(node, subtree)`` from one path's rows in ``sources_df``.
    """
    forests_bc = rows.sparkSession.sparkContext.broadcast(forests)

    def route_rows(bucket: pa.Table) -> pa.Table:
        part, bucket_id = (bucket[name][0].as_py() for name in ("part", "piece"))
        encode_block, forest_top_trees = forests_bc.value[part]
        codes, passthrough = encode_block(Block.of(bucket))
        votes, records = np.zeros(len(codes)), []
        for job, top in enumerate(forest_top_trees):
            leaves = top.trees.leaves(codes)
            votes += top.trees.value.take(leaves).sum(axis=0)
            for path, positions in top.rows_by_path(leaves):
                payload = (
                    positions.astype(np.min_scalar_type(len(codes))),
                    np.asfortranarray(codes[positions]),
                )
                records.append((part, job, path, bucket_id, pickle.dumps(payload)))
        records.append(
            (
                part,
                _ROW_METADATA_PATH,
                bucket_id,
                bucket_id,
                pickle.dumps(passthrough | {"votes": votes}),
            )
        )
        return pa.table(
            list(map(pa.array, zip(*records))), [*_GROUP_KEYS, "piece", "payload"]
        )

    def score_rows(parcels: pa.Table, source: pa.Table) -> pa.Table:
        """Replace each payload's bin codes with subtree outputs. Row metadata has no subtrees and passes through."""
        if not len(source) or not len(parcels):
            return parcels
        part, job, _ = _get_group_key(parcels)
        positions, codes = zip(*_unpacked(parcels))
        codes = np.ascontiguousarray(np.concatenate(codes))
        leaves = forests_bc.value[part][1][job].trees.leaves(codes)
        values = np.zeros(len(codes))
        for node, subtree in get_subtrees(source):
            indices = np.flatnonzero((leaves == node).any(axis=0))
            values[indices] += subtree.total(codes.take(indices, axis=0))
        results = zip(positions, np.split(values, np.cumsum(list(map(len, positions)))))
        return parcels.drop_columns("payload").append_column(
            "payload", pa.array(list(map(pickle.dumps, results)))
        )

    top_trees = [top for _, tops in forests for top in tops]
    max_trees = max(sum(top.trees.count for top in tops) for _, tops in forests)
    num_buckets = size * max(max_trees, _SUBTREES_PER_TASK) // _VOTES_PER_PIECE + 1
    rows = rows.withColumn("piece", pmod(xxhash64(KEY), lit(num_buckets)))
    routed_df = _repartition_and_group(rows, ["part", "piece"], top_trees).applyInArrow(
        route_rows, _PACKED_BATCH_SCHEMA
    )
    cogrouped = _repartition_and_group(routed_df, _GROUP_KEYS, top_trees).cogroup(
        _repartition_and_group(sources_df, _GROUP_KEYS, top_trees)
    )
    scored_df = cogrouped.applyInArrow(score_rows, _PACKED_BATCH_SCHEMA)
    return _repartition_and_group(scored_df, ["part", "piece"], top_trees).applyInArrow(
        _sum_votes, schema
    )
