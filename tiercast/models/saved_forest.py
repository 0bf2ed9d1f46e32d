"""A deployed forest too large to collect. Its top levels are plain data, and its subtrees are in a separate table."""

import io
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, monotonically_increasing_id

from tiercast.features.preprocessor import Preprocessor
from tiercast.models.branches import TopTrees, branch_votes
from tiercast.models.trees import Ensemble, Trees
from tiercast.operators.blocks import Block
from tiercast.schema import KEY
from tiercast.session import LARGE_VALUE_PARQUET_OPTIONS, new_scratch_path, materialize
from tiercast.sources.files import StoredTable


def _serialize_as_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert pickled trees to plain NumPy arrays, since loading a bundle must not execute stored code."""
    for batch in batches:
        for index, payload in enumerate(batch["payload"]):
            np.savez(buffer := io.BytesIO(), **vars(pickle.loads(payload.as_py())))
            yield batch.slice(index, 1).drop_columns("payload").append_column(
                "payload", pa.array([buffer.getvalue()])
            )


def _load_branches(branches: pa.Table) -> Iterator[tuple[int, Trees]]:
    for node, payload in zip(branches["node"].to_pylist(), branches["payload"]):
        with np.load(io.BytesIO(payload.as_py()), allow_pickle=False) as arrays:
            yield node, Trees(
                **{
                    name: array if array.ndim else array.item()
                    for name, array in arrays.items()
                }
            )


def _prepare_scoring_block(model: Ensemble, block: Block) -> tuple[np.ndarray, dict]:
    return model.binning.codes(block["features"]), {"_row": block[KEY]}


@dataclass(frozen=True, eq=False)
class SavedForest:
    """A stored forest. Each ``crowns`` entry pairs the top trees with the ``(node, depth)`` of every subtree root."""

    without_trees: Ensemble
    crowns: tuple[tuple[Trees, tuple[tuple[int, int], ...]], ...]
    branches: StoredTable

    @classmethod
    def write(
        cls, without_trees: Ensemble, top_trees: Sequence[TopTrees], branches: DataFrame
    ) -> "SavedForest":
        """Write the subtrees to a scratch table. ``branches`` must have the schema of ``branches.branch_table``."""
        path = new_scratch_path(branches.sparkSession, "forest")
        branches.mapInArrow(_serialize_as_arrays, branches.schema).write.options(
            **LARGE_VALUE_PARQUET_OPTIONS
        ).parquet(path)
        return cls(
            without_trees,
            tuple((top.trees, tuple(top.stumps.items())) for top in top_trees),
            StoredTable(path),
        )

    def with_output(
        self, df: DataFrame, output_col: str, preprocessor: Preprocessor
    ) -> DataFrame:
        """Score raw rows and add the result as ``output_col``. The input doesn't need a key column."""
        if df.isStreaming:
            raise ValueError(
                "a forest of this size is joined to its rows; score a stream in foreachBatch"
            )
        model = self.without_trees
        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        input_df = preprocessor.transform(indexed_df).select(
            col("_row").alias(KEY), "features", lit(0).alias("part")
        )
        forest = (
            partial(_prepare_scoring_block, model),
            [TopTrees(trees, dict(roots)) for trees, roots in self.crowns],
        )
        branch_df = df.sparkSession.read.parquet(self.branches.path)
        votes_df = branch_votes(
            [forest],
            input_df,
            indexed_df.count(),
            branch_df,
            _load_branches,
            "_row bigint, votes double",
        )
        low, high = map(lit, model.limits)
        output = least(greatest(model.base + model.scale * col("votes"), low), high)
        return (
            indexed_df.drop(output_col)
            .join(votes_df.select("_row", output.alias(output_col)), "_row")
            .drop("_row")
        )
