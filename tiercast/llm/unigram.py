"""Word unigram model with add-one smoothing, used as the baseline for language model scores.

Tokens are whitespace-separated words with A-Z lowercased, plus one end token per text; words are represented as 64-bit
hashes. The vocabulary is unbounded. A fixed-size hash table is broadcast, in which each slot holds the most frequent
word that hashes to it. The remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    max_by,
    pmod,
    size,
)

from tiercast.llm.arrays import to_list_array, to_struct_array, distinct_counts
from tiercast.llm.joins import join_salted
from tiercast.llm.text import (
    WHITE_SPACE,
    map_slices,
    prepare_workers,
    iter_slices,
    normalize_text,
    word_hashes,
)
from tiercast.session import materialize_as_parquet

BROADCAST_SLOTS = 1 << 20

_SLICE_BYTES = 1 << 18
_SLICES_PER_COUNT = 128


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts over many slices, since each distinct word in a partial count is a row to shuffle."""
    hashes = (
        word_hashes(texts, WHITE_SPACE)[1]
        for batch in batches
        for texts in iter_slices(batch["text"], _SLICE_BYTES)
    )
    while hash_chunks := list(islice(hashes, _SLICES_PER_COUNT)):
        yield pa.record_batch(
            list(distinct_counts(np.concatenate(hash_chunks))), ["word", "count"]
        )


def _look_up_words(frequent: Broadcast, texts: pa.Array) -> pa.StructArray:
    words, log_counts = frequent.value
    offsets, hashes = word_hashes(texts, WHITE_SPACE)
    slots = hashes % len(words)
    word_log_counts = log_counts.take(slots) * (words.take(slots) == hashes)
    rare = np.flatnonzero(word_log_counts == 0)
    lengths = np.diff(offsets)
    sums = np.zeros(len(texts))
    sums[lengths > 0] = np.add.reduceat(word_log_counts, offsets[:-1][lengths > 0])
    return to_struct_array(
        n_words=lengths,
        frequent_logs=sums,
        rare=to_list_array(np.searchsorted(rare, offsets), hashes[rare]),
    )


@dataclass(frozen=True)
class UnigramModel:
    """Fitted model. ``tokens`` and ``distinct`` include the end token. ``counts`` has a ``count`` per ``word``."""

    texts: int
    tokens: int
    distinct: int
    counts: DataFrame
    frequent: Broadcast

    def first_look(self, text: Column | str = "text") -> Column:
        """Sum the log counts of a text's words in the broadcast table, and list the remaining words for ``scores``."""
        schema = "n_words bigint, frequent_logs double, rare array<bigint>"
        return map_slices(
            partial(_look_up_words, self.frequent),
            schema,
            normalize_text(text),
            _SLICE_BYTES,
        )

    def scores(self, lookups: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` for each row.

        ``lookups`` must be materialized, with a unique ``row`` key and the result of ``first_look`` in ``look``.
        """
        rare_words = lookups.select("row", explode("look.rare").alias("word"))
        rare_counts = join_salted(rare_words, self.counts, "word", sizes=self.counts)
        frequent_terms = lookups.select(
            "row",
            (col("look.n_words") + 1).alias("n_tokens"),
            (col("look.n_words") - size("look.rare") + int(self.texts > 0)).alias(
                "n_known"
            ),
            (col("look.frequent_logs") + math.log10(self.texts + 1)).alias("logs"),
        )
        score_terms = frequent_terms.union(
            rare_counts.select("row", lit(0), lit(1), log10(col("count") + 1))
        )
        return score_terms.groupBy("row").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (
                F.sum("logs")
                - F.sum("n_tokens") * math.log10(self.tokens + self.distinct + 1)
            ).alias("base_score"),
        )


def fit_unigram(docs: DataFrame, n_slots: int = BROADCAST_SLOTS) -> UnigramModel:
    """Fit the model on ``text``, treating null as empty. With no input rows, every token has probability one."""
    spark = docs.sparkSession
    prepare_workers(spark)
    partial_counts = docs.select(normalize_text().alias("text")).mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    by_slot = counts.where(col("count") > 1).groupBy(pmod("word", lit(n_slots)))
    top_words = by_slot.agg(
        max_by("word", "count"), log10(F.max("count") + 1)
    ).toArrow()
    slots, *columns = (column.to_numpy() for column in top_words.columns)
    words = np.zeros(n_slots, np.int64)
    log_counts = np.zeros(n_slots)
    words[slots], log_counts[slots] = columns
    n_distinct, n_words = counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_texts = docs.count()
    frequent = spark.sparkContext.broadcast((words, log_counts))
    return UnigramModel(
        n_texts, n_words + n_texts, n_distinct + int(n_texts > 0), counts, frequent
    )
