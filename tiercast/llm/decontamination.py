"""Detect and remove training documents that contain benchmark text.

Each task builds word-level suffix arrays over its documents, one bounded-size shard at a time, and binary-searches
them for each suffix of each benchmark item. The benchmark is broadcast in bounded-size partitions, so the corpus is
never shuffled. Words are compared by value rather than by hash, so every match is exact.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tiercast.llm.arrays import to_list_array, to_struct_array, concat_ranges
from tiercast.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tiercast.llm.suffix_array import NO_SYMBOL, SuffixArray
from tiercast.llm.text import NON_ALPHANUMERIC, map_slices, split_words, normalize_text
from tiercast.session import materialize_as_parquet

MIN_WORDS = 10
SHARD_BYTES = 2 << 20
PART_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "array<struct<start bigint, length bigint, item_id string, item_start bigint>>"
)


@dataclass(frozen=True)
class _Items:
    """Benchmark items encoded as one sequence of indices into ``words``, plus the suffixes long enough to match."""

    ids: pa.Array
    words: pa.Array
    sequence: np.ndarray
    firsts: np.ndarray
    suffixes: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, min_words: int) -> "_Items":
        word_lists = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        words = word_lists.values.dictionary_encode()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        lengths = np.diff(offsets)
        starts = offsets[:-1] + np.arange(len(lengths))
        min_lengths = np.clip(lengths, 1, min_words)
        sequence = np.insert(words.indices.to_numpy(), offsets[1:], NO_SYMBOL)
        suffixes = concat_ranges(starts, lengths - min_lengths + 1)
        ids = items["item_id"].combine_chunks().cast(pa.string())
        return cls(
            ids,
            words.dictionary,
            sequence,
            starts,
            suffixes,
            np.repeat(min_lengths, lengths - min_lengths + 1),
        )


def _match_shard(benchmark: Broadcast, texts: pa.Array) -> pa.StructArray:
    items = benchmark.value
    word_lists = split_words(texts, NON_ALPHANUMERIC)
    words = word_lists.values.dictionary_encode()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    index = SuffixArray(
        np.insert(
            words.indices.to_numpy(),
            offsets[1:],
            len(words.dictionary) + np.arange(len(texts)),
        )
    )
    symbol_map = np.append(
        pc.index_in(items.words, words.dictionary).fill_null(NO_SYMBOL).to_numpy(),
        NO_SYMBOL,
    )
    shard_pos, benchmark_pos, lengths = index.maximal_matches(
        symbol_map[items.sequence], items.suffixes, items.needed
    ).T
    doc_starts = offsets + np.arange(len(offsets))
    item_indices = np.searchsorted(items.firsts, benchmark_pos, "right") - 1
    matches = to_struct_array(
        start=shard_pos
        - doc_starts[np.searchsorted(doc_starts, shard_pos, "right") - 1],
        length=lengths.copy(),
        item_id=items.ids.take(item_indices),
        item_start=benchmark_pos - items.firsts[item_indices],
    )
    return to_struct_array(
        n_words=np.diff(offsets),
        matches=to_list_array(np.searchsorted(shard_pos, doc_starts), matches),
    )


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, min_words: int, part_bytes: int
) -> DataFrame:
    """Return the passthrough struct with ``n_words`` and ``matches``. Scans the corpus once per benchmark partition."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), normalize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0] or 1
    )
    num_parts = -(-total_bytes // part_bytes)
    df = pack_passthrough_columns(docs, matches=array().cast(_MATCHES_SCHEMA))
    for part_id in range(num_parts):
        part_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part_id
        ).toArrow()
        search = partial(
            _match_shard,
            docs.sparkSession.sparkContext.broadcast(_Items.of(part_items, min_words)),
        )
        result = map_slices(
            search,
            f"n_words bigint, matches {_MATCHES_SCHEMA}",
            normalize_text(f"{PASSTHROUGH_COLUMN}.text"),
            SHARD_BYTES,
        )
        df = (materialize_as_parquet(df) if part_id else df).withColumn("found", result)
        matches = sort_array(concat("matches", "found.matches"))
        df = df.select(PASSTHROUGH_COLUMN, "found.n_words", matches.alias("matches"))
    return df


def _count_covered_words(matches: Column) -> Column:
    def merge_span(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_span
    )["words"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row of ``docs`` with the overlap between its full ``text`` and the ``benchmark`` items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``matches`` lists the maximal exact matches of at least
    ``min_words`` words, or of an entire shorter item, each with its ``start`` word, ``length``, ``item_id`` and
    ``item_start``. ``n_hit`` counts how many of the ``n_words`` words are covered by a match, ``item_ids`` lists the
    distinct matched items sorted as strings, and ``contaminated`` is true if there is any match.

    Null text is treated as empty, and items without words never match. Items with the same id count as one, and a null
    id becomes the empty string. Duplicate documents are preserved, either DataFrame may be empty, and the new columns
    replace existing columns of the same name.
    """
    matches = col("matches")
    summary_cols = {
        "n_hit": _count_covered_words(matches),
        "item_ids": sort_array(array_distinct(matches["item_id"])),
        "longest_match": coalesce(array_max(matches["length"]), lit(0)),
        "contaminated": size(matches) > 0,
    }
    df = _match_documents(docs, benchmark, min_words, part_bytes).withColumns(
        summary_cols
    )
    return unpack_passthrough_columns(df, "n_words", *summary_cols, "matches")


def longest_match_per_item(annotated_docs: DataFrame) -> DataFrame:
    """Return each matched item's longest match and its location, breaking ties by lowest ``doc_id``.

    Expects the output of ``find_contamination``.
    """
    matches = annotated_docs.select("doc_id", inline("matches"))
    sort_key = struct(
        (-col("length")).alias("shortness"), "doc_id", "start", "item_start", "length"
    )
    longest = matches.groupBy("item_id").agg(
        F.min(sort_key).alias("best"), count("*").alias("n_matches")
    )
    return longest.select(
        "item_id",
        "best.length",
        "best.doc_id",
        "best.start",
        "best.item_start",
        "n_matches",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Filter out the documents that ``find_contamination`` would flag, leaving the remaining rows unchanged."""
    return unpack_passthrough_columns(
        _match_documents(docs, benchmark, min_words, part_bytes).where(
            size("matches") == 0
        )
    )
