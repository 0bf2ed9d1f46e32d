"""Pack documents into training sequences using best-fit decreasing bin packing on a histogram of piece lengths.

Pieces of equal length are interchangeable, so planning needs only the count per length: at most ``capacity`` counts,
regardless of corpus size. The result is identical to running best-fit decreasing on individual pieces. Pieces are then
assigned to slots by a join on their length and their rank within that length.
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline_outer,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tiercast.functions.columns import integer_division
from tiercast.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
)
from tiercast.llm.text import map_slices, normalize_text
from tiercast.llm.tokens import Vocabulary
from tiercast.operators.joins import join_lookup
from tiercast.session import get_shuffle_partitions, materialize_as_parquet

CAPACITY = 2048


class SlotAssignment(NamedTuple):
    """Maps pieces of ``length``, starting at ``first_rank``, to consecutive sequences with ``filled`` tokens so far."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    filled: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> list[SlotAssignment]:
    """Build a best-fit decreasing plan for ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    Identically filled sequences are tracked as a single run. Each length adds at most two runs, and a run holds fewer
    than ``sqrt(2 * capacity)`` distinct lengths, so the plan size is bounded regardless of the counts.
    """
    plan = []
    open_runs = []
    n_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            best_fit_index = bisect_left(open_runs, (length,))
            is_new = best_fit_index == len(open_runs)
            free_space, first_sequence, n_available = (
                (capacity, n_sequences, count)
                if is_new
                else open_runs.pop(best_fit_index)
            )
            per_sequence = min(free_space // length, count - n_assigned)
            n_used = min(n_available, (count - n_assigned) // per_sequence)
            plan.append(
                SlotAssignment(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_sequence
            insort(
                open_runs, (free_space - per_sequence * length, first_sequence, n_used)
            )
            if is_new:
                n_sequences += n_used
            elif n_used < n_available:
                insort(
                    open_runs,
                    (free_space, first_sequence + n_used, n_available - n_used),
                )
    return plan


def _split_into_pieces(
    vocabulary: Vocabulary, capacity: int, with_ids: bool, texts: pa.Array
) -> pa.ListArray:
    offsets, ids = vocabulary.encode(texts)
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_lengths = np.full(piece_offsets[-1], capacity)
    piece_lengths[piece_offsets[:-1]] = doc_lengths - (piece_counts - 1) * capacity
    token_offsets = lengths_to_offsets(piece_lengths)
    fields = {
        "piece": concat_ranges(np.zeros_like(piece_counts), piece_counts).astype(
            np.int32
        ),
        "start": token_offsets[:-1] - np.repeat(offsets[:-1], piece_counts),
        "length": piece_lengths,
        "ids_crc32": np.array(
            [zlib.crc32(piece) for piece in np.split(ids, token_offsets[1:-1])]
        ),
    }
    if with_ids:
        fields["ids"] = to_list_array(token_offsets, ids.astype(np.int32))
    return to_list_array(piece_offsets, to_struct_array(**fields))


def _with_rank(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. The sort is salted so even a single length uses all tasks."""
    key_cols = ("doc_id", "piece", "start", "ids_crc32")
    pieces = pieces.withColumn(
        "lot",
        pmod(xxhash64(*key_cols), lit(get_shuffle_partitions(pieces.sparkSession))),
    )
    bucket_start = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        pieces.groupBy("length", "lot")
        .count()
        .select("length", "lot", bucket_start.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lot").orderBy(*key_cols)) - 1
    )
    return pieces.join(bucket_offsets, ["length", "lot"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, including an end-of-text token, and pack it into sequences of up to ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. The first piece may be shorter; the rest are full length. Returns
    one row per piece with ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, ``length``,
    ``ids_crc32``, ``sequence_id``, its ``offset`` in the sequence, and ``ids`` if ``with_ids`` is set. Pieces within a
    sequence are contiguous from offset 0.

    Null or empty text yields one piece containing the end-of-text token. Rows with a duplicate or null ``doc_id`` are
    packed normally. Other columns are ignored, and empty input yields empty output.
    """
    fields = "piece int, start bigint, length bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    pieces_col = map_slices(
        partial(_split_into_pieces, vocabulary, capacity, with_ids),
        f"array<struct<{fields}>>",
        normalize_text(),
    )
    pieces = materialize_as_parquet(docs.select("doc_id", inline_outer(pieces_col)))
    plan = plan_slots(dict(pieces.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(SlotAssignment._fields)).T
    slots = docs.sparkSession.createDataFrame(
        pa.table(list(columns.copy()), names=SlotAssignment._fields)
    )

    slot = col("rank") - col("first_rank")
    assigned = join_lookup(_with_rank(pieces), slots, ["length"], len(plan)).where(
        (slot >= 0) & (slot < col("pieces"))
    )
    return assigned.select(
        *pieces.drop("ids").columns,
        (col("first_sequence") + integer_division(slot, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("filled") + slot % col("per_sequence") * col("length")).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` into one row per sequence, along with the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
