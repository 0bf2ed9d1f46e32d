import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tiercast.llm.packing import assemble_sequences, pack_documents, plan_slots
from tiercast.llm.queries import packed_pieces


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def cut(ids: list[int], capacity: int) -> list[tuple]:
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    pieces = enumerate(zip([0, *ends], ends))
    return [
        (i, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4")))
        for i, (start, end) in pieces
    ]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_best_fit_decreasing(histogram):
    sequence_lengths = defaultdict(int)
    assigned_counts = Counter()
    for slots in plan_slots(histogram, 30):
        assert slots.first_rank == assigned_counts[slots.length]
        assigned_counts[slots.length] += slots.pieces
        for slot in range(slots.pieces):
            sequence_id = slots.first_sequence + slot // slots.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == slots.filled + slot % slots.per_sequence * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
    assert assigned_counts == histogram and sorted(
        sequence_lengths.values()
    ) == best_fit_decreasing(assigned_counts.elements(), 30)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)))) < 10 * 2048


def test_packs_edge_case_rows_without_token_loss_or_gaps(
    odd_docs, no_docs, vocabulary, token_ids
):
    packed_df = pack_documents(
        odd_docs, vocabulary, capacity=300, with_ids=True
    ).checkpoint()
    pieces = packed_df.collect()
    expected = Counter(
        (row[0], *piece)
        for row in corpus.EDGE_CASE_ROWS
        for piece in cut(token_ids(row[1]), 300)
    )
    assert Counter(piece[:5] for piece in pieces) == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids
        for p in pieces
    )
    assert sorted(map(len, sequences.values())) == best_fit_decreasing(
        [piece.length for piece in pieces], 300
    )
    assert pack_documents(no_docs, vocabulary).count() == 0


def test_splits_only_documents_exceeding_capacity(spark, vocabulary):
    docs_df = corpus.documents(spark, [" a" * 7, " a" * 8, " a" * 15])
    actual = sorted(
        pack_documents(docs_df, vocabulary, capacity=8)
        .select("doc_id", "piece", "length")
        .collect()
    )
    assert actual == [(0, 0, 8), (1, 0, 1), (1, 1, 8), (2, 0, 8), (2, 1, 8)]


def test_packing_overhead_is_at_most_one_percent(spark, sample_root):
    sequence_lengths = (
        packed_pieces(spark, str(sample_root / "sf0.01"))
        .toPandas()
        .groupby("sequence_id")["length"]
        .sum()
    )
    assert (
        sequence_lengths.max() <= 2048
        and len(sequence_lengths) <= 1.01 * sequence_lengths.sum() / 2048
    )
