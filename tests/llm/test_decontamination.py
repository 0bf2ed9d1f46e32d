from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tiercast.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_match_per_item,
)
from tiercast.llm.suffix_array import NO_SYMBOL, SuffixArray

SYMBOLS = st.lists(st.integers(0, 2), min_size=3, max_size=60)


def maximal_matches(
    text: list, item: list, min_length: int
) -> list[tuple[int, int, int]]:
    matches = []
    for text_pos in (i for i, word in enumerate(text) if word in item):
        for item_pos in range(len(item)):
            length = 0
            max_length = min(len(text) - text_pos, len(item) - item_pos)
            while (
                length < max_length
                and text[text_pos + length] == item[item_pos + length]
            ):
                length += 1
            if length >= min_length and not (
                text_pos and item_pos and text[text_pos - 1] == item[item_pos - 1]
            ):
                matches.append((text_pos, item_pos, length))
    return matches


def expected_matches(text: str | None) -> list[tuple]:
    items = [
        (str(item_id), corpus.plain_words(item))
        for item_id, item in corpus.BENCHMARK_ITEMS
    ]
    return sorted(
        (text_pos, length, item_id, item_pos)
        for item_id, item in items
        for text_pos, item_pos, length in maximal_matches(
            corpus.plain_words(text), item, min(10, len(item))
        )
    )


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS, st.integers(1, 3))
def test_suffix_array_is_sorted_and_finds_all_maximal_matches(text, item, min_length):
    symbols = [*text, 3]
    index = SuffixArray(np.array(symbols))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    starts = np.arange(len(item) - min_length + 1)
    actual = index.maximal_matches(
        np.array([*item, NO_SYMBOL]), starts, np.full(len(starts), min_length)
    )
    assert list(map(tuple, actual.tolist())) == maximal_matches(text, item, min_length)


@pytest.mark.parametrize("part_bytes", [150, 1 << 20])
def test_edge_cases_match_reference_regardless_of_benchmark_partitioning(
    spark, odd_docs, part_bytes
):
    benchmark = spark.createDataFrame(
        [*corpus.BENCHMARK_ITEMS, corpus.BENCHMARK_ITEMS[0]], corpus.BENCHMARK_SCHEMA
    )
    rows = find_contamination(odd_docs, benchmark, part_bytes=part_bytes).collect()
    assert (
        Counter(row[:5] for row in rows) == Counter(corpus.EDGE_CASE_ROWS)
        and sum(row.contaminated for row in rows) == 3
    )
    for row in rows:
        matches = expected_matches(row.text)
        hit_positions = {
            position
            for start, length, *_ in matches
            for position in range(start, start + length)
        }
        assert (row.matches, row.n_words, row.n_hit) == (
            matches,
            len(corpus.plain_words(row.text)),
            len(hit_positions),
        )
        assert (
            row.item_ids == sorted({match[2] for match in matches})
            and row.carried == "mine"
        )


def test_decontaminate_preserves_clean_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame(corpus.BENCHMARK_ITEMS, corpus.BENCHMARK_SCHEMA)
    clean_df = decontaminate(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    expected = [row for row in corpus.EDGE_CASE_ROWS if not expected_matches(row[1])]
    assert Counter(row[:5] for row in clean_df.collect()) == Counter(expected)
    assert decontaminate(odd_docs, benchmark.limit(0)).count() == len(
        corpus.EDGE_CASE_ROWS
    )
    assert decontaminate(no_docs, benchmark).count() == 0


def test_match_requires_ten_words_within_one_document(spark):
    item = corpus.generate_text(30, "item").split()
    docs = corpus.documents(
        spark,
        map(
            " ".join, [item[:9], item[9:18], item[3:13], ["x", *item[5:25]], item[5:25]]
        ),
    )
    result_df = find_contamination(
        docs.coalesce(1),
        spark.createDataFrame([(None, " ".join(item))], corpus.BENCHMARK_SCHEMA),
    )
    assert [row.longest_match for row in result_df.collect()] == [0, 0, 10, 20, 20]
    assert longest_match_per_item(result_df).collect() == [("", 20, 3, 1, 5, 3)]
