import pytest

from tests.llm import corpus
from tiercast.llm.fingerprints import (
    FINGERPRINT_SIZE,
    to_hex,
    containment,
    estimate_distinct_shingles,
    fingerprint,
    merge_fingerprints_by_key,
    merge_fingerprints,
    resemblance,
)

BOOK_WORDS = corpus.generate_text(6000, "book").split()


def estimate_similarity_metrics(spark, pairs):
    df = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint("a"), fingerprint("b"))
        .toDF("a", "b")
    )
    return df.select(
        resemblance(df.a, df.b),
        containment(df.a, df.b),
        estimate_distinct_shingles(df.a),
    ).collect()


def exact_similarity_metrics(left: str, right: str) -> tuple:
    a = corpus.shingles(left)
    b = corpus.shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_metrics_are_exact_for_short_texts(spark):
    text = corpus.generate_text(100, 1)
    pairs = [
        (text, corpus.replace_words(text, 5, 50)),
        (text[:200], text),
        ("one two", "One\n two"),
        ("one two", "one"),
    ]
    assert estimate_similarity_metrics(spark, pairs) == [
        pytest.approx(exact_similarity_metrics(*pair)) for pair in pairs
    ]


def test_metrics_are_within_tolerance_for_long_texts(spark):
    pairs = [
        (" ".join(BOOK_WORDS[:3000]), " ".join(BOOK_WORDS[start:]))
        for start in (0, 700, 1500, 2400, 3000)
    ]
    for estimates, pair in zip(estimate_similarity_metrics(spark, pairs), pairs):
        assert estimates[:2] == pytest.approx(
            exact_similarity_metrics(*pair)[:2], abs=0.13
        )
        assert estimates[2] == pytest.approx(
            exact_similarity_metrics(*pair)[2], rel=0.25
        )


def test_empty_texts_match_each_other_and_are_contained_in_any_text(spark):
    assert estimate_similarity_metrics(
        spark, [(None, " "), ("", "word"), ("word", None)]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merging_overlapping_chunks_matches_full_text_fingerprint(spark):
    chunks = [
        ("book", " ".join(BOOK_WORDS[start : start + 504]))
        for start in range(0, len(BOOK_WORDS), 500)
    ]
    chunks_df = spark.createDataFrame(
        [*chunks, chunks[0], (None, None)], "hash string, text string"
    )
    chunks_df = corpus.with_conflicting_columns(chunks_df).withColumn(
        "fingerprint", fingerprint()
    )
    halves_df = spark.createDataFrame(
        [
            (
                " ".join(BOOK_WORDS),
                " ".join(BOOK_WORDS[:3004]),
                " ".join(BOOK_WORDS[3000:]),
            )
        ],
        ["w", "a", "b"],
    )
    expected, merged = halves_df.select(
        fingerprint("w"), merge_fingerprints(fingerprint("a"), fingerprint("b"))
    ).first()
    assert len(expected) == FINGERPRINT_SIZE and expected == merged
    assert dict(merge_fingerprints_by_key(chunks_df, "hash").collect()) == {
        "book": expected,
        None: [],
    }
    assert merge_fingerprints_by_key(chunks_df.limit(0), "hash").count() == 0


def test_fingerprint_handles_edge_cases_without_python_udfs(odd_docs, no_docs):
    result_df = odd_docs.select("text", to_hex(fingerprint()))
    rows = result_df.collect()
    assert [len(hex_string) for _, hex_string in rows] == [
        14 * min(FINGERPRINT_SIZE, len(corpus.shingles(text))) for text, _ in rows
    ]
    assert (
        len(set(rows)) == len({text for text, _ in rows})
        and no_docs.select(fingerprint()).count() == 0
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
