import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from tests.llm import corpus
from tiercast.llm import tokens
from tiercast.llm.joins import join_salted
from tiercast.llm.text import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    iter_slices,
    split_words,
    normalize_text,
    word_hashes,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!aZ9é中😀\u00a0\u0085\u1680\u180e\u2003\u2028\u205f\u3000\x1c\x00",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


def split_by_offsets(offsets, ids) -> list[list[int]]:
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    column = pa.array(["left out", *texts])[1:]
    assert split_words(column, WHITE_SPACE).to_pylist() == list(
        map(corpus.spaced_words, texts)
    )
    assert split_words(column, NON_ALPHANUMERIC).to_pylist() == list(
        map(corpus.plain_words, texts)
    )


@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    texts = [
        *texts,
        " ".join(
            "a" * size + suffix
            for size in range(45)
            for suffix in ("", "b", "B", "\x00")
        ),
        *texts,
    ]
    offsets, hashes = word_hashes(pa.array(texts), WHITE_SPACE)
    pairs = {
        pair
        for text, text_hashes in zip(texts, split_by_offsets(offsets, hashes))
        for pair in zip(corpus.spaced_words(text), text_hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(hashes))


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_cached_encoding_matches_tokenizer(vocabulary, token_ids, texts):
    assert split_by_offsets(*vocabulary.encode(pa.array(texts))) == list(
        map(token_ids, texts)
    )


def test_encoding_is_correct_after_cache_eviction(vocabulary, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_IDS", 50)
    monkeypatch.setattr(tokens, "_encoder", cache(tokens._Encoder))
    for seed in range(4):
        texts = [corpus.generate_text(300, seed), corpus.generate_text(300, 0)]
        assert split_by_offsets(*vocabulary.encode(pa.array(texts))) == list(
            map(token_ids, texts)
        )


def test_normalizing_tokenizer_encodes_whole_texts(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Hello,  World.\n", ""]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert (
        split_by_offsets(
            *tokens.Vocabulary(spark, path, end_id=7).encode(pa.array(texts))
        )
        == expected
    )


def test_iter_slices_does_not_split_or_drop_texts():
    actual = [
        batch.to_pylist()
        for batch in iter_slices(
            pa.array(["ab", "", "cd", "longer than all", "e", ""]), 4
        )
    ]
    assert actual == [["ab", "", "cd"], ["longer than all"], ["e", ""]]


def test_invalid_utf8_becomes_replacement_character(spark):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(normalize_text()).first()[0] == "a\ufffdb"


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1500).selectExpr("id AS key", "-id AS value")
    assert corpus.collect_row_counts(
        join_salted(skewed_df, lookup_df, "key", how)
    ) == corpus.collect_row_counts(skewed_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    joined_df = join_salted(
        session.range(9000).withColumn("key", lit(0)),
        session.range(5).toDF("key"),
        "key",
    )
    assert (
        max(corpus.collect_row_counts(joined_df.select(spark_partition_id())).values())
        < 3000
    )
