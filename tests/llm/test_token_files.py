import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, overlay

from tests.llm import corpus
from tiercast.llm.context_model import ESCAPE, ID_BITS, ContextModel
from tiercast.llm.queries import token_file_index
from tiercast.llm.range_coder import (
    STEPS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tiercast.llm.token_files import read_token_files, write_token_files


def bits_per_id(ids: np.ndarray, vocabulary_size: int) -> float:
    block = encode_block(ids, vocabulary_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 2, STEPS - 1, STEPS, STEPS + 1, 20_000]),
    st.sampled_from([1, 2, 300, 70_000]),
    st.integers(0),
)
def test_block_encoding_round_trips(count, vocabulary_size, seed):
    ids = (
        vocabulary_size - np.random.default_rng(seed).zipf(1.3, count)
    ) % vocabulary_size
    assert decode_block(encode_block(ids, vocabulary_size)).tolist() == ids.tolist()


def test_model_learns_each_context_order():
    rng = np.random.default_rng(0)
    noise = rng.integers(16, size=200_000)
    first_order = noise.tolist()
    second_order = noise.tolist()
    for i in np.flatnonzero(rng.random(len(noise)) < 0.95):
        first_order[i] = (first_order[i - 1] + 1) % 16
        second_order[i] = (second_order[i - 1] + second_order[i - 2] + 1) % 16
    assert 4 < bits_per_id(noise, 50_000) < 4.5
    assert (
        bits_per_id(np.array(first_order), 50_000) < 1
        and bits_per_id(np.array(second_order), 50_000) < 1
    )


def test_token_frequent_in_lower_order_context_gets_wider_interval():
    def pack_trigram(*ids: int) -> int:
        return ids[0] << 2 * ID_BITS | ids[1] << ID_BITS | ids[2]

    trigrams = [
        pack_trigram(1, 2, 3),
        pack_trigram(1, 2, 4),
        pack_trigram(0, 1, 2),
        *(pack_trigram(first, 2, 3) for first in range(5, 30)),
    ]
    model = ContextModel(32, np.array(trigrams))
    (state,) = model.states_after(np.array([pack_trigram(0, 1, 2)]))
    entries = model.entries[model.escapes[state - 1] + 1 : model.escapes[state] + 1]
    widths = dict(entries[:, [2, 1]].tolist())
    assert (
        list(widths) == [3, 4, ESCAPE]
        and widths[3] > widths[4]
        and sum(widths.values()) == model.totals[state]
    )


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(200) % 7, 7)
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [block[:-4], b"", *bit_flipped_blocks]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary size"):
        encode_block(np.array([7]), 7)


def test_edge_case_documents_round_trip_in_id_order(
    spark, odd_docs, vocabulary, token_ids, tmp_path
):
    path = str(tmp_path / "tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(odd_docs, path, vocabulary, block_ids=1000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (r[0], *token_ids(r[1])) for r in corpus.EDGE_CASE_ROWS
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    blocks_df = spark.read.parquet(path)
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 1

    blocks_df.withColumn("block", overlay("block", lit(b"????"), 21)).write.parquet(
        str(tmp_path / "damaged")
    )
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_empty_input_round_trips(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, str(tmp_path / "tokens"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0


def test_index_contains_offsets_and_checksums(spark, corpus_dir, token_ids):
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(corpus.UNIQUE_ROWS):
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_index(spark, corpus_dir).collect()) == expected
