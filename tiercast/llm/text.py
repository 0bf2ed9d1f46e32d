"""Helpers for passing text to Python workers in size-limited slices, and for vectorized word splitting."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tiercast.llm.arrays import (
    update_hash,
    to_binary_array,
    to_list_array,
    bounded_slices,
    from_binary_array,
    lengths_to_offsets,
)
from tiercast.session import ship_package

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

# The two sets of word separators. Non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_UPPER = string.ascii_uppercase.encode()
_LEADING_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTORIZED_BYTES = 32


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and limit the session's Arrow batch size to a few slices.

    By default a batch of documents is tens of megabytes, and an executor holds several copies of it off-heap.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def normalize_text(column: Column | str = "text") -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_bytes`` without splitting any text. An oversized text gets its own slice."""
    return (
        texts[row_slice]
        for row_slice in bounded_slices(from_binary_array(texts)[0], max_bytes)
    )


def _release_free_memory() -> None:
    """Release unused Arrow memory. Reused workers would otherwise retain the peak allocation of earlier tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    schema: str,
    column: Column,
    max_bytes: int = SLICE_BYTES,
):
    """Apply ``function`` to slices of a non-null string or binary column. It must return one value per row."""
    prepare_workers(SparkSession.active())
    has_started = False

    def process_batch(values: pa.Array) -> pa.Array:
        nonlocal has_started
        if not has_started:
            has_started = True
            _release_free_memory()
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_slices(values, max_bytes)]
        )

    return arrow_udf(process_batch, schema)(column)


def _word_spans(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, ...]:
    """Return per-text word offsets, the bytes (A-Z lowercased, separators as spaces), and word starts and lengths."""
    text_offsets, content = from_binary_array(texts)
    table = bytes.maketrans(
        _UPPER + separators, _UPPER.lower() + b" " * len(separators)
    )
    content = np.frombuffer(content.tobytes().translate(table), np.uint8)
    in_word = content != ord(" ")
    mid_word = np.zeros(len(content) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=mid_word[1:-1])
    mid_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    return (
        np.searchsorted(starts, text_offsets),
        content,
        starts,
        np.flatnonzero(in_word & ~mid_word[1:]) + 1 - starts,
    )


def split_words(texts: pa.Array, separators: bytes) -> pa.ListArray:
    """Split each text into non-empty words on the ASCII ``separators``, lowercasing A-Z."""
    offsets, content, _, sizes = _word_spans(texts, separators)
    return to_list_array(
        offsets,
        to_binary_array(
            lengths_to_offsets(sizes), content[content != ord(" ")], pa.string()
        ),
    )


def word_hashes(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and 64-bit hashes for the words of ``split_words``. Short words are hashed in 8-byte chunks."""
    offsets, content, starts, sizes = _word_spans(texts, separators)
    windows = np.ndarray(len(content), "<u8", np.pad(content, (0, 8)), strides=1)
    hashes = sizes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    pending = slice(None)
    for byte_offset in range(0, _VECTORIZED_BYTES, 8):
        chunks = windows[starts[pending] + byte_offset] & _LEADING_BYTES.take(
            sizes[pending] - byte_offset, mode="clip"
        )
        hashes[pending] = update_hash(hashes[pending], chunks)
        pending = np.flatnonzero(sizes > byte_offset + 8)
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(content[starts[i] :][: sizes[i]]) for i in pending),
        "u8",
    )
    return offsets, hashes.view(np.int64)
