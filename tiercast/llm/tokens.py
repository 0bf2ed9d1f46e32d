"""Subword tokenization using a ``tokenizers`` vocabulary file, with a per-worker cache of each word's token ids."""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tiercast.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    fibonacci_hash,
    lengths_to_offsets,
    concat_ranges,
)
from tiercast.llm.text import iter_slices

END_ID = 0
DEFAULT_FILE = "byte_bpe_50k.json"

_SLOT_BITS = 20
_CACHED_IDS = 12_000_000
_SLICE_BYTES = 1 << 19
_CACHED_BYTES = 15
_WORDS_PER_CALL = 4096
# A space followed by Latin or Cyrillic letters. No token spans two such words, so they can skip regex splitting.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
_WORDS_PER_RUN = 128
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _word_bounds(bounds: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Return the offsets where the text can be split without changing its byte-level tokenization.

    These are the text boundaries, a space or newline after a non-whitespace character, and a comma or period after a
    lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    previous, current = content[:-1], content[1:]
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(",")) | (current == ord("."))
    is_boundary[1:-1] = is_space & (previous > ord(" ")) | is_punct & (
        previous >= ord("a")
    ) & (previous <= ord("z"))
    after_non_ascii = np.flatnonzero(is_space & (previous >= 0x80)) + 1
    is_boundary[after_non_ascii] = ~np.isin(
        content[after_non_ascii - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _word_keys(
    word_offsets: np.ndarray, content: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's length and first 15 bytes into a two-integer cache key, unique for words up to 15 bytes."""
    windows = np.ndarray(len(content) + 8, "<u8", np.pad(content, (0, 16)), strides=1)
    sizes = np.minimum(np.diff(word_offsets), _CACHED_BYTES + 1)
    masks = np.array(
        [(1 << 8 * min(max(size, 0), 8)) - 1 for size in range(-8, _CACHED_BYTES + 1)],
        np.uint64,
    )
    heads = windows[word_offsets[:-1]] & masks[8:].take(sizes, mode="clip")
    tails = windows[8:][word_offsets[:-1]] & masks[: _CACHED_BYTES + 1].take(
        sizes, mode="clip"
    )
    return heads.view(np.int64), tails.view(np.int64) | sizes << 56


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    has_boundary_sensitive_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or not re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_standard_byte_level
        and tokenizer.normalizer is None
        and not has_boundary_sensitive_tokens
    )


def _ids(
    tokenizer: Tokenizer, inputs: list, is_pretokenized: bool = False
) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(
        inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


class _Encoder:
    """Produces the same ids as the tokenizer, using a bounded per-word cache for byte-level vocabularies."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core, so extra threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_words(self.tokenizer)
        self.unsplit = Tokenizer(self.tokenizer.model)
        self.unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])
        self._forget(0)

    def _forget(self, min_capacity: int) -> None:
        """Reset the cache. Each slot holds a word's key, and the offset and count of its ids in ``self.ids``."""
        self.slots = np.zeros((1 << _SLOT_BITS, 4), np.int64)
        self.ids = np.empty(
            max(_CACHED_IDS, min_capacity), np.min_scalar_type(len(self.token_bytes))
        )
        self.used = 0

    def _ask(self, words: pa.Array, plain: bool) -> np.ndarray:
        """Tokenize ``words`` and return their concatenated ids."""
        if not plain:
            return _ids(
                self.tokenizer, [words.to_numpy(zero_copy_only=False).tolist()], True
            ).values.to_numpy()
        bounds, content = from_binary_array(words)
        runs = to_binary_array(
            np.append(bounds[:-1:_WORDS_PER_RUN], bounds[-1]), content, pa.string()
        )
        return _ids(self.unsplit, runs.to_pylist()).values.to_numpy()

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize ``words``, append their ids to ``self.ids``, and return each word's offset and id count."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        groups = {False: words.filter(~is_plain), True: words.filter(is_plain)}
        batches = (
            (plain, i)
            for plain, group in groups.items()
            for i in range(0, len(group), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                self._ask(groups[plain][i : i + _WORDS_PER_CALL], plain)
                for plain, i in batches
            ]
        )
        bounds = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]),
            from_binary_array(pa.concat_arrays(groups.values()))[0],
        )
        id_spans = np.empty((len(words), 2), np.int64)
        id_spans[np.argsort(is_plain, kind="stable")] = np.column_stack(
            [self.used + bounds[:-1], np.diff(bounds)]
        )
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return id_spans

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return _ids(self.tokenizer, texts.to_pylist())
        bounds, content = from_binary_array(texts)
        if self.used + len(content) > len(self.ids):
            self._forget(len(content))
        word_offsets = _word_bounds(bounds, content)
        heads, tails = _word_keys(word_offsets, content)
        slots = fibonacci_hash(fibonacci_hash(heads, 56) ^ tails, _SLOT_BITS)
        entries = self.slots.take(slots, axis=0)
        cache_misses = np.flatnonzero(
            (entries[:, 0] != heads) | (entries[:, 1] != tails)
        )
        if len(cache_misses):
            words = (
                to_binary_array(word_offsets, content, pa.string())
                .take(cache_misses)
                .dictionary_encode()
            )
            id_spans = self._learn(words.dictionary).take(
                words.indices.to_numpy(), axis=0
            )
            entries[cache_misses] = np.column_stack(
                [heads[cache_misses], tails[cache_misses], id_spans]
            )
            cacheable = cache_misses[tails[cache_misses] >> 56 <= _CACHED_BYTES]
            self.slots[slots[cacheable]] = entries[cacheable]
        counts = entries[:, 3].copy()
        return to_list_array(
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, bounds)],
            self.ids.take(concat_ranges(entries[:, 2], counts)),
        )


_encoder = lru_cache(maxsize=1)(_Encoder)


class Vocabulary:
    """A tokenizer definition, read on the driver and broadcast so that executors don't need a copy of the file.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        self.size = 1 + max(
            len(config["model"]["vocab"]) - 1,
            end_id,
            *(tok["id"] for tok in config["added_tokens"]),
        )
        self.digest = xxhash.xxh3_64_hexdigest(definition.encode())
        self.end_id = end_id
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``texts``, appending the end id to each. Return offsets and little-endian unsigned 32-bit ids."""
        encoded = pa.concat_arrays(
            map(
                _encoder(self._definition.value).encode,
                iter_slices(texts, _SLICE_BYTES),
            )
        )
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return offsets + np.arange(len(offsets)), ids.astype("<u4")
