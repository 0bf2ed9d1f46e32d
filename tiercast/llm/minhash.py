"""Shingle sets and their circulant MinHash signatures (C-MinHash, Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash uses only two: the first permutes the shingles
over the hash universe, and the second is circularly shifted by one position per coordinate to produce all the minima.
A shingle's hash values for all coordinates are therefore one contiguous slice of a lookup table.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from tiercast.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    run_starts,
)
from tiercast.llm.text import WHITE_SPACE, map_slices, split_words, normalize_text
from tiercast.schema import SEED

SHINGLE_WORDS = 5
PARITY_WORDS = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512


def _update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (state ^ values) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def shingle_sets(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in ascending order.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    word_lists = split_words(texts, WHITE_SPACE)
    words = word_lists.values.dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64).take(
        words.indices.to_numpy()
    )
    offsets = word_lists.offsets.to_numpy()
    lengths = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_words), 0)
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        shingles = _update_hash(shingles, padded[shift : shift + len(shingles)])
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    stops = starts + np.maximum(lengths - shingle_words + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [values[run_starts(values)] for values in sorted_shingles]


@lru_cache(maxsize=1)
def _permutations(
    universe_bits: int, coordinates: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second in which column ``k`` is circularly shifted by ``k``."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(1 << universe_bits, dtype=np.uint32))
        for _ in range(2)
    )
    return first, sliding_window_view(
        np.append(second, second[: coordinates - 1]), coordinates
    )


@dataclass(frozen=True)
class CirculantMinHash:
    """Builds signatures of length ``bands * rows``. Two sets share an LSH bucket if all rows of a band match."""

    bands: int
    rows: int
    shingle_words: int = SHINGLE_WORDS
    universe_bits: int = 22
    seed: int = SEED

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        false_negative_rate: float = 1e-6,
        coordinates: int = 288,
    ) -> "CirculantMinHash":
        """Choose the most rows per band that stay within ``false_negative_rate`` for pairs at ``similarity``."""
        for rows in range(16, 0, -1):
            bands = (
                math.ceil(
                    math.log(false_negative_rate) / math.log1p(-(similarity**rows))
                )
                if similarity < 1
                else 1
            )
            if bands * rows <= coordinates:
                return cls(bands, rows)
        raise ValueError(
            f"a similarity of {similarity} needs more than {coordinates} coordinates"
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_permutation, circulant_table = _permutations(
            self.universe_bits, self.bands * self.rows, self.seed
        )
        indices = initial_permutation[shingles >> np.uint64(64 - self.universe_bits)]
        minima = np.full(circulant_table.shape[1], len(initial_permutation), np.uint32)
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            np.minimum(
                minima,
                circulant_table[indices[start : start + _SHINGLES_PER_BATCH]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, self.shingle_words)
        signatures = np.array([self.signature(shingles) for shingles in sets]).reshape(
            len(sets), self.rows, self.bands
        )
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        for row in range(self.rows):
            buckets = _update_hash(buckets, signatures[:, row])
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            buckets=to_list_array(
                np.arange(len(sets) + 1) * self.bands, buckets.ravel().view(np.int64)
            ),
        )

    def sketch(self, text: Column | str = "text") -> Column:
        """Return a text's ``n_shingles``, the ``digest`` of its shingle set, and its LSH ``buckets``, one per band."""
        return map_slices(
            self._sketch,
            "n_shingles bigint, digest binary, buckets array<bigint>",
            normalize_text(text),
        )

    def _full_set(self, texts: pa.Array) -> pa.StructArray:
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(texts, self.shingle_words)
        ]
        n_bits = 64 * PARITY_WORDS
        parities = [
            np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1)
            for shingles in sets
        ]
        return to_struct_array(
            shingles=to_list_array(
                lengths_to_offsets([len(shingles) for shingles in sets]),
                np.concatenate(sets),
            ),
            parity=to_list_array(
                np.arange(len(sets) + 1) * PARITY_WORDS,
                np.concatenate(parities).view(np.int64),
            ),
        )

    def full_set(self, text: Column | str = "text") -> Column:
        """Return all of a text's ``shingles`` and a ``parity`` bitmap in which each shingle toggles one bit.

        Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the
        symmetric difference of their sets.
        """
        return map_slices(
            self._full_set,
            "shingles array<bigint>, parity array<bigint>",
            normalize_text(text),
        )
