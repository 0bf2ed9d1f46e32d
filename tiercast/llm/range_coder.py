"""Range coding for blocks of token ids, using an adaptive mixture of order-0 to order-2 predictions.

A block is split into lanes of ``STEPS`` ids. Each lane has its own range coder; all run in lockstep and share one
``ContextModel``, so a step takes a few vectorized operations. The model starts empty in every block and is refitted
on all ids coded so far whenever their count has tripled. The decoder does the same, so no statistics are stored.

Layout, little-endian: the magic ``TCR1``, the CRC-32 of all that follows, the vocabulary size, the number of ids, their
CRC-32 as unsigned 32-bit integers, and then the 32-bit code words in the order the decoder reads them.
"""

import struct
import zlib

import numpy as np

from tiercast.llm.context_model import (
    ESCAPE,
    ID_BITS,
    UNIFORM_STATE,
    ContextModel,
    EncoderLookup,
    DecoderLookup,
    last_ids,
)

MAGIC = b"TCR1"
STEPS = 1000

_REFRESH_STEPS = frozenset(3**power for power in range(6))
_WORD_BITS = 32
_MIN_SPAN = 1 << 28
_ALL_LANES = slice(None)
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or its decoded ids fail checksum validation."""


class _LaneState:
    """State kept in sync by the encoder and decoder: id history, the model, and each lane's context state and span."""

    def __init__(
        self,
        count: int,
        vocabulary_size: int,
        lookup_cls: type[EncoderLookup] | type[DecoderLookup],
    ):
        self.steps = min(count, STEPS)
        self.numbers = np.arange(-(-count // STEPS))
        self.trigrams = np.zeros((max(_REFRESH_STEPS), len(self.numbers)), np.int64)
        self.states = np.full(len(self.numbers), UNIFORM_STATE)
        self.spans = np.full(len(self.numbers), 1 << _WORD_BITS)
        self._vocabulary_size = vocabulary_size
        self._finder = lookup_cls
        self._learn(0)

    def _learn(self, steps: int) -> None:
        self.model = ContextModel(self._vocabulary_size, self.trigrams[:steps])
        self.find = self._finder(self.model)

    def units(self, lanes) -> np.ndarray:
        """Return each lane's span divided by the total frequency of its current state."""
        return self.spans[lanes] // self.model.totals.take(self.states[lanes])

    def narrow(
        self, lanes, units: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow spans to ``entries``. Return the ids, lower-bound deltas, renormalized lanes and escaped lanes."""
        lows, widths, ids, self.states[lanes] = self.model.entries.take(
            entries, axis=0
        ).T
        self.spans[lanes] = spans = units * widths
        ids = np.ascontiguousarray(ids)
        (renormalized,), (escaped,) = (spans < _MIN_SPAN).nonzero(), (
            ids == ESCAPE
        ).nonzero()
        if lanes is not _ALL_LANES:
            renormalized = lanes.take(renormalized)
            escaped = lanes.take(escaped)
        self.spans[renormalized] <<= _WORD_BITS
        return ids, units * lows, renormalized, escaped

    def finish_step(self, step: int, ids: np.ndarray) -> None:
        if step < len(self.trigrams):
            self.trigrams[step] = last_ids(self.trigrams[step - 1], 2) << ID_BITS | ids
        if step + 1 in _REFRESH_STEPS:
            self._learn(step + 1)
            self.states = self.model.states_after(self.trigrams[step])


def _code_words(range_updates: list[tuple], n_lanes: int) -> np.ndarray:
    """Build the code words by summing the lower-bound deltas in reverse order, so no carry is ever pending."""
    values = np.zeros(n_lanes, np.int64)
    words = []
    for active, low_deltas, renormalized in reversed(range_updates):
        words.append(values[renormalized].astype("<u4"))
        values[renormalized] >>= _WORD_BITS
        values[active] += low_deltas
    return np.concatenate([values.astype("<u4"), *reversed(words)])


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode ``ids``, which may be empty, as a self-contained block. Every id must be below ``vocabulary_size``."""
    if vocabulary_size > 1 << ID_BITS or ids.max(initial=0) >= vocabulary_size:
        raise ValueError(
            f"ids must lie below the vocabulary size, which may be at most {1 << ID_BITS}"
        )
    lanes = _LaneState(len(ids), vocabulary_size, EncoderLookup)
    grid = np.pad(ids, (0, lanes.steps * len(lanes.numbers) - len(ids))).reshape(
        len(lanes.numbers), lanes.steps
    )
    range_updates = []
    for step, step_ids in enumerate(np.ascontiguousarray(grid.T, np.int32)):
        active = _ALL_LANES
        while active is _ALL_LANES or len(active):
            entries = lanes.find(lanes.states[active], step_ids[active])
            _, low_deltas, renormalized, escaped = lanes.narrow(
                active, lanes.units(active), entries
            )
            range_updates.append((active, low_deltas, renormalized))
            active = escaped
        lanes.finish_step(step, step_ids)
    header = _HEADER.pack(vocabulary_size, len(ids), zlib.crc32(ids.astype("<u4")))
    body = header + _code_words(range_updates, len(lanes.numbers)).tobytes()
    return _FRAME.pack(MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian unsigned 32-bit ids. Raises ``CorruptBlockError`` if it is corrupt."""
    body = block[_FRAME.size :]
    if len(body) < _HEADER.size or _FRAME.unpack_from(block) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    vocabulary_size, count, checksum = _HEADER.unpack_from(body)
    lanes = _LaneState(count, vocabulary_size, DecoderLookup)
    values, words = np.split(
        np.frombuffer(body, "<u4", offset=_HEADER.size).astype(np.int64),
        [len(lanes.numbers)],
    )
    grid = np.empty((lanes.steps, len(lanes.numbers)), "<i4")
    for step, step_ids in enumerate(grid):
        active = _ALL_LANES
        while active is _ALL_LANES or len(active):
            units = lanes.units(active)
            entries = lanes.find(lanes.states[active], values[active] // units)
            step_ids[active], low_deltas, renormalized, escaped = lanes.narrow(
                active, units, entries
            )
            values[active] -= low_deltas
            values[renormalized] = (
                values[renormalized] << _WORD_BITS | words[: len(renormalized)]
            )
            words = words[len(renormalized) :]
            active = escaped
        lanes.finish_step(step, step_ids)
    ids = grid.T.ravel()[:count].view("<u4")
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids
