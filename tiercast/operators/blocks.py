"""Helpers for Python tasks: NumPy access to Arrow batches, and mergeable partial aggregates."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tiercast.schema import KEY


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a 1-D array with NaN for nulls, or a 2-D array if it holds equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from 1-D and 2-D arrays, repeating scalars on every row."""
    n_rows = next(
        len(values) for values in columns.values() if isinstance(values, np.ndarray)
    )
    ordered = (columns[name] for name in schema.names)
    arrays = [
        (
            to_arrow(values)
            if isinstance(values, np.ndarray)
            else pa.repeat(values, n_rows)
        )
        for values in ordered
    ]
    return pa.RecordBatch.from_arrays(
        [array.cast(dtype) for array, dtype in zip(arrays, schema.types)], schema=schema
    )


class Block:
    """A batch of rows whose columns are loaded lazily by name and cached as NumPy arrays."""

    def __init__(self, read_column: Callable[[str], np.ndarray], rows: int):
        self._read = read_column
        self._rows = rows
        self._columns: dict[str, np.ndarray] = {}
        self._draws: dict[int, np.ndarray] = {}
        self._reusable = (None, None)

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Block":
        return cls(lambda name: to_numpy(batch[name]), batch.num_rows)

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._columns:
            self._columns[name] = self._read(name)
        return self._columns[name]

    def where(self, mask: np.ndarray) -> "Block":
        read_column = self._read
        return Block(lambda name: read_column(name)[mask], int(mask.sum()))

    def reuse(self, key, compute: Callable[[], object]):
        """Return ``compute()``, cached for the most recent key. Consecutive jobs often need the same result."""
        if self._reusable[0] != key:
            self._reusable = (key, compute())
        return self._reusable[1]

    def draws(self, seed: int) -> np.ndarray:
        """Return 64 pseudo-random bits per row, derived only from the row key and seed (SplitMix64 finalizer)."""
        if seed not in self._draws:
            bits = self[KEY].astype(np.uint64) + np.uint64(
                (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
            )
            bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
            bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
            self._draws[seed] = bits ^ (bits >> 31)
        return self._draws[seed]


@dataclass(frozen=True)
class Sample:
    """A mergeable, fixed-size uniform sample that keeps the rows with the smallest random draws (bottom-k)."""

    size: int
    draws: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, size: int, draws: np.ndarray, rows: np.ndarray) -> "Sample":
        bottom_k = np.argsort(draws, kind="stable")[:size]
        return cls(size, draws[bottom_k], rows[bottom_k])

    def __add__(self, other: "Sample") -> "Sample":
        return Sample.of(
            self.size,
            np.concatenate([self.draws, other.draws]),
            np.concatenate([self.rows, other.rows]),
        )


def add(left, right):
    """Merge partial aggregates with ``+``, combining tuples element-wise and treating ``None`` as the identity."""
    if left is None or right is None:
        return right if left is None else left
    return tuple(map(add, left, right)) if isinstance(left, tuple) else left + right
