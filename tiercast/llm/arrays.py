"""NumPy and Arrow helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    # Arrow's cumulative sum is several times faster than NumPy's.
    offsets[1:] = pc.cumulative_sum(np.asarray(lengths, np.int64)).to_numpy()
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values, axis=None)
    starts = run_starts(sorted_values)
    return sorted_values.take(starts), np.diff(starts, append=len(sorted_values))


def update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the unsigned 64-bit hash states after mixing in ``values`` with the SplitMix64 finalizer."""
    mixed = state ^ values
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ mixed >> 31


def fibonacci_hash(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash 64-bit integers uniformly to ``num_bits`` bits using golden-ratio multiplication."""
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - num_bits)
    ).view(np.int64)


def bounded_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield consecutive slices of lists totaling at most ``max_elements``. An oversized list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_elements, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(
    offsets: np.ndarray, values: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Convert each list to one binary or string value containing the raw bytes of its elements."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    )


def from_binary_array(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and zero-copy values of a string or binary array. The inverse of ``to_binary_array``."""
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values
