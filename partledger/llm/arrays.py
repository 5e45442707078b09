"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

For n segments, ``offsets`` always has n + 1 entries: the start of each segment, followed by the end of the last.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_POWERS = 1 << 19


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span of unsigned symbols, in constant time per span."""
    powers, inverse_powers = _get_hash_powers(
        max(_MIN_POWERS, 1 << len(symbols).bit_length())
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[1 : len(symbols) + 1], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def from_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list column. Null lists are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_binaries(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an Arrow binary column, which must not contain nulls."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), lengths_to_offsets(
        [len(value) for value in values]
    )


def to_binaries(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with one span of ``data`` per row."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


@lru_cache(maxsize=1)
def _get_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its inverse, modulo 2**64."""
    factors = np.ones((2, count), np.uint64)
    factors[0, 1:], factors[1, 1:] = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(factors, axis=1))
