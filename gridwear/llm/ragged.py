"""Ragged arrays stored as flat NumPy arrays: sequence i is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa

# Polynomial hash base. It is odd, so it is invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def offsets_from_lengths(lengths) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` for each start and length."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero, preserving the input dtype."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each integer sequence. Empty sequences sum to 0."""
    return np.diff(prefix_sums(values)[offsets])


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert byte sequences to an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert numeric sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten an Arrow list array and reshape it into a matrix with `width` columns."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(-1, width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def base_power(exponent: int) -> np.uint64:
    """Return `HASH_BASE ** exponent` modulo 2**64. The exponent may be negative."""
    return np.uint64(pow(HASH_BASE, exponent, 1 << 64))


def base_powers(count: int) -> np.ndarray:
    """Return the first `count` powers of `HASH_BASE` modulo 2**64, starting with 1."""
    powers = np.full(count, HASH_BASE, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes and batches."""
    data, offsets = flatten_strings(strings)
    powers = base_powers(len(data) + 1)
    shifted_hashes = segment_sums(
        (data.astype(np.uint64) + np.uint64(1)) * powers[:-1], offsets
    )
    return splitmix64(
        shifted_hashes * powers[len(data) - offsets[:-1]] * base_power(-len(data))
    )
