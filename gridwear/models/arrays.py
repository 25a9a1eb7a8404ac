"""Conversions between NumPy arrays and the Arrow columns that Spark passes to tasks."""

import io
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def arrays_to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def matrix_to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of `arrays_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pack_records_by_key(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Group records by key and return the distinct keys with one compressed blob per key.

    Spark shuffles these blobs much faster than one row per record. Records are byte-transposed
    (all first bytes, then all second bytes, and so on), because bytes at the same offset are
    similar and compress well.
    """
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    byte_planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
    blobs = []
    for start, end in pairwise([*starts, len(keys)]):
        payload = byte_planes[:, start:end].ravel()
        blobs.append(
            len(payload).to_bytes(8, "little") + pa.compress(payload, "zstd", True)
        )
    return keys[order[starts]], pa.array(blobs, pa.binary())


def iter_packed_records(blobs: pa.Array, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Yield the record array from each blob produced by `pack_records_by_key`."""
    for blob in blobs.to_numpy(zero_copy_only=False):
        payload = pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd")
        yield np.frombuffer(payload, np.uint8).reshape(
            dtype.itemsize, -1
        ).T.ravel().view(dtype)


def unpack_records(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Concatenate a column of uncompressed binary values and decode it as a record array."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), dtype)


def compress(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single zstd-compressed blob."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for array in arrays:
            np.save(stream, array)
    return sink.getvalue().to_pybytes()


def decompress(blob: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays in a blob produced by `compress`."""
    payload = pa.CompressedInputStream(pa.BufferReader(blob.as_buffer()), "zstd").read()
    stream, arrays = io.BytesIO(payload), []
    while stream.tell() < len(payload):
        arrays.append(np.load(stream))
    return arrays
