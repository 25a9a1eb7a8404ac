"""Helpers for applying Arrow kernels to a column inside Spark tasks, in size-limited slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from gridwear.llm.buffers import apply_buffer_defaults
from gridwear.llm.ragged import offsets_from_lengths

SLICE_SIZE = 1 << 20
SLICE_ROWS = 4096

Kernel = Callable[[pa.Array], pa.Array]


def iter_slices(batch: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield row slices of at most `max_size` bytes or elements. A larger row gets its own slice."""
    is_list = pa.types.is_list(batch.type)
    lengths = pc.list_value_length(batch) if is_list else pc.binary_length(batch)
    offsets = offsets_from_lengths(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_size, "right") - 1 - start
        )
        n_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
        yield batch.slice(start, n_rows)
        start += n_rows


def map_slices(
    column: Column,
    make_kernel: Callable[[], Kernel],
    return_type: pa.DataType,
    max_size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel, created once per task, to a string or array column.

    Working memory scales with `max_size` or the longest row, whichever is larger.
    """
    apply_buffer_defaults(SparkSession.active())

    @arrow_udf(from_arrow_type(return_type))
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield from map(kernel, iter_slices(batch, max_size))

    return apply_kernel(column)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, and return the flattened words and each text's offsets."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        offsets_from_lengths(is_non_empty)[word_lists.offsets.to_numpy()],
    )
