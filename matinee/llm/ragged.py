"""Helpers for processing variable-length Arrow columns as flat NumPy arrays with offsets inside Spark tasks.

Value ``i`` of such a column is ``flat_values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are tens of times larger than the input text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each string. Nulls have length 0."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and its offsets. The array must not contain nulls."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_lists(flat_values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat_values)


def as_binary(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(
    values: pa.Array, max_size: int = SLICE_BYTES, costs: np.ndarray | None = None
) -> Iterator[pa.Array]:
    """Yield slices whose ``costs`` (default: lengths) total at most ``max_size``. Larger values get their own slice."""
    offsets = lengths_to_offsets(value_lengths(values) if costs is None else costs)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield values[start:stop]
        start = stop


def map_batches(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str | pa.DataType,
    column: Column,
) -> Column:
    """Apply ``func`` to each task's batches of ``column`` as an Arrow UDF. It must produce one result per row."""

    @arrow_udf(
        result_type if isinstance(result_type, str) else from_arrow_type(result_type)
    )
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the result.
    return batch_udf.asNondeterministic()(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str | pa.DataType,
    text: Column | str,
) -> Column:
    """Apply ``func`` to size-limited slices of a text column, treating nulls as empty strings."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return map_batches(map_slices, result_type, coalesce(text, lit("")))
