"""Executor-side conversions between Arrow columns, NumPy matrices and serialized binary blocks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_BYTES = 1 << 16


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a 1-D NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1 if len(lists) else 0)


def fill_rows(
    matrix: np.ndarray, row_indices: np.ndarray, lists: pa.ChunkedArray
) -> None:
    """Write the lists into ``matrix`` at ``row_indices``, chunk by chunk to avoid a full intermediate copy."""
    for chunk in lists.chunks:
        matrix[row_indices[: len(chunk)]] = flatten_lists(chunk).reshape(
            -1, matrix.shape[1]
        )
        row_indices = row_indices[len(chunk) :]


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def serialize_table(table: pa.Table) -> pa.Array:
    """Serialize a table to Arrow IPC blocks, one per row batch, which Spark can transfer without decoding rows."""
    blocks = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in table.to_batches(max(1, len(table) * _BLOCK_BYTES // table.nbytes)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        blocks.append(sink.getvalue().to_pybytes())
    return pa.array(blocks, pa.binary())


def deserialize_table(blocks: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Rebuild a table from the blocks produced by ``serialize_table``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(block.as_buffer(), options=options).read_all()
        for block in blocks
    )
