"""Ragged arrays: variable-length lists stored as a flat values array and start offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as one binary value containing the raw bytes of its elements."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_binary(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string array into values and offsets, treating nulls as empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[column.offset :][
        : len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def rows_from_binary(column: pa.Array, dtype: str) -> np.ndarray:
    return from_binary(column, dtype)[0].reshape(len(column), -1)
