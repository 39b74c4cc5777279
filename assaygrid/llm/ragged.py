"""Ragged arrays stored as one flat NumPy array: row ``i`` is ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def append_to_rows(values: np.ndarray, offsets: np.ndarray, value: int) -> Ragged:
    """Append ``value`` to every row."""
    return np.insert(values, offsets[1:], value), offsets + np.arange(len(offsets))


def from_lists(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    lengths = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the rows to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary(column: pa.Array) -> Ragged:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each row as an Arrow binary column."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_slices(lengths: np.ndarray, max_values: int, max_rows: int) -> list[slice]:
    """Split rows into consecutive chunks within both limits. Oversized rows get their own chunk."""
    offsets = lengths_to_offsets(lengths)
    chunks = []
    start = 0
    while start < len(lengths):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        chunks.append(slice(start, stop))
        start = stop
    return chunks
