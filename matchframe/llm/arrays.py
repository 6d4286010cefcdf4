"""NumPy views of Arrow data, for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    max_size: int = 0,
    most_rows: int = 2**31,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `most_rows` rows and `max_size` bytes (or list elements) across `columns`.

    A row that exceeds `max_size` is yielded as its own batch.
    """
    for batch in batches:
        offsets = np.zeros(batch.num_rows + 1, np.int64)
        for column in batch.select(columns).columns:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(column.type)
                else pc.binary_length
            )
            offsets += lengths_to_offsets(length_fn(column).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), most_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy `large_binary` array from the segments of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
