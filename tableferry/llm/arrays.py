"""Small numpy and Arrow idioms for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a run of equal neighbours begins."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets, from 0 to the total, that bound consecutive ranges of these lengths."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets that bound each value, without a copy."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``joined_bytes``, also without a copy."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_row_chunks(batch: pa.RecordBatch, size: int = 256) -> Iterator[list[dict]]:
    """The rows as Python objects, a few at a time, since these take much more memory."""
    return (
        batch.slice(start, size).to_pylist() for start in range(0, len(batch), size)
    )
