"""Content-defined chunking of text into passages, so that identical windows can be co-located.

A window's anchor is the minimum hash of its short substrings (winnowing: Schleimer, Wilkerson
and Aiken, 2003). It depends only on the window's bytes, so identical windows have the same anchor
regardless of position. Adjacent windows usually share an anchor and form a passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tableferry.llm.arrays import to_byte_buffer, run_start_mask

PASSAGE_SCHEMA = "anchor long, doc_id long, start int, n_windows int, n_anchors int"

ANCHOR_BYTES = 32
# Process windows in chunks that fit in the CPU cache.
STRETCH = 2**16
# The anchor never changes in periodic text, so split its passages at multiples of this interval.
PERIODIC_CUT = 128
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split rows of ``doc_id`` and ``bytes`` into passages that cover each window exactly once.

    ``n_anchors`` is the number of positions in a passage at which its anchor was selected.
    """
    for batch in batches:
        data, bounds = to_byte_buffer(batch["bytes"])
        doc_ids = batch["doc_id"].to_numpy()
        chunk_starts = range(0, len(data) - window + 1, STRETCH)
        chunk_passages = [
            _extract_chunk_passages(data, bounds, start, window)
            for start in chunk_starts
        ]
        if chunk_passages:
            anchors, row_indices, *int_columns = map(
                np.concatenate, zip(*chunk_passages)
            )
            columns = [
                anchors.view(np.int64),
                doc_ids[row_indices],
                *(col.astype(np.int32) for col in int_columns),
            ]
            yield pa.record_batch(
                columns, ["anchor", "doc_id", "start", "n_windows", "n_anchors"]
            )


def _extract_chunk_passages(
    data: np.ndarray, bounds: np.ndarray, chunk_start: int, window: int
) -> tuple:
    chunk = data[chunk_start : chunk_start + STRETCH + window - 1]
    width = min(ANCHOR_BYTES, 1 << (window.bit_length() - 1))
    hashes = _hash_substrings(chunk, width)
    # Pack the position into the low bits so the minimum also encodes its index (leftmost on ties).
    position_mask = np.uint64(2 ** (STRETCH + window).bit_length() - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = _sliding_minimum(packed_hashes, window - width + 1)

    # Also split at each document's start and where its windows would extend past its end.
    doc_offsets = bounds[
        np.searchsorted(bounds, chunk_start) : np.searchsorted(
            bounds, chunk_start + len(chunk)
        )
    ]
    boundaries = np.concatenate([doc_offsets, doc_offsets - window + 1]) - chunk_start
    is_boundary = np.zeros(len(minima), bool)
    is_boundary[boundaries[(boundaries >= 0) & (boundaries < len(minima))]] = True
    run_starts = np.flatnonzero(run_start_mask(minima) | is_boundary)
    anchor_positions = minima[run_starts] & position_mask
    first_runs = (
        run_start_mask(hashes[anchor_positions])
        | run_start_mask(anchor_positions // PERIODIC_CUT)
        | is_boundary[run_starts]
    )

    first_runs = np.flatnonzero(first_runs)
    starts = chunk_start + run_starts[first_runs]
    n_windows = np.diff(run_starts[first_runs], append=len(minima))
    n_anchors = np.diff(first_runs, append=len(run_starts))
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    is_within_doc = starts + window <= bounds[row_indices + 1]
    columns = (
        hashes[anchor_positions[first_runs]],
        row_indices,
        starts - bounds[row_indices],
        n_windows,
        n_anchors,
    )
    return tuple(values[is_within_doc] for values in columns)


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each substring of ``width`` bytes (a power of two) by combining its halves' hashes."""
    span = min(width, 8)
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    hashes *= HASH_MULTIPLIER
    while span < width:
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-span] * HASH_MULTIPLIER + hashes[span:]) * HASH_MULTIPLIER
        span *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
