"""Sorted, zstd-compressed runs of pair-document records, and their k-way merge.

Each run has two parts. The tally lists the distinct pairs in ascending order with their document
frequencies. The postings list the documents containing each pair, in the same order, with their
occurrence counts. Counting reads only the tallies, so even a pair that appears in every document
costs just one entry per run.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard

from tableferry.llm.arrays import run_start_mask
from tableferry.llm.token_links import ID_BITS

# A record packs a pair into the high bits and its document's spill position into the low bits.
POSITION_BITS = 63 - 2 * ID_BITS
PAIR_COUNT_DTYPE = np.dtype([("pair", "<i8"), ("n_docs", "<i8")])
ENTRIES_PER_READ = 1024


def spill_runs(
    pairs: np.ndarray, n_links: np.ndarray, radix_bits: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield ``(radix, tally, postings)`` for each run. ``n_links`` is the pair count per document.

    Runs are partitioned by the low bits of the A id, so all pairs with the same A id share a radix.
    """
    positions = np.repeat(np.arange(len(n_links)), n_links)
    records, counts = _run_length_encode(np.sort(pairs << POSITION_BITS | positions))
    radixes = (records >> (POSITION_BITS + ID_BITS) & (1 << radix_bits) - 1).astype(
        np.uint16
    )
    order = np.argsort(radixes, kind="stable")
    unique_radixes, run_sizes = _run_length_encode(radixes[order])
    for radix, indices in zip(
        unique_radixes.tolist(), np.split(order, np.cumsum(run_sizes))
    ):
        tally = np.rec.fromarrays(
            _run_length_encode(records[indices] >> POSITION_BITS), PAIR_COUNT_DTYPE
        )
        postings = np.concatenate(
            [records[indices] & (1 << POSITION_BITS) - 1, counts[indices]]
        )
        yield radix, zstandard.compress(tally.tobytes()), _pack_byte_planes(postings)


def merge_pair_counts(tallies: Iterable[bytes]) -> bytes:
    """Sum the counts for each pair using a heap-based k-way merge and streaming decompression."""
    by_pair = groupby(heapq.merge(*map(_entries, tallies)), itemgetter(0))
    sums = ((pair, sum(map(itemgetter(1), entries))) for pair, entries in by_pair)
    return zstandard.compress(np.fromiter(sums, PAIR_COUNT_DTYPE).tobytes())


def read_pair_counts(tally: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(tally), PAIR_COUNT_DTYPE)


def best_pair_mask(tally: np.ndarray) -> np.ndarray:
    """Return a mask of the most frequent pairs per A id. Each A id's pairs must be contiguous."""
    is_first = run_start_mask(tally["pair"] >> ID_BITS)
    max_counts = np.maximum.reduceat(tally["n_docs"], np.flatnonzero(is_first))
    return tally["n_docs"] == max_counts[np.cumsum(is_first) - 1]


def compute_contributions(
    tally: bytes, postings: bytes, pairs: np.ndarray, weights: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Sum a run's link weights by document position, once for each array in ``weights``.

    ``pairs`` must be sorted in ascending order, and each weight array must be aligned with it.
    """
    entries, (positions, counts) = read_pair_counts(tally), np.split(
        _unpack_byte_planes(postings), 2
    )
    pair_indices = np.repeat(np.searchsorted(pairs, entries["pair"]), entries["n_docs"])

    def sum_by_document(pair_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(positions.max() + 1, np.int64)
        np.add.at(sums, positions, pair_weights[pair_indices] * counts)
        return sums

    return list(map(sum_by_document, weights))


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def _entries(tally: bytes) -> Iterator[tuple[int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(tally) as reader:
        while block := reader.read(ENTRIES_PER_READ * PAIR_COUNT_DTYPE.itemsize):
            yield from np.frombuffer(block, PAIR_COUNT_DTYPE).tolist()


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, since the high-order planes are mostly zeros."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack_byte_planes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.column_stack(planes).view("<u4").ravel().astype(np.int64)
