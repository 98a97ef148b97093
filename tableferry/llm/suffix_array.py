"""Suffix array and longest common prefix (LCP) array construction for a shard of passages.

Every passage ends in a sentinel that sorts before any byte and before all later sentinels,
so comparisons never cross a passage boundary.
"""

import numpy as np

from tableferry.llm.arrays import run_start_mask

STEPS_BETWEEN_SWEEPS = 16


def encode_with_sentinels(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded passages, each followed by a 0 sentinel, and the sentinel positions.

    Bytes get dense, order-preserving codes starting at 1, so more can be packed into one integer.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.int32)
    return np.insert(codes.take(data), offsets[1:], 0), offsets[1:] + np.arange(
        len(offsets) - 1
    )


def build_suffix_array(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build the suffix array using Larsson-Sadakane prefix doubling.

    Suffixes with the same prefix form a group, ranked by its first index. Each pass sorts only the
    unsorted groups by the rank of the suffix following that prefix, doubling the prefix length.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = int(symbols.max()).bit_length()
    prefix_len = min((63 - position_bits) // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    for distance in range(prefix_len):
        keys[ends[ends >= distance] - distance] &= -1 << (
            symbol_bits * (prefix_len - 1 - distance)
        )

    indices, rank = np.arange(size), np.empty(size, np.int32)
    keys, suffixes = _sorted_pairs(
        keys, indices, prefix_len * symbol_bits, position_bits
    )
    has_sentinel = keys & (2**symbol_bits - 1) == 0
    is_group_start = run_start_mask(keys) | has_sentinel
    while True:
        groups = np.maximum.accumulate(indices * is_group_start)
        rank[suffixes] = groups
        is_group_start[:-1] &= is_group_start[1:]
        unsorted = np.flatnonzero(~is_group_start)
        if not len(unsorted):
            break
        keys, suffixes, indices = (
            values.take(unsorted) for values in (groups, suffixes, indices)
        )
        keys <<= position_bits
        keys |= rank[prefix_len:].take(suffixes)
        keys, suffixes = _sorted_pairs(keys, suffixes, 2 * position_bits, position_bits)
        is_group_start = run_start_mask(keys)
        prefix_len = 2 * prefix_len

    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, ends: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Compute each suffix's common prefix length with its predecessor, using Kasai's algorithm.

    The LCP drops by at most one between consecutive positions in a passage, so each comparison
    resumes where the previous one stopped. The scan is vectorized across all passages.
    """
    prev_offsets = np.empty(len(suffix_array), np.int32)
    prev_offsets[suffix_array] = np.roll(suffix_array, 1) - suffix_array
    encoded = symbols.copy()
    encoded[ends] = -np.arange(len(ends))

    match_ends = np.empty(len(suffix_array), np.int32)
    match_ends[ends] = ends
    positions = np.append(0, ends[:-1] + 1)
    cursors = positions.copy()
    while len(positions):
        for _ in range(STEPS_BETWEEN_SWEEPS):
            match_ends[positions] = cursors
            mismatch = encoded.take(cursors) != encoded.take(
                cursors + prev_offsets.take(positions)
            )
            positions = np.minimum(positions + mismatch, ends)
            cursors = np.maximum(cursors + ~mismatch, positions)
        is_active = positions < ends
        positions = positions[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
    return match_ends.take(suffix_array) - suffix_array


def _sorted_pairs(
    keys: np.ndarray, positions: np.ndarray, key_bits: int, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, then position, packing each pair into one int64 when it fits."""
    if key_bits + position_bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = keys << position_bits
    packed |= positions
    packed.sort()
    return packed >> position_bits, packed & (2**position_bits - 1)
