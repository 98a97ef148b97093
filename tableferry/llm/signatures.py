"""Shingling, b-bit MinHash signatures (Li and König, 2010), and Jaccard similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from tableferry.llm.arrays import run_start_mask
from tableferry.llm.linking import Payloads

SHINGLES_PER_CHUNK = 512
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    hashes = np.sort(
        np.fromiter(map(xxh3_64_intdigest, map(b" ".join, zip(*shifted))), "<u8")
    )
    return hashes[run_start_mask(hashes)]


@dataclass(frozen=True)
class BitMinHash:
    """b-bit MinHash with ``n_hashes`` hashes of ``bits`` bits each and ``band_rows`` per LSH band.

    ``risk`` bounds the probability that the similarity estimate rejects a pair at the threshold.
    """

    n_hashes: int = 256
    bits: int = 2
    band_rows: int = 6
    risk: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill 64-bit words"
            )
        if not 1 <= self.band_rows <= self.n_hashes <= 1024:
            raise ValueError("need 1 <= band_rows <= n_hashes <= 1024")

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_rows

    def miss_probability(self, similarity: float) -> float:
        """Return an upper bound on the false negative rate at a similarity above the threshold."""
        return (1 - similarity**self.band_rows) ** self.n_bands + self.risk

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a set's MinHash values. Each permutation multiplies by an odd number."""
        values = (shingles.astype(np.uint32) | 1)[:, None]
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_CHUNK):
            permuted = values[start : start + SHINGLES_PER_CHUNK] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # The low bits of a product are poorly distributed, so mix the high bits into them.
        return _mix_bits(min_hashes.astype(np.uint64))

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of MinHash values into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (minima & (1 << self.bits) - 1).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(fields << shifts, axis=2).astype("<u8")

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute each row's LSH keys by hashing every band's index and full MinHash values."""
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = _mix_bits(
                keys + minima[:, row * self.n_bands : (row + 1) * self.n_bands]
            )
        return keys.view(np.int64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity of the ``left`` and ``right`` signatures."""
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        n_mismatches = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(left), 16):
            diff = left[start : start + 16, None] ^ right
            # OR each field's bits into its lowest bit to flag a mismatch.
            for step in range(self.bits.bit_length() - 1):
                diff |= diff >> (1 << step)
            n_mismatches[start : start + 16] = np.bitwise_count(
                diff & low_bit_mask
            ).sum(axis=2)
        return self._corrected(self.n_hashes - n_mismatches)

    def least_estimate(self, threshold: float) -> float:
        """Return the cutoff that rejects a pair at ``threshold`` with probability <= ``risk``."""
        n = self.n_hashes
        p_match = threshold + (1 - threshold) / 2**self.bits
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k) for k in range(n)
        )
        return self._corrected(sum(cdf <= self.risk for cdf in accumulate(pmf)))

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity estimate, correcting for low-bit collisions."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.n_hashes - p_collision) / (1 - p_collision)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        hashes = (xxh3_64_intdigest(b"%d" % i, self.seed) for i in range(self.n_hashes))
        return np.fromiter(hashes, np.uint64).astype(np.uint32) | 1


def reach_similarity(
    left: Payloads, right: Payloads, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the (left, right) set pairs with Jaccard similarity >= ``threshold``."""
    intersection_sizes = _intersection_sizes(left, right)
    union_sizes = np.diff(left[1])[:, None] + np.diff(right[1]) - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _intersection_sizes(left: Payloads, right: Payloads) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrices in chunks."""
    common = np.intersect1d(left[0], right[0])
    sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1))
    for lhs, rhs in zip(
        _iter_incidence_matrices(*left, common),
        _iter_incidence_matrices(*right, common),
    ):
        sizes += lhs @ rhs.T
    return sizes.astype(np.int64)


def _iter_incidence_matrices(
    shingles: np.ndarray, offsets: np.ndarray, common: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-shingle incidence matrix for each chunk of the sorted ``common`` shingles."""
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    shingles = shingles[order]
    set_ids = set_ids[order]
    for start in range(0, len(common), SHINGLES_PER_CHUNK):
        chunk = common[start : start + SHINGLES_PER_CHUNK]
        span = slice(
            shingles.searchsorted(chunk[0]), shingles.searchsorted(chunk[-1], "right")
        )
        columns = chunk.searchsorted(shingles[span])
        is_common = chunk[columns] == shingles[span]
        matrix = np.zeros((len(offsets) - 1, len(chunk)), np.float32)
        matrix[set_ids[span][is_common], columns[is_common]] = 1
        yield matrix


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN_RATIO_64
    return values ^ values >> 32
