"""A Bloom filter of bounded size, built and probed with built-in functions.

It is blocked like Parquet's: a key sets one bit in each of the eight words of one block. The
blocks are the rows of a table, so building is an aggregate that combines within each task, and
probing is a broadcast join in generated code that touches one block per row.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_BYTES = 64 * 1024 * 1024
# About one in a thousand absent keys passes at this density, and three in four at the least.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 2.5
WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
# A block as a row of a broadcast hash table.
BLOCK_BYTES = 96


class BloomFilter:
    """The ``n_keys`` values of a one-column frame, in a broadcast of at most ``max_bytes``.

    It never rules out one of them. Beyond about 350,000 keys per MiB it only grows denser, and
    lets more of the other values pass. Values to test must have the type of the keys.
    """

    def __init__(self, keys: DataFrame, n_keys: int, max_bytes: int = MAX_BYTES):
        wanted = math.ceil(n_keys * BITS_PER_KEY / BLOCK_BITS)
        self.n_blocks = max(min(wanted, max_bytes // BLOCK_BYTES), 1)
        self.is_selective = self.n_blocks * BLOCK_BITS >= MIN_BITS_PER_KEY * n_keys

        key, one = col("key"), lit(1).cast("bigint")
        words = (
            bit_or(call_function("shiftleft", one, _bit_position(key, word))).alias(
                f"word_{word}"
            )
            for word in range(WORDS_PER_BLOCK)
        )
        self._blocks = (
            keys.toDF("key").groupBy(self._block(key).alias("block")).agg(*words)
        )

    def keep(self, rows: DataFrame, value: Column) -> DataFrame:
        """The rows whose value may be among the keys. Nothing is shuffled."""
        return self._join(rows, value, "left_semi")

    def drop(self, rows: DataFrame, value: Column) -> DataFrame:
        """All the other rows, whose value is null or certainly none of the keys."""
        return self._join(rows, value, "left_anti")

    def _block(self, value: Column) -> Column:
        return pmod(xxhash64(value, lit(0)), lit(self.n_blocks))

    def _join(self, rows: DataFrame, value: Column, how: str) -> DataFrame:
        names = [f"_bloom_{name}" for name in self._blocks.columns]
        block, *words = map(col, names)
        tests = (
            getbit(bits, _bit_position(value, word)) == 1
            for word, bits in enumerate(words)
        )
        passes = reduce(and_, tests, value.isNotNull() & (block == self._block(value)))
        return rows.join(broadcast(self._blocks.toDF(*names)), passes, how)


def _bit_position(value: Column, word: int) -> Column:
    return shiftright(xxhash64(value), 6 * word).bitwiseAND(63).cast("int")
