"""Skew-aware joins between a large table and a set of keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, DataType, IntegralType, LongType, StringType

from tableferry.functions import bloom
from tableferry.functions.frequency import find_frequent_values
from tableferry.functions.names import column
from tableferry.functions.rows import estimate_row_bytes

# A key set is broadcast only if its estimated size is within this threshold.
BROADCAST_BYTES = 32 * 1024 * 1024
HASH_ENTRY_BYTES = 24
HOT_KEY_SHARE = 0.002


class KeySet:
    """The non-null values of a single-column DataFrame, profiled once to choose a join strategy.

    A small set is broadcast to avoid shuffling the other side. For a large set, only a Bloom
    filter of at most ``filter_bytes`` is broadcast. Only rows that pass the filter go through an
    exact shuffle join, with hot keys salted to spread them across tasks. Both strategies return
    the same results.
    """

    def __init__(
        self,
        keys: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        filter_bytes: int = bloom.MAX_BYTES,
    ):
        keys = keys.toDF("_key")
        size_bytes, n_keys, self._lo, self._hi = keys.agg(
            F.sum(estimate_row_bytes(keys.schema) + HASH_ENTRY_BYTES),
            count("_key"),
            F.min("_key"),
            F.max("_key"),
        ).collect()[0]
        self.is_empty = n_keys == 0
        self._keys = keys.where(col("_key").isNotNull())
        self._type = keys.schema[0].dataType
        self.is_small = self.is_empty or size_bytes <= broadcast_bytes
        self._filter = None
        if not self.is_small and (hashable_type := _get_hashable_type(self._type)):
            cast_keys_df = self._keys.select(col("_key").cast(hashable_type))
            self._filter = bloom.BloomFilter(cast_keys_df, n_keys, filter_bytes)

    def keep(self, df: DataFrame, key: str, is_unique: bool = False) -> DataFrame:
        """Return rows whose ``key`` is in the set. ``is_unique`` skips hot key detection."""
        candidates_df = self.narrow(df, key)
        if self.is_small:
            return candidates_df
        return self._shuffled_join(
            candidates_df, key, "left_semi", _find_hot_keys(df, key, is_unique)
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``df`` without shuffling it. Unlike ``keep``, may return false positives."""
        if self.is_empty:
            return df.limit(0)
        if isinstance(self._type, IntegralType):
            # Unlike a join, this predicate is pushed down to skip row groups or use an index.
            df = df.where(column(key).between(self._lo, self._hi))
        if self.is_small:
            return self._broadcast_join(df, key, "left_semi")
        probe_key = self._filtered_value(df, key)
        return df if probe_key is None else self._filter.keep(df, probe_key)

    def drop(self, df: DataFrame, key: str, is_unique: bool = False) -> DataFrame:
        """Return rows whose ``key`` is null or not in the set.

        For a large set, ``df`` is scanned twice so that rows the Bloom filter rejects skip the
        shuffle.
        """
        if self.is_small:
            return df if self.is_empty else self._broadcast_join(df, key, "left_anti")
        probe_key = self._filtered_value(df, key)
        hot_keys = _find_hot_keys(df, key, is_unique)
        if probe_key is None:
            return self._shuffled_join(df, key, "left_anti", hot_keys)
        false_positives_df = self._shuffled_join(
            self._filter.keep(df, probe_key), key, "left_anti", hot_keys
        )
        return self._filter.drop(df, probe_key).union(false_positives_df)

    def flag(self, df: DataFrame, key: str, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether ``key`` is in the set, using a single scan."""
        if self.is_small:
            joined_df = self._broadcast_join(df, key, "left")
        else:
            joined_df = self._shuffled_join(df, key, "left", _find_hot_keys(df, key))
        return joined_df.withColumn(flag_column, col("_key").isNotNull()).drop("_key")

    def _filtered_value(self, df: DataFrame, key: str) -> Column | None:
        """Return the probe key, or None if the filter is absent, saturated or of another type."""
        hashable_type = _get_hashable_type(df.select(column(key)).schema[0].dataType)
        if (
            self._filter
            and self._filter.is_selective
            and hashable_type == _get_hashable_type(self._type)
        ):
            return column(key).cast(hashable_type)
        return None

    def _broadcast_join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        keys = self._keys.distinct() if how == "left" else self._keys
        return df.join(broadcast(keys), column(key) == col("_key"), how)

    def _shuffled_join(
        self, df: DataFrame, key: str, how: str, hot_keys: list | None
    ) -> DataFrame:
        condition = column(key) == col("_key")
        if hot_keys is None:
            return df.join(self._keys.distinct(), condition, how)

        # Salt hot and null keys by input partition ID, which is stable across task retries.
        # On the key set side, replicate only the hot keys, once per salt value.
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        needs_salt = column(key).isNull() | column(key).isin(hot_keys)
        salt = when(needs_salt, spark_partition_id() % n_salts).otherwise(0)
        max_salt = when(col("_key").isin(hot_keys), n_salts - 1).otherwise(0)
        keys = self._keys.distinct().withColumn(
            "_copy", explode(sequence(lit(0), max_salt))
        )
        salted_condition = condition & (col("_salt") == col("_copy"))
        return (
            df.withColumn("_salt", salt)
            .join(keys, salted_condition, how)
            .drop("_salt", "_copy")
        )


def _find_hot_keys(df: DataFrame, key: str, is_unique: bool = False) -> list | None:
    if is_unique:
        return None
    return [
        row.key_value
        for row in find_frequent_values(df, [key], HOT_KEY_SHARE).collect()
    ]


def _get_hashable_type(data_type: DataType) -> DataType | None:
    """Return a type in which equal keys hash equally, or None (e.g. for collated strings)."""
    if isinstance(data_type, IntegralType):
        return LongType()
    is_collated = isinstance(data_type, StringType) and data_type != StringType()
    return data_type if isinstance(data_type, AtomicType) and not is_collated else None
