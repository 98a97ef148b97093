"""A salted shuffle join that mitigates data skew by spreading hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

MAX_HOT_KEYS = 100_000
MIN_HOT_ROWS = 1000


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    key_counts: DataFrame,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``left_df`` with ``right_df`` on ``key``, salting the hot keys.

    ``key_counts`` holds the approximate number of left rows per ``key`` in ``n_rows``. It is read
    more than once and should be checkpointed. It affects only partitioning, never the join result.

    A hot key must account for more than ``1 / MAX_HOT_KEYS`` of the counted rows, which bounds the
    size of the broadcast. Its left rows are assigned to salt buckets by hashing ``salt_columns``,
    which is deterministic across task retries, and its right rows are replicated to every bucket.
    Null keys never match and are salted too.

    Adaptive query execution (AQE) is not sufficient here: it does not split a skewed join whose
    other side comes directly from an aggregation on the join key, as per-group tables do.
    """
    total_rows = key_counts.agg(F.sum("n_rows")).collect()[0][0] or 0
    bucket_size = max(total_rows // MAX_HOT_KEYS, MIN_HOT_ROWS)
    n_buckets = ceil(col("n_rows") / bucket_size).cast("int").alias("n_shares")
    hot_keys = broadcast(
        key_counts.where(col("n_rows") > bucket_size).select(key, n_buckets)
    )

    row_hash = F.hash(*salt_columns)
    n_salts = coalesce("n_shares", lit(1))
    salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, n_salts))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    left_df = (
        left_df.join(hot_keys, key, "left").withColumn("salt", salt).drop("n_shares")
    )
    right_df = (
        right_df.join(hot_keys, key, "left")
        .withColumn("salt", all_salts)
        .drop("n_shares")
    )
    return left_df.join(right_df, [key, "salt"], how).drop("salt")
