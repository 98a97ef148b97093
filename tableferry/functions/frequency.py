"""Detect frequent values (heavy hitters) in a table."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tableferry.functions.names import column

# With this many hash buckets per possible frequent value, at most 5% reach the count threshold.
BUCKETS_PER_VALUE = 20


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return exact counts of the non-null values found in at least ``min_share`` of the rows.

    The result has ``column_name``, ``key_value`` and ``row_count``, with at most ``1 / min_share``
    rows per input column. The input columns must have a common type.

    Counting every value would shuffle every distinct key, so the first pass counts a fixed number
    of hash buckets instead. A frequent value's bucket must also reach the threshold, so the second
    pass only counts the values in those few candidate buckets.
    """
    if not 0 < min_share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    values_df = df.unpivot(
        [], [column(name) for name in columns], "column_name", "key_value"
    )
    buckets_per_column = math.ceil(BUCKETS_PER_VALUE / min_share)
    bucket = pmod(
        xxhash64("column_name", "key_value"), lit(buckets_per_column * len(columns))
    )
    bucket_counts = values_df.groupBy(bucket).count().collect()

    total_rows = sum(count for _, count in bucket_counts) // len(columns)
    min_count = math.ceil(Fraction(str(min_share)) * total_rows)
    candidate_buckets = [
        bucket_id for bucket_id, count in bucket_counts if count >= min_count
    ]
    return (
        values_df.where(col("key_value").isNotNull() & bucket.isin(candidate_buckets))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .where(col("row_count") >= min_count)
    )
