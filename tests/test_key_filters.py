"""Tests for filtering rows by key sets that are too large to broadcast."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2

from tableferry.functions.bloom import BLOCK_BYTES, BloomFilter
from tableferry.functions.frames import create_local_df
from tableferry.functions.joins import KeySet
from tests.event_log import logged_tasks
from tests.helpers import bag, get_query_plan


@pytest.mark.parametrize(
    ("max_bytes", "most_false"), [(10**6, 0.003), (30_000, 0.05), (0, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_bytes, most_false
):
    bloom = BloomFilter(spark.range(0, 200_000, 10), 20_000, max_bytes)
    df, key_col = spark.range(200_000), col("id")
    filtered_df = bloom.keep(df, key_col)
    n_positives, n_true_positives = filtered_df.agg(
        count("*"), count_if(key_col % 10 == 0)
    ).first()

    assert (
        n_true_positives == 20_000
        and n_positives - n_true_positives <= most_false * 180_000
    )
    assert bloom.drop(df, key_col).count() == 200_000 - n_positives
    assert bloom.n_blocks * BLOCK_BYTES <= max(max_bytes, BLOCK_BYTES)


@pytest.mark.parametrize(
    ("row_type", "key_type", "inside", "key", "outside"),
    [
        ("int", "bigint", -7, -7, 8),
        ("double", "double", -0.0, 0.0, 1.5),
        (
            "decimal(9,2)",
            "decimal(20,4)",
            Decimal("1.50"),
            Decimal("1.5"),
            Decimal("2"),
        ),
        ("string", "string", "é", "é", "E"),
        ("string collate utf8_lcase", "string collate utf8_lcase", "Ab", "aB", "b"),
        ("date", "date", date(2025, 1, 1), date(2025, 1, 1), date(2025, 1, 2)),
    ],
)
def test_equal_keys_match_across_data_types(
    spark, row_type, key_type, inside, key, outside
):
    df = create_local_df(
        spark, zip([inside, inside, outside, None]), f"`a.b` {row_type}"
    )
    key_set = KeySet(
        create_local_df(spark, zip([key, key, None]), f"k {key_type}"),
        broadcast_bytes=0,
    )
    assert bag(key_set.keep(df, "a.b", is_unique=True)) == bag(zip([inside, inside]))
    assert bag(key_set.drop(df, "a.b", is_unique=True)) == bag(zip([outside, None]))


@pytest.mark.parametrize(
    ("method", "n_rows"), [(KeySet.keep, 1_000), (KeySet.drop, 99_000)]
)
def test_bloom_filter_reduces_shuffle_size(spark, tmp_path, method, n_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(100_000).withColumn(
        "payload", sha2(col("id").cast("string"), 512)
    )
    df.write.parquet(str(tmp_path / "rows"))
    df = session.read.parquet(str(tmp_path / "rows"))

    def measure_shuffle_bytes(**limits: int) -> int:
        with logged_tasks(spark, tmp_path) as tasks:
            key_set = KeySet(
                session.range(0, 100_000, 100), broadcast_bytes=0, **limits
            )
            filtered_df = method(key_set, df, "id", is_unique=True)
            assert filtered_df.agg(count("*"), F.max("payload")).first()[0] == n_rows
        return sum(task.shuffle_bytes_written for task in tasks)

    assert measure_shuffle_bytes() < measure_shuffle_bytes(filter_bytes=0) / 10


def test_skips_saturated_bloom_filter(spark):
    key_set = KeySet(spark.range(10_000), broadcast_bytes=0, filter_bytes=0)
    assert "Join" not in get_query_plan(key_set.narrow(spark.range(9), "id"))
