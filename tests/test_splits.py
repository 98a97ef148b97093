"""Split planning and key matching, checked against brute-force results on edge-case keys."""

import random
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tableferry import ByMonth
from tableferry.functions.frames import create_local_df
from tableferry.functions.frequency import find_frequent_values
from tableferry.functions.joins import KeySet
from tableferry.plans.bisection import bisect_ranges
from tableferry.plans.ranges import ranges_from_cuts
from tableferry.plans.sizing import measure_rows
from tableferry.plans.splits import (
    balanced_cuts,
    equal_width_counts,
    rank_columns,
    rows_per_range,
    with_load_factor,
)
from tests.helpers import MAX_LONG, MIN_LONG, bag, get_query_plan

RNG = random.Random(11)
KEY_SETS = {
    "none": [],
    "nulls": [None, None],
    "one value": [MAX_LONG] * 3,
    "both ends": [MIN_LONG, MIN_LONG + 1, -1, 0, MAX_LONG - 1, MAX_LONG, None],
    "hot and clustered": [7] * 300
    + [RNG.randrange(-40, 40) for _ in range(300)]
    + [2**62 + RNG.randrange(900) for _ in range(300)],
}


@pytest.fixture(params=KEY_SETS)
def keys(request):
    return KEY_SETS[request.param]


def make_keys_df(spark, keys, data_type="bigint"):
    return create_local_df(spark, [(key,) for key in keys], f"k {data_type}")


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@contextmanager
def every_shuffle_as_written(spark):
    """Disable auto-broadcast joins and AQE partition coalescing, which hide skew in small data."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


def test_equal_width_counts_match_exact_bucket_formula(spark, keys):
    non_null_keys = [key for key in keys if key is not None]
    lo = min(non_null_keys, default=0)
    hi = max(non_null_keys, default=0)
    expected = Counter(
        0 if key is None else 16 * (key - lo) // (hi - lo + 1) for key in keys
    )
    counts_df = equal_width_counts(make_keys_df(spark, keys), "t", ["k"], 16)

    assert bag(
        with_load_factor(counts_df).select("range_no", "row_count", "load_factor")
    ) == bag(
        (
            range_no,
            expected[range_no],
            16 * expected[range_no] / len(keys) if keys else None,
        )
        for range_no in range(16)
    )
    expected_ranking = (
        "t",
        "k",
        keys.count(None),
        len(expected),
        max(expected.values(), default=0),
        1,
    )
    assert bag(rank_columns(counts_df)) == bag([expected_ranking])


def test_bisection_matches_recursive_reference(spark, keys):
    non_null_keys = [key for key in keys if key is not None]
    max_rows = -(-len(non_null_keys) // 64)

    def get_leaf_ranges(lo: int, hi: int, depth: int) -> list[tuple]:
        n_rows = sum(lo <= key <= hi for key in non_null_keys)
        if n_rows <= max_rows or lo == hi:
            return [(lo, hi, depth, n_rows)] if n_rows else []
        mid = (lo + hi) // 2
        return get_leaf_ranges(lo, mid, depth + 1) + get_leaf_ranges(
            mid + 1, hi, depth + 1
        )

    ranges = (
        get_leaf_ranges(min(non_null_keys), max(non_null_keys), 0)
        if non_null_keys
        else []
    )
    expected = [(range_no, *leaf) for range_no, leaf in enumerate(ranges, start=1)]
    expected += [(0, None, None, 0, keys.count(None))] * (None in keys)
    assert bag(bisect_ranges(make_keys_df(spark, keys), "k", 64)) == bag(expected)


def test_finds_exactly_the_values_at_or_above_frequency_threshold(spark, keys):
    expected = [
        ("k", key, n_rows)
        for key, n_rows in Counter(keys).items()
        if key is not None and 100 * n_rows >= len(keys)
    ]
    assert bag(find_frequent_values(make_keys_df(spark, keys), ["k"], 0.01)) == bag(
        expected
    )


def test_balanced_cuts_preserve_precision_for_large_consecutive_ids(spark):
    ids_df = spark.range(0, 100_000, 1, 70).select(
        expr(f"id + IF(id < 500, 0, {2**62}) AS k")
    )
    counts = rows_per_range(
        ids_df, "k", ranges_from_cuts("k", balanced_cuts(ids_df, "k", 16))
    )

    assert len(counts) == 16
    assert all(abs(n_rows - 100_000 / 16) < 500 for n_rows in counts.values())


def test_balanced_cuts_support_dates(spark):
    dates_df = make_keys_df(
        spark, [date(2000, 1, 1) + timedelta(days=n * n) for n in range(100)], "date"
    )
    counts = rows_per_range(
        dates_df, "k", ranges_from_cuts("k", balanced_cuts(dates_df, "k", 4))
    )
    assert all(abs(n_rows - 25) <= 1 for n_rows in counts.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_key_set_matches_same_rows_with_salted_and_broadcast_joins(
    spark, keys, broadcast_bytes
):
    members = [7, 7, None, 0, MAX_LONG, *range(2**62, 2**62 + 450)]
    key_set = KeySet(make_keys_df(spark, members), broadcast_bytes)
    df = make_keys_df(spark, keys)
    expected = [(key, key is not None and key in members) for key in keys]

    assert bag(key_set.flag(df, "k", "known")) == bag(expected)
    assert bag(key_set.keep(df, "k")) == bag(
        (key,) for key, is_member in expected if is_member
    )
    assert bag(key_set.keep(df, "k")) <= bag(key_set.narrow(df, "k"))
    assert bag(key_set.drop(df, "k")) == bag(
        (key,) for key, is_member in expected if not is_member
    )


def test_large_key_set_is_not_broadcast_and_salts_hot_key(spark):
    df = spark.range(0, 48_000, 1, 16).select(expr("IF(id % 3 = 0, 7, id) AS k"))
    key_set = KeySet(spark.range(48_000), broadcast_bytes=1024)
    with every_shuffle_as_written(spark):
        matched_df = key_set.keep(df, "k")
        plan = get_query_plan(matched_df)
        sizes = get_partition_sizes(matched_df)

    [broadcast_input] = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert "_bloom_block" in broadcast_input and "_key" not in broadcast_input
    assert sum(sizes) == 48_000
    assert max(sizes) < 48_000 / 4


def test_skewed_month_is_distributed_across_tasks(spark):
    day_expr = "DATE '2024-01-01' + CAST(IF(id % 3 = 0, 0, id % 700) AS INT) AS day"
    df = spark.range(48_000).selectExpr("id", day_expr)
    with every_shuffle_as_written(spark):
        sizes = get_partition_sizes(ByMonth("day", "month").gathered(df))

    assert sum(sizes) == 48_000
    assert max(sizes) < 48_000 / 4


def test_fetch_size_is_based_on_widest_row_and_batch_bytes(spark):
    rows = [("é" * 10, b"abc", 1), ("", None, None)]
    df = create_local_df(spark, rows, "text string, data binary, n int")

    assert bag(measure_rows(df, batch_bytes=100)) == bag([(2, 31, 31, 3)])
    assert bag(measure_rows(df, batch_bytes=5)) == bag([(2, 31, 31, 1)])
    assert bag(measure_rows(df.limit(0))) == bag([(0, 0, 0, 10_000)])
