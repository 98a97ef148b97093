import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tableferry.llm.queries import balanced_shards
from tableferry.llm.sharding import assign_shards, line_bytes, write_shards
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import make_df, read_table_rows, with_clashing_columns


def reference_shard_assignments(
    sizes: list[int], n_shards: int
) -> list[tuple[int, int]]:
    assignments = []
    rows_per_shard = Counter()
    offset = 0
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        assignments.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        offset += size
    return assignments


def shard_by_bytes(docs, n_shards: int):
    return assign_shards(docs, n_shards, line_bytes(col("text")), [col("doc_id")])


def test_edge_case_rows_get_consecutive_slots(spark):
    rows = [
        (None, "é"),
        (-1, None),
        (0, ""),
        *[(1, "twice")] * 40,
        (2, "x" * 200_000),
        (3, "end"),
    ]
    docs = with_clashing_columns(
        make_df(spark, rows[::-1]), "shard", "size", "keys", "range_no"
    )
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    assert bag(
        shard_by_bytes(docs, 4).select("doc_id", "shard", "slot", "size")
    ) == bag(
        (doc_id, *assignment, "extra")
        for (doc_id, _), assignment in zip(rows, reference_shard_assignments(sizes, 4))
    )


def test_total_size_of_100_terabytes_does_not_overflow(spark):
    sharded = assign_shards(spark.range(100), 10**6, lit(10**12), [col("id")])
    assert bag(sharded) == bag((n, n * 10**4 + 5000, 0) for n in range(100))


def test_empty_table_null_sizes_and_zero_shards(spark):
    assert shard_by_bytes(make_df(spark, []), 3).collect() == []
    null_size_result = assign_shards(spark.range(2), 3, lit(None), [col("id")])
    assert bag(null_size_result) == bag([(0, 0, 0), (1, 0, 1)])
    with pytest.raises(ValueError):
        shard_by_bytes(make_df(spark, []), 0)


def test_write_shards_round_trip(spark, tmp_path):
    sharded = shard_by_bytes(make_df(spark, [(n, "text") for n in range(30)]), 3)
    write_shards(sharded, str(tmp_path / "shards"))
    assert bag(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    ) == bag(sharded)


def test_query_matches_reference_without_python_udfs(spark, corpus_dir):
    docs = sorted(
        (r["doc_id"], r["text"].encode())
        for r in read_table_rows(corpus_dir, "documents")
    )
    assignments = reference_shard_assignments([len(data) + 1 for _, data in docs], 16)
    result = balanced_shards(spark, corpus_dir)
    assert "Python" not in get_query_plan(result)
    assert bag(result) == bag(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", *assignment, None)
        for (doc_id, data), assignment in zip(docs, assignments)
    )
