"""Tests for clustering, data skipping and small-file compaction."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit, spark_partition_id, xxhash64

from tableferry import ParquetWarehouse, Verifier
from tableferry.errors import InvalidSpec, LoadFailed
from tableferry.functions.frames import create_local_df
from tableferry.jobs import layout
from tableferry.operators import clustered
from tableferry.operators.clustered import load_clustered, partition_by_tile
from tableferry.operators.compaction import CompactionResult, compact_files
from tableferry.operators.versions import VersionLog
from tableferry.sinks.entries import CatalogEntry
from tests.event_log import logged_tasks
from tests.helpers import (
    TARGET,
    DataFrameSource,
    bag,
    fail_nth_call,
    make_load_spec,
    fetch_sql_rows,
)

SMALL, MERGED = 20_000, 40_000


def mean_extra_rows_scanned(values_by_file: list[list]) -> float:
    """Return the mean number of non-matching rows a point lookup scans, given each file's column values."""
    non_null_by_file = [
        [value for value in values if value is not None] for values in values_by_file
    ]
    file_stats = [
        (min(non_null), max(non_null), len(values))
        for values, non_null in zip(values_by_file, non_null_by_file)
        if non_null
    ]
    value_counts = Counter(value for non_null in non_null_by_file for value in non_null)
    rows_scanned = sum(
        n_rows
        for value in value_counts
        for lo, hi, n_rows in file_stats
        if lo <= value <= hi
    )
    return (rows_scanned - value_counts.total()) / max(len(value_counts), 1)


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def get_file_stats(warehouse) -> dict[Path, tuple]:
    file_names = warehouse.read(TARGET).select(input_file_name()).distinct().collect()
    paths = [local_path(name) for (name,) in file_names]
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


def test_min_max_stats_skip_most_files_for_either_column(spark, warehouse):
    # Product IDs are loosely correlated with order IDs, and one hot product has a third of the rows.
    product_expr = "IF(id % 3 = 0, 7, pmod(xxhash64(id), 3000) + id DIV 100) AS product"
    df = spark.range(150_000).selectExpr("id DIV 30 AS `the order`", product_expr)
    spec = make_load_spec("orders")
    load_clustered(
        DataFrameSource(orders=df), warehouse, spec, df.columns, 64
    ).raise_if_failed()

    assert bag(warehouse.read(TARGET)) == bag(df)
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in get_file_stats(warehouse)
    ]
    assert (
        len(row_groups) == 64
        and max(group.num_rows for group in row_groups) < 1.25 * 150_000 / 64
    )
    for column_index in (0, 1):
        column_stats = [group.column(column_index).statistics for group in row_groups]
        files_scanned = [
            sum(s.min <= value <= s.max for s in column_stats)
            for value in range(100, 4400, 37)
        ]
        assert max(files_scanned) <= 16


@pytest.mark.parametrize(
    ("n_rows", "n_tiles"), [(0, 4), (5, 64), (100, 64), (700, 7), (9, 1)]
)
def test_tiles_are_balanced_with_nulls_strings_and_duplicates(
    spark, warehouse, n_rows, n_tiles
):
    rng = random.Random(n_rows)
    values = [None, "", "same", "same", "same", "x" * 500]
    rows = [
        (rng.choice(values), rng.choice([None, 1.5, math.inf])) for _ in range(n_rows)
    ]
    with warehouse.working_copy(
        create_local_df(spark, rows, "a string, b double"), TARGET
    ) as staged_df:
        tiled_rows = (
            partition_by_tile(staged_df, ["a", "b"], n_tiles)
            .select("*", spark_partition_id())
            .collect()
        )

    assert bag(row[:2] for row in tiled_rows) == bag(rows)
    assert all(
        size <= math.ceil(n_rows / n_tiles)
        for size in bag(r[2:] for r in tiled_rows).values()
    )


def test_splits_column_in_multiple_passes_above_max_fanout(spark, monkeypatch):
    monkeypatch.setattr(clustered, "MAX_FANOUT", 4)
    tiled_df = partition_by_tile(spark.range(100), ["id"], 10).select(
        "id", spark_partition_id()
    )
    assert bag(tiled_df) == bag((key, key // 10) for key in range(100))


def test_clustered_load_preserves_rows_and_limits_read_amplification(spark, extract):
    loaded_rows = layout.load_clustered_for_data_skipping(spark, extract).collect()
    rows_by_file = defaultdict(list)
    for row in loaded_rows:
        rows_by_file[row.file_no].append(row)
    sql = "SELECT sales_order_detail_id, sales_order_id, product_id FROM src_sales_order_detail"

    assert bag(row[:3] for row in loaded_rows) == bag(fetch_sql_rows(extract, sql))
    assert all(
        0 <= file_no < 64 and len(rows) <= len(loaded_rows) / 32 + 1
        for file_no, rows in rows_by_file.items()
    )
    for column in layout.LOOKUP_COLUMNS:
        values_by_file = [
            [row[column] for row in rows] for rows in rows_by_file.values()
        ]
        assert mean_extra_rows_scanned(values_by_file) <= len(loaded_rows) / 4


@pytest.fixture
def deliver(spark, warehouse):
    """Seed the table and return a function that appends a batch as one file (about 6 kB by default)."""

    def append_batch(batch_id: int, n_rows: int = 500) -> None:
        df = spark.range(batch_id * 10**6, batch_id * 10**6 + n_rows, numPartitions=1)
        warehouse.append(df.withColumn("noise", xxhash64("id")), TARGET, f"n{batch_id}")

    for batch_id, n_rows in enumerate([10_000, *[500] * 8, 0]):
        append_batch(batch_id, n_rows)
    return append_batch


def test_compaction_merges_small_files_without_reading_large_files(
    spark, warehouse, deliver, tmp_path
):
    expected = bag(warehouse.read(TARGET))
    before = get_file_stats(warehouse)
    with logged_tasks(spark, tmp_path) as tasks:
        result = compact_files(warehouse, TARGET, SMALL, MERGED)
    after = get_file_stats(warehouse)

    assert (result.merged_files, result.new_files) == (9, 2)
    assert bag(spark.sql(f"SELECT * FROM {warehouse.name(TARGET)}")) == expected
    [(unchanged_bytes, _)] = (
        stats for path, stats in after.items() if before.get(path) == stats
    )
    assert unchanged_bytes > SMALL and sorted(after.values())[-2][0] <= MERGED
    scan_tasks = [task for task in tasks if "parquet" in task.scans]
    assert sum(task.rows_read for task in scan_tasks) == 8 * 500
    assert sum(task.shuffle_bytes_written for task in scan_tasks) == 0

    for path in warehouse.unused_folders(TARGET):
        local_path(path).unlink()
    assert not any(path.exists() for path in before.keys() - after.keys())
    assert bag(warehouse.read(TARGET)) == expected


def test_appends_stay_idempotent_across_compactions_and_schema_evolution(
    spark, warehouse, deliver
):
    compact_files(warehouse.guarded(Verifier()), TARGET, SMALL, MERGED)
    for batch_id in (1, 20, 21):
        deliver(batch_id)
    warehouse.append(
        spark.range(1).withColumn("extra", lit(1)), TARGET, grow_schema=True
    )
    compact_files(warehouse, TARGET, 10_000, MERGED)
    for batch_id in (0, 1, 9, 20):
        deliver(batch_id)

    assert warehouse.read(TARGET).count() == 10_000 + 10 * 500 + 1
    assert compact_files(warehouse, TARGET, 10_000, MERGED) == CompactionResult()
    assert compact_files(warehouse, TARGET, 10**7, 10**7).new_files == 1
    deliver(0)
    assert (warehouse.read(TARGET).count(), warehouse.current(TARGET).kept) == (
        15_001,
        {},
    )


@pytest.mark.parametrize(
    "step", [(ParquetWarehouse, "inherit_loads"), (CatalogEntry, "_define_view")]
)
def test_failed_compaction_leaves_table_unchanged(
    warehouse, deliver, monkeypatch, step
):
    before = get_file_stats(warehouse)
    fail_nth_call(monkeypatch, *step, 1, OSError("away"))
    with pytest.raises(OSError):
        compact_files(warehouse, TARGET, SMALL, MERGED)
    assert get_file_stats(warehouse) == before


def test_append_during_compaction_is_not_lost(warehouse, deliver):
    def write_with_concurrent_append(df, output_dir, write):
        write(df)
        deliver(30)

    with pytest.raises(LoadFailed):
        compact_files(
            warehouse.guarded(write_with_concurrent_append), TARGET, SMALL, MERGED
        )
    assert warehouse.read(TARGET).count() == 10_000 + 9 * 500
    with pytest.raises(InvalidSpec):
        compact_files(warehouse, TARGET, MERGED, SMALL)


def test_compaction_uses_session_config_without_modifying_it(spark, tmp_path):
    session = spark.newSession()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    session.conf.set(reject_core_confs_key, "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    session.conf.unset(reject_core_confs_key)
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    warehouse = ParquetWarehouse.scratch(session)
    warehouse.append(session.range(4, numPartitions=2), TARGET)
    compact_files(warehouse, TARGET, SMALL, MERGED)

    [compacted_file] = get_file_stats(warehouse)
    assert compacted_file.name.endswith(".gz.parquet")
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_compacted_version_can_be_restored(spark, warehouse, deliver):
    compact_files(warehouse, TARGET, SMALL, MERGED)
    expected = bag(warehouse.read(TARGET))
    version_log = VersionLog(warehouse)
    version_log.record([TARGET])
    warehouse.overwrite(spark.range(1), TARGET)
    version_log.restore({TARGET: 1})
    assert bag(warehouse.read(TARGET)) == expected


def test_compacting_monthly_order_lines_preserves_totals(spark, extract):
    files = layout.compact_small_files(spark, extract).collect()
    old_files, new_files = (
        [f for f in files if (f.fate == "new") == is_new] for is_new in (False, True)
    )
    merged_files = [file for file in old_files if file.fate == "merged"]

    def compute_totals(file_group) -> tuple:
        return sum(file.row_count for file in file_group), sum(
            file.amount for file in file_group
        )

    months = {file.load_month for file in old_files}
    sql = """SELECT date_trunc('month', modified_date)::DATE, count(*), coalesce(sum(line_total), 0)
        FROM src_sales_order_detail GROUP BY 1"""
    monthly_totals = (
        (month, *compute_totals([f for f in old_files if f.load_month == month]))
        for month in months
    )
    assert bag(monthly_totals) == bag(fetch_sql_rows(extract, sql))
    assert compute_totals(new_files) == compute_totals(merged_files) and bool(
        new_files
    ) == bool(old_files)

    mean_bytes = (
        sum(file.file_bytes for file in old_files) / len(old_files) if old_files else 1
    )
    assert all(
        (file.fate == "merged") == (file.file_bytes < mean_bytes) for file in old_files
    )
    assert len(new_files) <= math.ceil(
        sum(file.file_bytes for file in merged_files) / (3 * mean_bytes)
    )
    assert all(
        file.file_bytes <= 5 * mean_bytes and file.load_month is None
        for file in new_files
    )
