"""Small-file compaction for tables partitioned by month."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from tableferry import ByMonth, Verifier
from tableferry.errors import LoadFailed
from tableferry.functions.frames import create_local_df, union_all
from tableferry.jobs import layout
from tableferry.operators.compaction import CompactionResult, compact_files
from tableferry.operators.deferred import CompactionPolicy, apply_deferred_changes
from tableferry.operators.merge import upsert
from tableferry.sinks.entries import CatalogEntry
from tests.event_log import logged_tasks
from tests.helpers import TARGET, bag, fail_nth_call, fetch_sql_rows

SMALL, MERGED = 20_000, 200_000
MONTHLY_PARTITIONING = ByMonth("day", "month")
TABLE_SCHEMA = "id bigint, noise bigint, day date"
# Row count of each file in a monthly partition. 500 rows are about 7 kB.
FILE_ROW_COUNTS = {
    None: [500, 500],
    date(2025, 1, 9): [500, 500, 500],
    date(2025, 2, 9): [500],
    date(2025, 3, 9): [10_000, 500, 500],
}


@pytest.fixture
def stored(spark, warehouse):
    """Write the target with the file layout in ``FILE_ROW_COUNTS`` and return its rows."""
    files = [
        (day, n_rows)
        for day, row_counts in FILE_ROW_COUNTS.items()
        for n_rows in row_counts
    ]
    df = union_all(
        spark.range(file_index * 10**6, file_index * 10**6 + n_rows).select(
            "id", xxhash64("id").alias("noise"), lit(day).cast("date").alias("day")
        )
        for file_index, (day, n_rows) in enumerate(files)
    ).repartitionById(len(files), expr("CAST(id DIV 1000000 AS INT)"))
    warehouse.overwrite(
        MONTHLY_PARTITIONING.add_to(df), TARGET, MONTHLY_PARTITIONING.name
    )
    return bag(warehouse.read(TARGET))


def test_rewrites_only_partitions_dominated_by_small_files(
    spark, warehouse, stored, tmp_path
):
    before = warehouse.current(TARGET).partitions
    with logged_tasks(spark, tmp_path) as tasks:
        result = compact_files(warehouse, TARGET, SMALL, MERGED)

    assert (result.merged_files, result.new_files) == (5, 2)
    assert bag(spark.sql(f"SELECT * FROM {warehouse.name(TARGET)}")) == stored
    assert set(warehouse.unused_folders(TARGET)) == {before[None], before["2025-01-01"]}
    scan_tasks = [task for task in tasks if "parquet" in task.scans]
    assert sum(task.rows_read for task in scan_tasks) == 5 * 500
    assert sum(task.shuffle_bytes_written for task in scan_tasks) == 0
    assert compact_files(warehouse, TARGET, SMALL, MERGED) == CompactionResult()


def test_verified_compaction_preserves_deferred_changes(spark, warehouse, stored):
    changes_df = create_local_df(spark, [(0, 1, date(2025, 2, 1))], TABLE_SCHEMA)
    upsert(
        warehouse,
        TARGET,
        changes_df,
        "id",
        MONTHLY_PARTITIONING,
        folding=CompactionPolicy(),
    )
    after_upsert = bag(warehouse.read(TARGET))
    assert (
        compact_files(warehouse.guarded(Verifier()), TARGET, SMALL, MERGED).new_files
        == 2
    )

    assert (
        warehouse.has_changes(TARGET)
        and bag(warehouse.read(TARGET)) == after_upsert != stored
    )
    apply_deferred_changes(warehouse, TARGET)
    assert bag(warehouse.read(TARGET)) == after_upsert


def test_compaction_publishes_nothing_on_failure_or_write_conflict(
    warehouse, stored, monkeypatch
):
    before = warehouse.current(TARGET)
    fail_nth_call(monkeypatch, CatalogEntry, "_define_view", 1, OSError("away"))
    with pytest.raises(OSError):
        compact_files(warehouse, TARGET, SMALL, MERGED)
    assert warehouse.current(TARGET) == before and bag(warehouse.read(TARGET)) == stored

    def simulate_concurrent_truncate(df, folder, write):
        write(df)
        warehouse.publish(replace(before, partitions={}))

    with pytest.raises(LoadFailed):
        compact_files(
            warehouse.guarded(simulate_concurrent_truncate), TARGET, SMALL, MERGED
        )
    assert warehouse.read(TARGET).isEmpty()


def test_compacts_order_lines_to_one_file_per_month_without_data_loss(spark, extract):
    months = layout.compact_month_partitions(spark, extract).collect()

    sql = """SELECT date_trunc('month', modified_date)::DATE, count(*), coalesce(sum(line_total), 0)
        FROM src_sales_order_detail GROUP BY 1"""
    assert bag((m.line_month, m.row_count, m.amount) for m in months) == bag(
        fetch_sql_rows(extract, sql)
    )
    assert all(month.files_after == 1 for month in months)
    assert any(month.files_before > 1 for month in months) == bool(months)
