"""Tests for deferred changes, which are stored alongside a table until it is compacted."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, concat_ws, lit, make_date, sha1

from tableferry import ByMonth
from tableferry.errors import InvalidSpec
from tableferry.folders import HadoopFileSystem
from tableferry.functions.frames import create_local_df
from tableferry.operators.compaction import compact_files
from tableferry.operators.deferred import CompactionPolicy, apply_deferred_changes
from tableferry.operators.merge import replace_keys, upsert
from tableferry.operators.versions import VersionLog
from tests.event_log import logged_tasks
from tests.helpers import TARGET, SimulatedCrash, bag, fail_nth_call

TABLE_SCHEMA = "id int, day date, note string"
DAYS = [None, date(2025, 1, 9), date(2025, 2, 9), date(2025, 3, 9)]
NO_SIZE_COMPACTION = CompactionPolicy(max_share=10**6, max_batches=2)


def read_visible_rows(warehouse):
    return bag(
        warehouse.spark.sql(f"SELECT id, day, note FROM {warehouse.name(TARGET)}")
    )


@pytest.mark.parametrize("layout", [None, ByMonth("day", "month")])
def test_batches_are_visible_before_and_after_compaction(spark, warehouse, layout):
    rng, expected = random.Random(1), {
        key: (key, DAYS[key % 4], "loaded") for key in range(12)
    }
    upsert(
        warehouse,
        TARGET,
        create_local_df(spark, expected.values(), TABLE_SCHEMA),
        "id",
        layout,
    )
    base_version = warehouse.current(TARGET)
    for batch_id in range(4):
        keys = rng.sample(range(15), 6)
        rows = [(key, rng.choice(DAYS), f"batch {batch_id}") for key in keys[:3]]
        changes = create_local_df(spark, zip(keys), "id int"), create_local_df(
            spark, rows, TABLE_SCHEMA
        )
        replace_keys(warehouse, TARGET, *changes, "id", layout, NO_SIZE_COMPACTION)
        expected = {key: expected[key] for key in expected.keys() - keys} | {
            row[0]: row for row in rows
        }
        assert read_visible_rows(warehouse) == bag(expected.values())

    version = warehouse.current(TARGET)
    assert (version.folder, version.partitions) == (
        base_version.folder,
        base_version.partitions,
    )
    assert len(warehouse.parts(version.change_batches)) == 2
    assert version.changes.folder not in warehouse.unused_folders(TARGET)
    apply_deferred_changes(warehouse, TARGET)
    assert read_visible_rows(warehouse) == bag(
        expected.values()
    ) and not warehouse.has_changes(TARGET)


def test_small_batch_is_deferred_and_large_batch_triggers_compaction(
    spark, warehouse, tmp_path
):
    def make_batch(revision: int, step: int):
        df = spark.range(0, 100_000, step).withColumn("revision", lit(revision))
        return df.withColumn("payload", sha1(concat_ws("", "id", "revision")))

    warehouse.overwrite(make_batch(1, step=1), TARGET)
    table_bytes = warehouse.folders.size(warehouse.current(TARGET).folder)
    with logged_tasks(spark, tmp_path) as tasks:
        upsert(
            warehouse,
            TARGET,
            make_batch(3, 1000),
            "id",
            revision="revision",
            folding=CompactionPolicy(),
        )
    assert (
        sum(task.bytes_written + task.shuffle_bytes_written for task in tasks)
        < table_bytes / 50
    )

    upsert(
        warehouse,
        TARGET,
        make_batch(2, step=2),
        "id",
        revision="revision",
        folding=CompactionPolicy(),
    )
    assert not warehouse.has_changes(TARGET)
    counts_df = warehouse.read(TARGET).groupBy("revision").count()
    assert bag(counts_df) == bag([(1, 50_000), (2, 49_900), (3, 100)])


@pytest.fixture
def change(spark, warehouse):
    warehouse.overwrite(
        create_local_df(spark, [(1, None, "a"), (2, None, "a")], TABLE_SCHEMA), TARGET
    )

    def upsert_row(
        key: int, note: str, folding: CompactionPolicy | None = NO_SIZE_COMPACTION
    ) -> None:
        df = create_local_df(spark, [(key, None, note)], TABLE_SCHEMA)
        upsert(warehouse, TARGET, df, "id", folding=folding)

    return upsert_row


@pytest.mark.parametrize("error", [OSError("storage is away"), SimulatedCrash()])
def test_failed_batch_is_not_visible_and_can_be_retried(
    warehouse, change, monkeypatch, error
):
    fail_nth_call(monkeypatch, HadoopFileSystem, "rename", 1, error)
    with pytest.raises(type(error)):
        change(1, "b")
    assert read_visible_rows(warehouse) == bag([(1, None, "a"), (2, None, "a")])
    change(1, "b")
    assert read_visible_rows(warehouse) == bag([(1, None, "b"), (2, None, "a")])


def test_other_writers_preserve_apply_or_reject_deferred_changes(warehouse, change):
    change(1, "b")
    with pytest.raises(InvalidSpec, match="fold"):
        warehouse.append(warehouse.read(TARGET), TARGET)
    assert compact_files(warehouse, TARGET, least_files=1).new_files == 1
    change(2, "c", folding=None)
    change(3, "d")
    VersionLog(warehouse).record([TARGET])

    expected = bag([(1, None, "b"), (2, None, "c"), (3, None, "d")])
    assert (
        read_visible_rows(warehouse)
        == bag(VersionLog(warehouse).read(TARGET, 1))
        == expected
    )


def test_batch_is_read_once_and_applied_without_extra_copy(spark, warehouse, tmp_path):
    warehouse.overwrite(spark.range(1000), TARGET)
    with logged_tasks(spark, tmp_path) as tasks:
        upsert(
            warehouse, TARGET, spark.range(950, 1050), "id", folding=NO_SIZE_COMPACTION
        )
    assert sum(task.rows_read for task in tasks) == 100

    with logged_tasks(spark, tmp_path) as tasks:
        apply_deferred_changes(warehouse, TARGET)
    # Allow three scans of the batch: to size its keys, broadcast them and write it with existing rows.
    assert sum(task.rows_read for task in tasks) <= 3 * 100 + 1000
    assert bag(warehouse.read(TARGET)) == bag(zip(range(1050)))


def test_upsert_skips_key_lookup_in_empty_table_and_destination_partitions(
    spark, warehouse, tmp_path
):
    def upsert_and_count_rows_read(revision: int, *range_args: int) -> int:
        day = make_date(lit(2025), col("id") % 2 + 1, lit(9))
        df = spark.range(*range_args).withColumns(
            {"day": day, "revision": lit(revision)}
        )
        revision_col = "revision" if revision == 1 else None
        with logged_tasks(spark, tmp_path) as tasks:
            upsert(warehouse, TARGET, df, "id", ByMonth("day", "month"), revision_col)
        return sum(task.rows_read for task in tasks)

    assert upsert_and_count_rows_read(1, 1000) == 2 * 1000
    assert upsert_and_count_rows_read(2, 0, 1000, 333) < 1100
    assert bag(warehouse.read(TARGET).groupBy("revision").count()) == bag(
        [(1, 996), (2, 4)]
    )


@pytest.mark.parametrize("folding", [None, NO_SIZE_COMPACTION])
def test_empty_stale_and_null_key_batches_have_no_side_effects(
    spark, warehouse, folding
):
    def upsert_rows(*rows: tuple) -> None:
        batch_df = create_local_df(spark, rows, TABLE_SCHEMA)
        upsert(warehouse, TARGET, batch_df, "id", revision="day", folding=folding)

    upsert_rows()
    assert not warehouse.has_changes(TARGET) and not warehouse.unused_folders(TARGET)
    upsert_rows(
        (1, DAYS[2], None), (1, DAYS[2], None), (1, None, "no revision"), (2, None, "")
    )
    before = warehouse.current(TARGET), warehouse.unused_folders(TARGET)
    upsert_rows((1, DAYS[1], "older"), (2, None, "tie"))
    with pytest.raises(ValueError, match="has no id"):
        upsert_rows((None, DAYS[3], "keyless"), (1, DAYS[3], "newer"))
    assert (warehouse.current(TARGET), warehouse.unused_folders(TARGET)) == before
    assert read_visible_rows(warehouse) == bag([(1, DAYS[2], None), (2, None, "")])
