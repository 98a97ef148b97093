"""Recording and restoring table versions."""

from datetime import date
from pathlib import Path

import pytest

from tableferry import ByMonth, ParquetWarehouse, Target
from tableferry.errors import UnknownVersion
from tableferry.functions.frames import create_local_df
from tableferry.operators.merge import upsert
from tableferry.operators.versions import VersionLog
from tableferry.sinks.entries import CatalogEntry
from tests.helpers import (
    TARGET,
    DataFrameSource,
    SimulatedCrash,
    bag,
    inject_read_failure,
    fail_nth_call,
    make_load_spec,
)

LINES_TARGET = Target("sales", "lines")
BOTH_TARGETS = (TARGET, LINES_TARGET)
OLD, NEW = [(1, "a"), (1, "a"), (2, None)], [(7,)]


def reopen_version_log(warehouse: ParquetWarehouse) -> VersionLog:
    return VersionLog(
        ParquetWarehouse(warehouse.spark, warehouse.root, warehouse.schema_prefix)
    )


def get_version_history(log: VersionLog, target: Target) -> list[tuple]:
    return [(row.version_no, row.restores) for row in log.versions(target).collect()]


@pytest.fixture
def log(spark, warehouse):
    """Return the version log after a refresh replaces the rows and schema of two tables."""
    for target in BOTH_TARGETS:
        warehouse.overwrite(create_local_df(spark, OLD, "id int, note string"), target)
    new_df = create_local_df(spark, NEW, "id bigint")
    source = DataFrameSource(orders=new_df, lines=new_df)
    VersionLog(warehouse).refresh(
        source, [make_load_spec("orders"), make_load_spec("lines")]
    )
    return reopen_version_log(warehouse)


def test_restore_recovers_rows_and_schema_without_copying_and_is_reversible(
    warehouse, log
):
    assert log.restore({Target("SALES", "Orders"): 1}) == {Target("SALES", "Orders"): 3}
    restored_df = warehouse.spark.table(warehouse.name(TARGET))
    assert (bag(restored_df), restored_df.dtypes) == (
        bag(OLD),
        [("id", "int"), ("note", "string")],
    )
    assert bag(log.read(TARGET, 2)) == bag(warehouse.read(LINES_TARGET)) == bag(NEW)
    assert log.versions(TARGET).select("folder").distinct().count() == 2

    log.restore({TARGET: 2})
    assert bag(warehouse.read(TARGET)) == bag(NEW)
    assert get_version_history(log, TARGET) == [(1, None), (2, None), (3, 1), (4, 2)]


def test_failed_load_does_not_create_version(spark, log):
    source = DataFrameSource(orders=inject_read_failure(spark.range(9), "id = 4"))
    assert log.refresh(source, [make_load_spec("orders")])[0].failed
    assert get_version_history(log, TARGET) == [(1, None), (2, None)]


def test_append_does_not_modify_recorded_versions(spark, warehouse, log):
    warehouse.append(create_local_df(spark, [(8,)], "id bigint"), TARGET)
    assert log.restore({TARGET: 2}) == {TARGET: 4}
    assert bag(warehouse.read(TARGET)) == bag(log.read(TARGET, 2)) == bag(NEW)
    assert bag(log.read(TARGET, 3)) == bag([(7,), (8,)])


def test_unknown_or_expired_version_aborts_entire_restore(warehouse, log):
    with pytest.raises(UnknownVersion):
        log.restore({TARGET: 1, LINES_TARGET: 9})
    version_dir = Path(log.versions(LINES_TARGET).first().folder.removeprefix("file:"))
    max(version_dir.glob("*.parquet"), key=lambda path: path.stat().st_size).unlink()
    with pytest.raises(UnknownVersion):
        log.restore({TARGET: 1, LINES_TARGET: 1})
    assert all(bag(warehouse.read(target)) == bag(NEW) for target in BOTH_TARGETS)


@pytest.mark.parametrize("step", [2, 3])
@pytest.mark.parametrize("error", [OSError("catalog is down"), SimulatedCrash()])
def test_interrupted_restore_leaves_targets_and_log_unchanged(
    warehouse, log, monkeypatch, step, error
):
    fail_nth_call(monkeypatch, CatalogEntry, "point_at", step, error)
    with pytest.raises(type(error)):
        log.restore(dict.fromkeys(BOTH_TARGETS, 1))
    assert all(bag(warehouse.read(target)) == bag(NEW) for target in BOTH_TARGETS)
    assert log.restore(dict.fromkeys(BOTH_TARGETS, 1)) == dict.fromkeys(BOTH_TARGETS, 3)


def test_restores_month_partitioned_table(spark, warehouse):
    log = VersionLog(warehouse)
    layout = ByMonth("day", "month")
    schema = "id int, day date"
    initial_rows = [(1, date(2025, 1, 5)), (2, None), (3, date(2025, 2, 1))]
    upsert(
        warehouse, TARGET, create_local_df(spark, initial_rows, schema), "id", layout
    )
    before = bag(warehouse.read(TARGET))
    log.record([TARGET])
    upsert(
        warehouse,
        TARGET,
        create_local_df(spark, [(1, date(2025, 3, 1))], schema),
        "id",
        layout,
    )

    assert log.restore({TARGET: 1}) == {TARGET: 3}
    assert bag(warehouse.read(TARGET)) == bag(log.read(TARGET, 1)) == before
    assert bag(log.read(TARGET, 2)) != before
