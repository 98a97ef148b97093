"""Tests for save modes and reader visibility after write failures and process crashes."""

from datetime import date
from decimal import Decimal
from itertools import groupby
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tableferry import ParquetWarehouse, TableFormatWarehouse, Target
from tableferry.errors import InvalidSpec, SchemaMismatch, TargetExists
from tableferry.folders import HadoopFileSystem
from tableferry.functions.frames import create_local_df
from tableferry.sinks.entries import FILES_SUFFIX, CatalogEntry
from tests.helpers import (
    TARGET,
    SimulatedCrash,
    bag,
    inject_read_failure,
    fail_nth_call,
)

OLD_ROWS = [(1, "a"), (1, "a"), (2, None)]
NEW_ROWS = [(3, "c"), (4, "")]
OTHER_TARGET = Target("sales", "lines")


@pytest.fixture
def old(spark):
    return create_local_df(spark, OLD_ROWS, "k int, v string")


@pytest.fixture
def new(spark):
    return create_local_df(spark, NEW_ROWS, "k int, v string")


def get_input_files(warehouse, target=TARGET) -> set[str]:
    return set(warehouse.read(target).inputFiles())


@pytest.mark.parametrize(
    "mode, rows",
    [("overwrite", NEW_ROWS), ("append", OLD_ROWS + NEW_ROWS), ("ignore", OLD_ROWS)],
)
def test_save_modes_on_new_and_existing_table(warehouse, old, new, mode, rows):
    warehouse.write(old, TARGET, mode)
    warehouse.write(new, TARGET, mode)
    assert bag(warehouse.spark.sql(f"SELECT * FROM {warehouse.name(TARGET)}")) == bag(
        rows
    )


@pytest.mark.parametrize("mode", ["error", "errorifexists"])
def test_error_modes_raise_on_existing_empty_table(warehouse, old, mode):
    warehouse.write(old.limit(0), TARGET, mode)
    with pytest.raises(TargetExists):
        warehouse.write(old, TARGET, mode)
    assert warehouse.read(TARGET).count() == 0


def test_overwrite_replaces_schema_and_leaves_one_table(spark, warehouse, old):
    warehouse.overwrite(old, TARGET)
    warehouse.overwrite(
        create_local_df(spark, [(0.5, 2**40)], "`New One` double, k bigint"), TARGET
    )

    assert bag(warehouse.column_catalog(["sales"])) == bag(
        [
            ("sales", "orders", 1, "New One", "double"),
            ("sales", "orders", 2, "k", "bigint"),
        ]
    )
    assert spark.sql(f"SHOW TABLES IN {warehouse.schema_name('sales')}").count() == 1


def test_overwrite_preserves_reader_snapshot_and_can_be_rolled_back(
    warehouse, old, new
):
    warehouse.overwrite(old, TARGET)
    snapshot_df = warehouse.read(TARGET)
    previous_version = warehouse.current(TARGET)
    warehouse.overwrite(new, TARGET)

    assert bag(snapshot_df) == bag(OLD_ROWS)
    assert warehouse.unused_folders(TARGET) == [previous_version.folder]
    warehouse.publish(previous_version)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)


def test_published_writes_are_visible_across_sessions(spark, warehouse, old, new):
    other_warehouse = ParquetWarehouse(
        spark.newSession(), warehouse.root, warehouse.schema_prefix
    )
    warehouse.overwrite(old, TARGET)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)

    other_warehouse.append(new, TARGET)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS + NEW_ROWS)
    other_warehouse.overwrite(new.drop("v"), TARGET)
    warehouse.append(old.drop("v"), TARGET)
    assert bag(other_warehouse.read(TARGET)) == bag(
        (k,) for k, _ in OLD_ROWS + NEW_ROWS
    )


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_failed_write_leaves_no_changes_or_orphaned_folders(warehouse, old, new, mode):
    with pytest.raises(Exception, match="connection lost"):
        warehouse.write(inject_read_failure(new, "k = 4"), OTHER_TARGET, mode)
    warehouse.overwrite(old, TARGET)
    with pytest.raises(Exception, match="connection lost"):
        warehouse.write(inject_read_failure(new, "k = 4"), TARGET, mode)

    assert not warehouse.exists(OTHER_TARGET)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)
    assert warehouse.unused_folders(TARGET) == []


def test_task_retry_does_not_duplicate_rows(spark, warehouse, old):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    warehouse.overwrite(old, TARGET)
    warehouse.append(old.mapInArrow(fail_first_attempt, old.schema), TARGET)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS + OLD_ROWS)


def test_append_resolves_by_name_and_null_fills_missing_columns_without_rewrite(
    warehouse, old, new
):
    warehouse.append(old, TARGET)
    original_files = get_input_files(warehouse)
    warehouse.append(new.select(col("v").alias("V"), "k"), TARGET)
    warehouse.append(new.select(col("k").cast("smallint")), TARGET)

    assert bag(warehouse.read(TARGET)) == bag(
        OLD_ROWS + NEW_ROWS + [(3, None), (4, None)]
    )
    assert original_files < get_input_files(warehouse)


@pytest.mark.parametrize(
    "drift", ["k, v, 1 AS extra", "CAST(k AS BIGINT) AS k, v", "v AS k"]
)
def test_append_rejects_incompatible_schema_even_for_empty_input(
    spark, warehouse, old, drift
):
    warehouse.overwrite(old, TARGET)
    with pytest.raises(SchemaMismatch):
        warehouse.append(
            spark.sql(f"SELECT {drift} FROM {{old}} LIMIT 0", old=old), TARGET
        )


def test_append_is_idempotent_per_load_id(warehouse, old, new):
    for df, load_id in [(old, "a"), (old, "a"), (new, "b"), (new, "b")]:
        warehouse.append(df, TARGET, load_id)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS + NEW_ROWS)


def test_crashed_append_is_not_visible_and_can_be_retried(
    warehouse, old, new, monkeypatch
):
    warehouse.overwrite(old, TARGET)
    fail_nth_call(monkeypatch, HadoopFileSystem, "rename", 1, SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        warehouse.append(new, TARGET, "night")

    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)
    assert len(warehouse.unused_folders(TARGET)) == 1
    warehouse.append(new, TARGET, "night")
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS + NEW_ROWS)


@pytest.mark.parametrize(
    "stored, incoming, grown, values",
    [
        ("tinyint", "smallint", "smallint", [-128, 300]),
        ("smallint", "bigint", "bigint", [-3, 2**40]),
        ("float", "double", "double", [0.5, 0.1]),
        ("int", "float", "double", [2**31 - 1, 0.5]),
        ("smallint", "decimal(4,2)", "decimal(12,2)", [-32768, Decimal("0.25")]),
        ("bigint", "decimal(4,2)", "decimal(22,2)", [2**63 - 1, Decimal("0.25")]),
        (
            "decimal(10,4)",
            "decimal(19,4)",
            "decimal(19,4)",
            [Decimal("-1.0001"), Decimal("1e14")],
        ),
        (
            "decimal(20,1)",
            "decimal(5,5)",
            "decimal(24,5)",
            [Decimal("1e18"), Decimal("0.00001")],
        ),
    ],
)
def test_schema_evolution_does_not_rewrite_files(
    spark, warehouse, stored, incoming, grown, values
):
    warehouse.overwrite(
        create_local_df(spark, [(values[0], "x")], f"n {stored}, gone string"), TARGET
    )
    original_files = get_input_files(warehouse)
    incoming_df = create_local_df(
        spark, [(True, values[1])], f"added boolean, n {incoming}"
    )
    warehouse.append(incoming_df, TARGET, grow_schema=True)

    assert warehouse.read(TARGET).dtypes == [
        ("n", grown),
        ("gone", "string"),
        ("added", "boolean"),
    ]
    assert bag(warehouse.read(TARGET)) == bag(
        [(values[0], "x", None), (values[1], None, True)]
    )
    assert original_files < get_input_files(warehouse)


@pytest.mark.parametrize(
    "first, second", [("bigint", "double"), ("decimal(38,0)", "decimal(3,1)")]
)
def test_schema_evolution_rejects_lossy_type_widening(spark, warehouse, first, second):
    warehouse.overwrite(create_local_df(spark, [], f"n {first}"), TARGET)
    with pytest.raises(SchemaMismatch):
        warehouse.append(
            create_local_df(spark, [], f"n {second}"), TARGET, grow_schema=True
        )


def test_failed_append_rolls_back_schema_evolution(warehouse, old, new, monkeypatch):
    warehouse.overwrite(old, TARGET)
    fail_nth_call(
        monkeypatch, HadoopFileSystem, "rename", 1, OSError("storage is away")
    )
    with pytest.raises(OSError):
        warehouse.append(new.withColumn("extra", lit(1)), TARGET, grow_schema=True)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)


@pytest.mark.parametrize("partition_column", [None, "k"])
def test_overwrite_is_atomic_for_sql_readers(
    spark, warehouse, old, new, monkeypatch, partition_column
):
    warehouse.overwrite(old, TARGET)
    reader_session = spark.newSession()
    original_sql = spark.sql
    snapshots = []

    def run_sql_and_capture_snapshot(statement: str):
        result = original_sql(statement)
        snapshots.append(
            bag(reader_session.sql(f"SELECT * FROM {warehouse.name(TARGET)}"))
        )
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_capture_snapshot)
    version_dfs = [
        new.selectExpr("0.5 AS w", "k"),
        old.select("v", "k"),
        new.select("v", "k"),
    ]
    for df in version_dfs:
        warehouse.overwrite(df, TARGET, partition_column)

    assert [rows for rows, _ in groupby(snapshots)] == list(
        map(bag, [old, *version_dfs])
    )
    assert (
        original_sql(
            f"SHOW TABLES IN {warehouse.schema_name('sales' + FILES_SUFFIX)}"
        ).count()
        == 2
    )


@pytest.mark.parametrize("step", ["_drop_earlier_tables", "_register", "_define_view"])
@pytest.mark.parametrize("error", [OSError("catalog is away"), SimulatedCrash()])
def test_failed_catalog_swap_preserves_existing_table(
    warehouse, old, new, monkeypatch, step, error
):
    warehouse.overwrite(old, TARGET)
    fail_nth_call(monkeypatch, CatalogEntry, step, 1, error)
    with pytest.raises(type(error)):
        warehouse.overwrite(new.drop("v"), TARGET)

    assert warehouse.targets("sales") == [TARGET]
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)
    warehouse.overwrite(new.drop("v"), TARGET)
    assert bag(warehouse.spark.table(warehouse.name(TARGET))) == bag([(3,), (4,)])


def test_multi_table_publish_rolls_back_on_partial_failure(
    warehouse, old, new, monkeypatch
):
    warehouse.overwrite(old, TARGET)
    third_target = Target("sales", "notes")
    versions = [
        warehouse.stage(new, target) for target in (TARGET, OTHER_TARGET, third_target)
    ]
    fail_nth_call(monkeypatch, CatalogEntry, "point_at", 3, OSError("catalog is away"))
    with pytest.raises(OSError):
        warehouse.publish(*versions)

    assert bag(warehouse.row_counts([TARGET, OTHER_TARGET])) == bag(
        [(str(TARGET), 3), (str(OTHER_TARGET), None)]
    )


def test_published_files_are_never_discarded(warehouse, old):
    version = warehouse.stage(old, TARGET)
    warehouse.publish(version)
    warehouse.discard(version)

    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)
    with pytest.raises(ValueError):
        warehouse.combine(OTHER_TARGET, old.schema, {"taken": version.folder})


def test_replaces_multiple_partitions_with_special_characters_in_path(spark, tmp_path):
    warehouse = ParquetWarehouse(
        spark, str(tmp_path / "it's 100%25 odd"), f"odd_{uuid4().hex}_"
    )
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    rows = [(1, january), (2, february), (3, None)]
    warehouse.overwrite(create_local_df(spark, rows, "k int, m date"), TARGET, "m")
    previous_version = warehouse.current(TARGET)

    staged_version = warehouse.stage(
        create_local_df(spark, [(4, march)], "k int, m date"), TARGET, "m"
    )
    warehouse.replace_partitions(staged_version, ["2024-02-01", "2024-03-01"])
    assert bag(warehouse.read(TARGET)) == bag([(1, january), (3, None), (4, march)])
    assert warehouse.unused_folders(TARGET) == [
        previous_version.partitions["2024-02-01"]
    ]
    with pytest.raises(InvalidSpec):
        warehouse.append(warehouse.read(TARGET), TARGET)

    for _ in range(2):
        warehouse.append(spark.range(1), OTHER_TARGET)
    assert warehouse.read(OTHER_TARGET).count() == 2


def test_overwrite_rejects_table_not_owned_by_warehouse(warehouse, old, new):
    warehouse.create_schema("sales")
    old.write.saveAsTable(warehouse.name(TARGET))
    with pytest.raises(TargetExists, match="not a table of this warehouse"):
        warehouse.overwrite(new, TARGET)
    assert bag(warehouse.read(TARGET)) == bag(OLD_ROWS)


def test_logical_catalogs_are_isolated(warehouse, old, new):
    lake_target = Target("sales", "orders", "lake")
    warehouse.overwrite(old, TARGET)
    warehouse.overwrite(new, lake_target)

    assert bag(warehouse.read(Target("SALES", "Orders", "spark_catalog"))) == bag(
        OLD_ROWS
    )
    assert bag(warehouse.read(lake_target)) == bag(NEW_ROWS)


def test_supports_identifiers_resembling_hidden_files_or_numbers(warehouse, old):
    target = Target("1", "_select")
    for _ in range(2):
        warehouse.append(old, target)
    assert bag(warehouse.read(target)) == bag(OLD_ROWS + OLD_ROWS)


def test_scratch_warehouse_root_is_under_checkpoint_dir(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(warehouse.root.removeprefix("file:")).is_relative_to(checkpoint_dir)


def test_table_format_warehouse_delegates_writes_to_format(spark, old, new):
    # Use ORC as a substitute because Spark does not ship with a transactional table format.
    warehouse = TableFormatWarehouse(spark, "orc")
    target = Target(f"managed_{uuid4().hex}", "orders")
    warehouse.write(old.drop("v"), target, "error")
    warehouse.write(old, target, "overwrite")
    warehouse.write(new.select("v", "k"), target, "append")
    warehouse.write(new, target, "ignore")

    assert bag(warehouse.read(target)) == bag(OLD_ROWS + NEW_ROWS)
    assert all(path.endswith(".orc") for path in get_input_files(warehouse, target))
