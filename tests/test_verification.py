"""Write verification: checking output files against the input rows."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from tableferry import ByMonth, Verifier, load_table
from tableferry.functions.frames import create_local_df
from tableferry.operators.merge import upsert
from tests.helpers import TARGET, DataFrameSource, bag, make_load_spec

TABLE_SCHEMA = "id int, a string, b string"
OLD_ROWS = [(0, "old", None)]
NEW_ROWS = [(1, "x", None), (2, "ab", "c"), (3, "z", "z"), (3, "z", "z")]


def make_file_rewriter(*rows):
    def rewrite(path: Path) -> None:
        records = [dict(zip(("id", "a", "b"), row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pq.read_schema(path)), path.with_stem("other")
        )
        path.unlink()

    return rewrite


# Functions that corrupt a write's single output file, each with the expected error text.
CORRUPTION_CASES = {
    "lost file": (Path.unlink, "count_differs"),
    "doubled file": (
        lambda path: shutil.copy(path, path.with_stem("copy")),
        "count_differs",
    ),
    "cut file": (lambda path: path.write_bytes(path.read_bytes()[:99]), "copy: "),
    "between rows": (
        make_file_rewriter((1, "ab", None), (2, "x", "c"), *NEW_ROWS[2:]),
        "content_differs",
    ),
    "between columns": (
        make_file_rewriter((1, None, "x"), *NEW_ROWS[1:]),
        "content_differs",
    ),
    "moved letter": (
        make_file_rewriter(NEW_ROWS[0], (2, "a", "bc"), *NEW_ROWS[2:]),
        "content_differs",
    ),
    "null to empty": (
        make_file_rewriter((1, "x", ""), *NEW_ROWS[1:]),
        "content_differs",
    ),
    "other twins": (
        make_file_rewriter(*NEW_ROWS[:2], NEW_ROWS[0], NEW_ROWS[0]),
        "content_differs",
    ),
}


def make_corrupting_guard(corrupt_file):
    def guard(df, folder, write):
        write(df.coalesce(1))
        corrupt_file(next(Path(folder.removeprefix("file:")).glob("*.parquet")))

    return guard


@pytest.mark.parametrize(
    ("kind", "mode"),
    [*((kind, "overwrite") for kind in CORRUPTION_CASES), ("between rows", "append")],
)
def test_corrupt_write_is_rejected_and_does_not_block_retry(
    spark, warehouse, kind, mode
):
    source = DataFrameSource(orders=create_local_df(spark, NEW_ROWS, TABLE_SCHEMA))
    spec = make_load_spec("orders", mode=mode)
    warehouse.overwrite(create_local_df(spark, OLD_ROWS, TABLE_SCHEMA), TARGET)
    corrupt_file, expected_error = CORRUPTION_CASES[kind]
    result = load_table(
        source,
        warehouse.guarded(make_corrupting_guard(corrupt_file)).guarded(Verifier()),
        spec,
    )

    assert result.failed and expected_error in result.error
    assert (
        bag(warehouse.read(TARGET)) == bag(OLD_ROWS)
        and warehouse.unused_folders(TARGET) == []
    )
    load_table(source, warehouse.guarded(Verifier()), spec).raise_if_failed()
    assert bag(warehouse.read(TARGET)) == bag(NEW_ROWS + OLD_ROWS * (mode == "append"))


def test_verification_ignores_row_order(spark, warehouse):
    reordering_warehouse = warehouse.guarded(
        make_corrupting_guard(make_file_rewriter(*reversed(NEW_ROWS)))
    )
    reordering_warehouse.guarded(Verifier()).overwrite(
        create_local_df(spark, NEW_ROWS, TABLE_SCHEMA), TARGET
    )
    assert warehouse.read(TARGET).first().id == 3


def test_verification_tolerates_task_retries_and_nondeterministic_source(
    spark, warehouse
):
    def fail_first_attempts(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempts, "id long")
    checks = []
    df = df.withColumn("now", expr("reflect('java.util.UUID', 'randomUUID')"))
    warehouse.guarded(Verifier(checks.append)).overwrite(df, TARGET)
    assert [(check.rows_read, check.rows_stored) for check in checks] == [(100, 100)]


def test_month_partitioned_upsert_verifies_every_write(spark, warehouse):
    rows = [(1, date(2025, 1, 5)), (2, None)]
    checks = []
    changes_df = create_local_df(spark, rows, "id int, day date")
    upsert(
        warehouse.guarded(Verifier(checks.append)),
        TARGET,
        changes_df,
        "id",
        ByMonth("day", "m"),
    )
    assert bag(warehouse.read(TARGET).drop("m")) == bag(rows)
    assert [check.rows_stored for check in checks] == [2, 2]
