"""Tests for locating source-to-replica drift with key range checksums and repairing it."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit, xxhash64

from tableferry import ByMonth
from tableferry.errors import InvalidSpec, LoadFailed, SchemaMismatch
from tableferry.functions.frames import create_local_df
from tableferry.operators import drift
from tableferry.operators.drift import locate_drift, repair_drift
from tableferry.plans.ranges import KeyRange, covering_ranges
from tests.event_log import logged_tasks
from tests.helpers import (
    MAX_LONG,
    MIN_LONG,
    TARGET,
    DataFrameSource,
    bag,
    make_load_spec,
)

TABLE_SCHEMA = "id bigint, a int, b int"
MATCHING_ROWS = [(key, 1, None) for key in range(-300, 300, 7)]
SOURCE_ROWS = [
    *MATCHING_ROWS,
    (MIN_LONG, 1, 1),
    (-1, None, 5),
    (1000, 1, 0),
    (1001, 2, 0),
    (MAX_LONG, 0, 0),
]
REPLICA_ROWS = [
    *MATCHING_ROWS,
    MATCHING_ROWS[0],
    (-1, 5, None),
    (1000, 2, 0),
    (1001, 1, 0),
    (MAX_LONG - 1, 0, 0),
]


@pytest.mark.parametrize("listed_ranges", [0, 100])
def test_drift_matches_full_comparison_at_every_level(
    spark, monkeypatch, listed_ranges
):
    monkeypatch.setattr(drift, "LISTED_RANGES", listed_ranges)
    monkeypatch.setattr(drift, "PUSHED_RANGES", 3)
    source = DataFrameSource(
        t=create_local_df(spark, SOURCE_ROWS, TABLE_SCHEMA).withColumn("extra", lit(1))
    )
    replica_df = create_local_df(spark, [*REPLICA_ROWS, (None, 0, 0)], TABLE_SCHEMA)
    drift_df = locate_drift(
        source, make_load_spec("t"), replica_df, "id", widths=(300, 10)
    )

    drifted_keys = {
        row[0]
        for row in (bag(SOURCE_ROWS) - bag(REPLICA_ROWS))
        + (bag(REPLICA_ROWS) - bag(SOURCE_ROWS))
    }
    widths = (300, 10, 1)
    row_counts = [
        Counter((w, row[0] // w) for row in rows for w in widths)
        for rows in (SOURCE_ROWS, REPLICA_ROWS)
    ]
    buckets = {(width, key // width) for key in drifted_keys for width in widths}
    assert bag(drift_df) == bag(
        (*bucket, row_counts[0][bucket], row_counts[1][bucket]) for bucket in buckets
    )


def test_rejects_invalid_keys_and_widths(spark):
    df = create_local_df(spark, [], "id int, name string")
    for key, widths in [("name", (10,)), ("id", (10, 4)), ("id", (10, 1))]:
        with pytest.raises(InvalidSpec):
            locate_drift(DataFrameSource(t=df), make_load_spec("t"), df, key, widths)


def test_covering_ranges_exclude_widest_gaps():
    ranges = [KeyRange("k", start, start + 1) for start in (0, 1, 5, 50, 52, 900)]
    bounds = [
        (key_range.start, key_range.end) for key_range in covering_ranges(ranges, 3)
    ]
    assert bounds == [(0, 6), (50, 53), (900, 901)]


def test_repair_syncs_replica_and_is_idempotent(spark, warehouse):
    source = DataFrameSource(
        orders=create_local_df(spark, SOURCE_ROWS, TABLE_SCHEMA).withColumn(
            "extra", lit(1)
        )
    )
    null_key_row = (None, 0, 0)
    duplicate_key_row = (MATCHING_ROWS[1][0], 9, 9)
    warehouse.overwrite(
        create_local_df(
            spark,
            [*REPLICA_ROWS, null_key_row, duplicate_key_row],
            TABLE_SCHEMA.upper(),
        ),
        TARGET,
    )
    repairs_df = repair_drift(
        source, warehouse, make_load_spec("orders"), "id", widths=(10,)
    )

    assert dict(repairs_df.collect()) == {
        **dict.fromkeys([MIN_LONG, MAX_LONG], "inserted"),
        **dict.fromkeys(
            [MATCHING_ROWS[0][0], duplicate_key_row[0], -1, 1000, 1001], "updated"
        ),
        MAX_LONG - 1: "deleted",
    }
    assert bag(warehouse.read(TARGET)) == bag([*SOURCE_ROWS, null_key_row])
    repaired_version = warehouse.current(TARGET)
    assert repair_drift(
        source, warehouse, make_load_spec("orders"), "id", widths=(10,)
    ).isEmpty()
    assert warehouse.current(TARGET) == repaired_version


def test_repair_shuffles_and_writes_small_fraction_of_table(spark, warehouse, tmp_path):
    source_df = spark.range(200_000).withColumn("noise", xxhash64("id"))
    warehouse.overwrite(source_df.where("id != 7").replace(123_456, -5, "id"), TARGET)
    base_dir = warehouse.current(TARGET).folder
    with logged_tasks(spark, tmp_path) as tasks:
        repair_drift(
            DataFrameSource(orders=source_df),
            warehouse,
            make_load_spec("orders"),
            "id",
            widths=(256,),
        )

    assert bag(warehouse.read(TARGET)) == bag(source_df)
    assert warehouse.current(TARGET).folder == base_dir
    table_bytes = warehouse.folders.size(base_dir)
    assert sum(task.bytes_written for task in tasks) < table_bytes / 100
    assert sum(task.shuffle_bytes_written for task in tasks) < table_bytes / 10


def test_repair_moves_row_and_rewrites_only_affected_partitions(spark, warehouse):
    layout = ByMonth("day", "month")
    schema = "id int, day date"
    replica_rows = [(key, date(2025, key % 3 + 1, 9)) for key in range(6)]
    source_rows = [(0, None), *replica_rows[1:]]
    warehouse.overwrite(
        layout.add_to(create_local_df(spark, replica_rows, schema)), TARGET, layout.name
    )
    before = warehouse.current(TARGET).partitions
    source = DataFrameSource(orders=create_local_df(spark, source_rows, schema))
    repair_drift(
        source,
        warehouse,
        make_load_spec("orders"),
        "id",
        layout,
        folding=None,
        widths=(2,),
    )

    assert bag(warehouse.read(TARGET).drop(layout.name)) == bag(source_rows)
    rewritten = warehouse.current(TARGET).partitions.items() - before.items()
    assert {month for month, _ in rewritten} == {None, "2025-01-01"}


@pytest.mark.parametrize(
    ("rows", "columns", "error"),
    [
        ([(1, 1, 1), (1, 2, 2)], TABLE_SCHEMA, LoadFailed),
        ([(1, 2)], "id bigint, a int", SchemaMismatch),
        ([(1, 2, MAX_LONG)], "id bigint, a int, b bigint", SchemaMismatch),
    ],
)
def test_rejects_repair_that_would_lose_data(spark, warehouse, rows, columns, error):
    warehouse.overwrite(create_local_df(spark, [(1, 1, 1)], TABLE_SCHEMA), TARGET)
    source = DataFrameSource(orders=create_local_df(spark, rows, columns))
    with pytest.raises(error):
        repair_drift(source, warehouse, make_load_spec("orders"), "id", widths=())
    assert bag(warehouse.read(TARGET)) == bag([(1, 1, 1)])
