"""Multi-table loads: isolation, concurrency, manifests, retries, releases and guards."""

import json
from dataclasses import replace
from itertools import count
from threading import Barrier, Lock
from uuid import uuid4

import pytest

from tableferry import (
    FileSource,
    ParquetWarehouse,
    TableFormatWarehouse,
    Target,
    load_tables,
    run_manifest,
)
from tableferry.errors import InvalidSpec, LoadFailed, UnknownIdentifier
from tableferry.functions.frames import create_local_df
from tableferry.operators.guard import GuardedLoad, refresh_guarded
from tableferry.operators.load import load_from_parameters, read_source
from tableferry.operators.quarantine import NotInKeys, load_or_quarantine
from tableferry.operators.release import load_together, read_release
from tableferry.operators.retry import load_pending_tables, run_status
from tableferry.operators.subset import SubsetRule, copy_subset
from tableferry.operators.tuning import tune_loads
from tableferry.sinks.entries import CatalogEntry
from tableferry.sources import FrameTable
from tests.event_log import logged_tasks
from tests.helpers import (
    DataFrameSource,
    SimulatedCrash,
    bag,
    inject_read_failure,
    fail_nth_call,
    get_query_plan,
    make_load_spec,
)

RELEASE_TARGET = Target("ops", "release")


def counts(warehouse, specs) -> list[int | None]:
    row_counts = dict(warehouse.row_counts(spec.target for spec in specs).collect())
    return [row_counts[str(spec.target)] for spec in specs]


def test_failed_table_does_not_block_other_loads(spark, warehouse):
    source = DataFrameSource(
        good=spark.range(3), bad=inject_read_failure(spark.range(3), "id = 2")
    )
    specs = [make_load_spec("absent"), make_load_spec("bad"), make_load_spec("good")]
    with pytest.raises(LoadFailed, match="sales.absent.*sales.bad"):
        load_tables(source, warehouse, specs, concurrency=1, raise_on_failure=True)
    assert counts(warehouse, specs) == [None, None, 3]

    absent, bad, good = load_tables(source, warehouse, specs)
    assert absent.error.startswith("prepare: UnknownName")
    assert bad.error.startswith("copy: ") and "connection lost" in bad.error
    assert (good.status, good.row_count, good.error) == ("success", 3, None)


def test_unknown_catalog_fails_only_its_own_load(spark):
    schema = f"managed_{uuid4().hex}"
    specs = [
        replace(make_load_spec("t"), target=Target(schema, "t", catalog))
        for catalog in ("absent", "")
    ]
    results = load_tables(
        DataFrameSource(t=spark.range(1)), TableFormatWarehouse(spark, "orc"), specs
    )
    assert [result.status for result in results] == ["failed", "success"]


def test_unreadable_table_fails_only_its_own_manifest_entry(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "good.parquet"))
    # Simulate a corrupt Parquet file.
    (tmp_path / "bad.parquet").write_text("no Parquet file")
    source = FileSource(spark, str(tmp_path), {"app": "*"})
    manifest_df = create_local_df(
        spark, [(1, "bad"), (2, "good")], "spec_id int, name string"
    ).selectExpr(
        "spec_id",
        "'app' AS source_schema",
        "name AS source_table",
        "'lake' AS target_catalog",
        "'s' AS target_schema",
        "name AS target_table",
        "'id' AS partition_column",
        "2 AS num_partitions",
    )
    bad, good = (
        run_manifest(source, warehouse, manifest_df).orderBy("spec_id").collect()
    )

    assert "not a Parquet file" in bad.error
    assert good.row_count == 2
    assert bag(source.describe("app")) == bag(
        [("app", "bad", None), ("app", "good", 1)]
    )


def test_duplicate_targets_are_rejected_before_loading(spark, warehouse):
    specs = [
        make_load_spec("t"),
        replace(make_load_spec("t"), target=Target("Sales", "T", "spark_catalog")),
    ]
    with pytest.raises(InvalidSpec):
        load_tables(DataFrameSource(t=spark.range(1)), warehouse, specs)
    assert not warehouse.exists(specs[0].target)


def test_peak_concurrency_equals_configured_limit(spark, warehouse):
    barrier = Barrier(3, timeout=60)
    lock = Lock()
    in_flight = [0]

    class ConcurrencyTrackingSource(DataFrameSource):
        def open(self, schema, table):
            with lock:
                in_flight.append(in_flight[-1] + 1)
            barrier.wait()
            with lock:
                in_flight.append(in_flight[-1] - 1)
            return super().open(schema, table)

    source = ConcurrencyTrackingSource(**{name: spark.range(1) for name in "abcdef"})
    load_tables(
        source,
        warehouse,
        [make_load_spec(name) for name in "abcdef"],
        3,
        raise_on_failure=True,
    )
    assert max(in_flight) == 3


def test_ignore_mode_reports_existing_row_count_without_reading_source(
    spark, warehouse
):
    warehouse.overwrite(spark.range(4), Target("sales", "t"))
    output = load_from_parameters(
        DataFrameSource(t=spark.range(1)),
        warehouse,
        source_schema="app",
        source_table="absent",
        target_catalog="",
        target_schema="sales",
        target_table="t",
        mode="ignore",
    )
    assert json.loads(output) == {
        "table": "sales.t",
        "row_count": 4,
        "status": "success",
    }


@pytest.mark.parametrize("n_rows", [160, 3_200_000])
def test_file_source_reads_requested_ranges_regardless_of_size(
    spark, tmp_path, caplog, n_rows
):
    source_df = spark.range(n_rows, numPartitions=16).selectExpr(
        "id", "xxhash64(id) AS noise"
    )
    source_df.write.parquet(str(tmp_path / "t.parquet"))
    with caplog.at_level("INFO", "tableferry"):
        df = read_source(
            FileSource(spark, str(tmp_path), {"app": "*"}),
            make_load_spec("t", "id", 16),
        )
    with logged_tasks(spark, tmp_path) as tasks:
        assert df.count() == n_rows

    plan = get_query_plan(df)
    assert plan.count("ReadSchema") == 16 and "Exchange" not in plan
    assert f"GreaterThanOrEqual(id,{n_rows // 16}), LessThan(id,{n_rows // 8})" in plan
    assert sum(task.rows_read for task in tasks) == n_rows
    assert caplog.messages == ["reading app.t in 16 ranges of id, 10000 rows per fetch"]


def test_file_source_scans_once_when_max_ranges_is_one(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "t.parquet"))
    source = FileSource(spark, str(tmp_path), {"app": "*"}, max_ranges=1)
    plan = get_query_plan(read_source(source, make_load_spec("t", "id", 16)))
    assert plan.count("ReadSchema") == 1
    assert "Exchange" not in plan and "Filter " not in plan


@pytest.mark.parametrize(
    ("selection", "pushed"),
    [
        ({"where": "method = 'Courier'"}, "EqualTo(method,Courier)"),
        (
            {"where": "METHOD IN ('Post', 'Air') AND length(method) > 3"},
            "In(method, [Air,Post])",
        ),
        ({"matching": {"method": "Poşta"}}, "EqualTo(method,Poşta)"),
    ],
)
def test_string_predicates_are_pushed_down_to_file_scan(
    spark, tmp_path, selection, pushed
):
    spark.sql("SELECT 'Post' AS method").write.parquet(str(tmp_path / "t.parquet"))
    df = read_source(
        FileSource(spark, str(tmp_path), {"app": "*"}), make_load_spec("t", **selection)
    )
    assert pushed in get_query_plan(df).partition("PushedFilters")[2].splitlines()[0]


def test_file_source_exposes_only_tables_in_configured_schemas(spark, tmp_path):
    for name in ("src_a", "other"):
        spark.range(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    source = FileSource(spark, str(tmp_path), {"app": "src_*"})
    total_df = source.query(
        "WITH n AS (SELECT * FROM SRC_A) SELECT sum(id) FROM n -- all"
    )

    assert bag(total_df) == bag([(1,)])
    for name in ("other", "src_*", "src_a/../other"):
        with pytest.raises(UnknownIdentifier):
            source.table("app", name)


def test_retry_loads_only_failed_tables_and_new_run_loads_all(spark, warehouse):
    source = DataFrameSource(
        a=spark.range(2), b=inject_read_failure(spark.range(3), "id = 2")
    )
    specs = [make_load_spec("a", mode="append"), make_load_spec("b", mode="append")]
    load_pending_tables(source, warehouse, specs, "monday")
    source.tables["b"] = spark.range(3)

    assert [
        r.table for r in load_pending_tables(source, warehouse, specs, "monday")
    ] == ["sales.b"]
    assert load_pending_tables(source, warehouse, specs, "monday") == []
    assert bag(run_status(warehouse, "monday")) == bag(
        [
            ("sales.a", "success", 1, "success", 2, None),
            ("sales.b", "failed", 2, "success", 3, None),
        ]
    )
    load_pending_tables(source, warehouse, specs, "tuesday")
    assert counts(warehouse, specs) == [4, 6]


def test_append_retry_is_idempotent_when_result_was_not_recorded(
    spark, warehouse, monkeypatch
):
    source = DataFrameSource(a=spark.range(2))
    specs = [make_load_spec("a", mode="append")]
    fail_nth_call(monkeypatch, ParquetWarehouse, "append", 2, SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        load_pending_tables(source, warehouse, specs, "monday")

    [result] = load_pending_tables(source, warehouse, specs, "monday")
    assert (result.status, result.row_count) == ("success", 2)


def test_release_publishes_tables_atomically(spark, warehouse):
    specs = [make_load_spec("a"), make_load_spec("b")]
    load_together(
        DataFrameSource(a=spark.range(1), b=spark.range(1)),
        warehouse,
        specs,
        RELEASE_TARGET,
    )
    failing_source = DataFrameSource(
        a=spark.range(2), b=inject_read_failure(spark.range(2), "id = 1")
    )
    withheld, failed = load_together(failing_source, warehouse, specs, RELEASE_TARGET)

    assert (
        "withheld because sales.b failed" in withheld.error
        and "connection lost" in failed.error
    )
    assert counts(warehouse, specs) == [1, 1]
    assert warehouse.unused_folders(specs[0].target) == []


def test_release_stays_consistent_after_crash_during_publish(
    spark, warehouse, monkeypatch
):
    specs = [make_load_spec("a"), make_load_spec("b"), make_load_spec("c")]

    def make_source(n_rows: int) -> DataFrameSource:
        return DataFrameSource(**{name: spark.range(n_rows) for name in "abc"})

    load_together(make_source(1), warehouse, specs, RELEASE_TARGET)
    original_point_at = CatalogEntry.point_at
    call_counter = count(1)

    def crash_after_two_calls(*args) -> None:
        # Fail every later call too, since a crashed process cannot roll back.
        if next(call_counter) > 2:
            raise SimulatedCrash
        original_point_at(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CatalogEntry, "point_at", crash_after_two_calls)
        load_together(make_source(2), warehouse, specs, RELEASE_TARGET)
    assert counts(warehouse, specs) == [2, 1, 1]
    assert [df.count() for df in read_release(warehouse, RELEASE_TARGET).values()] == [
        2,
        2,
        2,
    ]

    warehouse.overwrite(spark.range(7), specs[2].target)
    load_together(
        DataFrameSource(unrelated=spark.range(1)), warehouse, specs, RELEASE_TARGET
    )
    assert counts(warehouse, specs) == [2, 2, 7]


def test_guards_block_only_tables_that_fail_validation(spark, warehouse):
    existing_df = spark.range(10).selectExpr("id", "0 AS note")
    source = DataFrameSource(
        fine=existing_df.limit(9),
        shrunk=existing_df.limit(8),
        worse=existing_df.selectExpr("id % 2 AS id").limit(3),
    )
    loads = [
        GuardedLoad(make_load_spec(name), ["id"])
        for name in ("fine", "shrunk", "worse", "absent")
    ]
    for load in loads:
        warehouse.overwrite(existing_df, load.spec.target)
    report = refresh_guarded(source, warehouse, loads).collect()

    assert [row.status for row in report] == [
        "success",
        "withheld",
        "withheld",
        "failed",
    ]
    assert report[1].objections == "shrunk"
    assert report[2].objections == "dropped_columns,repeated_keys,shrunk"
    assert counts(warehouse, [load.spec for load in loads]) == [9, 10, 10, 10]


def test_each_row_is_loaded_or_quarantined_with_first_failed_rule(spark, warehouse):
    rows = [(1, 1, 1), (2, None, 9), (3, 1, 9), (4, 1, None), (1, 1, 1)]
    source = DataFrameSource(
        t=create_local_df(spark, rows, "id int, qty int, parent int")
    )
    parent_keys_df = create_local_df(spark, [(1,), (1,), (None,)], "key bigint")
    reject_rules = {
        "quantity": "qty IS NULL",
        "parent": NotInKeys("parent", parent_keys_df),
    }
    spec = make_load_spec("t")
    quarantine = Target("sales", "set_aside")
    results = load_or_quarantine(source, warehouse, spec, reject_rules, quarantine)

    assert [result.row_count for result in results] == [2, 3]
    assert bag(warehouse.read(spec.target)) == bag([(1, 1, 1)] * 2)
    assert bag(warehouse.read(quarantine)) == bag(
        [(2, None, 9, "quantity"), (3, 1, 9, "parent"), (4, 1, None, "parent")]
    )
    results = load_or_quarantine(
        source, warehouse, spec, {"never": "false"}, quarantine
    )
    assert [result.row_count for result in results] == [5, 0]


def test_subset_does_not_duplicate_rows_referenced_multiple_times(spark, warehouse):
    orders = [(1, 10, 10), (1, 11, None), (1, 99, 10), (2, 12, 12), (None, 13, 13)]
    source = DataFrameSource(
        orders=create_local_df(spark, orders, "customer int, ship int, bill int"),
        addresses=spark.range(10, 14),
    )
    rules = [
        SubsetRule(
            make_load_spec("addresses"), "id", [("orders", "ship"), ("orders", "bill")]
        ),
        SubsetRule(make_load_spec("orders"), "customer"),
    ]
    seed_df = create_local_df(spark, [(1,), (1,), (None,)], "customer int")
    copy_subset(source, warehouse, seed_df, rules)

    assert bag(warehouse.read(Target("sales", "orders"))) == bag(orders[:3])
    assert bag(warehouse.read(Target("sales", "addresses"))) == bag([(10,), (11,)])
    with pytest.raises(InvalidSpec):
        copy_subset(source, warehouse, seed_df, rules[:1])


def test_tuning_never_selects_failed_trials_or_publishes_data(spark, warehouse):
    class RateLimitedSource(DataFrameSource):
        def open(self, schema, table):
            return RateLimitedTable(self.tables[table], 4)

    class RateLimitedTable(FrameTable):
        def read(self, ranges=None, fetchsize=0):
            if fetchsize < 100:
                raise ConnectionError("too many requests")
            return super().read(ranges, fetchsize)

    spec = make_load_spec("t", "id", 8)
    trials_df = tune_loads(
        RateLimitedSource(t=spark.range(5)),
        warehouse,
        [spec],
        [1],
        [1, 9],
        [10, 100],
        8,
    )

    assert [
        (row.ranges, row.fetch_size, row.status, row.chosen)
        for row in trials_df.collect()
    ] == [
        (1, 10, "failed", False),
        (9, 10, "skipped", False),
        (1, 100, "success", True),
    ]
    assert (
        not warehouse.exists(spec.target)
        and warehouse.unused_folders(spec.target) == []
    )
