"""Edge-case tests for reconciliation and data quality audits."""

from datetime import date
from decimal import Decimal

from tableferry.functions.frames import create_local_df
from tableferry.jobs import audits
from tableferry.operators.audit import (
    ForeignKey,
    find_mismatched_totals,
    count_orphans,
    count_duplicate_keys,
)
from tableferry.operators.profile import profile_columns
from tableferry.operators.reconcile import (
    compare_by_month,
    compare_extents,
    diff_rows,
    schema_drift,
)
from tests.helpers import DataFrameSource, bag, get_query_plan, make_load_spec

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_diff_compares_decimals_by_value_and_strings_exactly(spark):
    price = Decimal("1.5")
    source_rows = [
        (1, price, None, 0),
        (2, None, "", 0),
        (3, None, "a ", 0),
        (4, None, None, 0),
    ]
    target_rows = [
        (None, price, 1),
        (None, Decimal(0), 2),
        ("a", None, 3),
        (None, None, 5),
    ]
    changes = diff_rows(
        create_local_df(
            spark, source_rows, "id int, amount decimal(19,4), note string, added int"
        ),
        create_local_df(spark, target_rows, "note string, amount decimal(3,1), id int"),
        "id",
    )
    updates = [(2, "update", "amount,note"), (3, "update", "note")]
    assert bag(changes) == bag([*updates, (4, "insert", None), (5, "delete", None)])


def test_row_moved_between_months_is_counted_in_both(spark):
    schema = "id int, revision int, day date, a int, b int"
    source_rows = [(1, 2, JANUARY, 1, 1), (2, 2, FEBRUARY, 1, 1), (3, 1, None, None, 5)]
    target_rows = [
        (1, 1, FEBRUARY, 9, 9),
        *source_rows[:1] * 2,
        (2, 1, JANUARY, 1, 1),
        (3, 1, None, 5, None),
    ]
    dfs = create_local_df(spark, source_rows, schema), create_local_df(
        spark, target_rows, schema
    )

    assert bag(compare_by_month(*dfs, "id", "revision", "day")) == bag(
        [
            (JANUARY, 1, 2, 0, 1, False),
            (FEBRUARY, 1, 0, 1, 0, False),
            (None, 1, 1, 1, 1, False),
        ]
    )


def test_missing_target_is_out_of_sync_even_with_empty_source(spark, warehouse):
    empty_df = create_local_df(spark, [], "changed date")
    specs = [make_load_spec("loaded"), make_load_spec("missing")]
    warehouse.overwrite(empty_df, specs[0].target)
    extents = compare_extents(
        DataFrameSource(loaded=empty_df, missing=empty_df), warehouse, specs, "changed"
    )

    assert bag(extents) == bag(
        [
            ("sales.loaded", 0, 0, None, None, True),
            ("sales.missing", 0, None, None, None, False),
        ]
    )


def test_schema_drift_ignores_column_order_and_case(spark):
    source_df = create_local_df(
        spark, [("", 1, None)], "Note string, n bigint, added date"
    )
    target_df = create_local_df(
        spark, [(None, "x", True)], "n int, note string, dropped boolean"
    )
    assert bag(schema_drift(source_df, target_df)) == bag(
        [
            ("note", "same", "string", "string", 1, 1),
            ("n", "retyped", "int", "bigint", 0, 1),
            ("added", "added", None, "date", None, 0),
            ("dropped", "dropped", "boolean", None, 1, None),
        ]
    )


def test_duplicate_counts_treat_nulls_as_equal_and_trailing_spaces_as_distinct(spark):
    rows = [(None, 1, None)] * 2 + [(None, None, 1), ("en", 1, 1), ("en ", 1, 1)]
    duplicate_counts = count_duplicate_keys(
        create_local_df(spark, rows, "k string, a int, b int"), ["k"]
    )
    assert bag(duplicate_counts) == bag([(5, 4, 3, 1, 3)])


def test_orphans_are_counted_for_keys_of_any_type(spark):
    child_rows = [(1, "A"), (2, "a"), (2, None), (None, "a")]
    tables = {
        "parent": create_local_df(
            spark, [(1, "a", 1), (1, None, 8)], "id bigint, code string, up int"
        ),
        "child": create_local_df(spark, child_rows, "id int, code string"),
    }
    foreign_keys = [
        ForeignKey("child", "id", "parent", "id"),
        ForeignKey("child", "code", "parent", "code"),
        ForeignKey("parent", "up", "parent", "id"),
    ]
    assert bag(count_orphans(tables, foreign_keys)) == bag(
        [
            ("child", "id", 4, 1, 2, 1),
            ("child", "code", 4, 1, 1, 1),
            ("parent", "up", 2, 0, 1, 1),
        ]
    )


def test_totals_must_match_within_tolerance(spark):
    one = Decimal(1)
    totals = [(1, one), (2, one), (3, None), (4, None), (5, one)]
    headers = create_local_df(spark, totals, "id int, total decimal(19,4)")
    amounts = [
        (1, Decimal("1.01")),
        (2, Decimal("0.989999")),
        (3, one),
        (5, None),
        (6, -one),
    ]
    lines = create_local_df(spark, amounts, "id int, amount decimal(21,6)")

    assert bag(
        find_mismatched_totals(headers, lines, "id", "total", "amount", Decimal("0.01"))
    ) == bag(
        [
            (2, "mismatch", one, 1, Decimal("0.989999")),
            (3, "no_total", None, 1, one),
            (4, "no_lines", None, 0, 0),
            (5, "mismatch", one, 1, 0),
            (6, "no_header", None, 1, -one),
        ]
    )


def test_profile_distinguishes_empty_string_from_null(spark):
    rows = [("", None), ("NULL", None), ("糸糸", None), (None, None)]
    profile = profile_columns(
        {"t": create_local_df(spark, rows, "`it's` string, never binary")}
    )
    assert bag(profile) == bag(
        [("t", "it's", 4, 1, 6, 3), ("t", "never", 4, 4, None, 0)]
    )


def test_audits_scan_each_table_once_with_column_pruning(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    orphan_plan = get_query_plan(audits.audit_orphans_after_load(spark, input_dir))
    monthly_plan = get_query_plan(audits.reconcile_content_by_month(spark, input_dir))

    assert orphan_plan.count("ReadSchema") == 10
    assert "ReadSchema: struct<sales_order_id:bigint,product_id:bigint>" in orphan_plan
    assert monthly_plan.count("ReadSchema") == 2
    assert "Join" not in monthly_plan and "Sort" not in monthly_plan
