"""Tests for inferring candidate keys, foreign keys and column renames from data."""

import math
import random
from datetime import datetime, timezone
from decimal import Decimal
from itertools import combinations

import pytest

from tableferry.functions.frames import create_local_df
from tableferry.jobs import structure
from tableferry.jobs.shop import (
    FOREIGN_KEYS,
    SOURCE_SCHEMA,
    STANDARD_REFRESH,
    ShopEnvironment,
)
from tableferry.operators.renames import match_renames
from tableferry.plans import keys
from tableferry.plans.keys import TableKeys, minimal_keys
from tableferry.plans.references import infer_foreign_keys, rank_references
from tests.event_log import logged_tasks
from tests.helpers import DataFrameSource, bag, get_query_plan, fetch_sql_rows


def reference_keys(rows: list[tuple], column_names: list[str]) -> TableKeys:
    rows, found_keys = set(rows), []
    non_null_indices = [
        i
        for i in range(len(column_names))
        if rows and all(row[i] is not None for row in rows)
    ]
    for candidate in (
        c
        for size in range(len(non_null_indices))
        for c in combinations(non_null_indices, size + 1)
    ):
        is_minimal = not any(set(key) <= set(candidate) for key in found_keys)
        if is_minimal and len(
            {tuple(row[i] for i in candidate) for row in rows}
        ) == len(rows):
            found_keys.append(candidate)
    return TableKeys(
        len(rows), [tuple(column_names[i] for i in key) for key in found_keys]
    )


@pytest.mark.parametrize(("seed", "first_rows"), [(1, 0), (2, 20), (3, 5000)])
def test_minimal_keys_of_any_size_match_brute_force(
    spark, monkeypatch, seed, first_rows
):
    monkeypatch.setattr(keys, "CANDIDATES_PER_PASS", 24)
    rng = random.Random(seed)
    column_names = list("abcdefgh")
    rows = [tuple(rng.randrange(2 + i) for i in range(8)) for _ in range(40)]
    rows += [*rows[:5], (None, *[9] * 7)]
    df = create_local_df(spark, rows, ", ".join(f"{name} int" for name in column_names))
    result = minimal_keys(df, first_rows)
    assert result == reference_keys(rows, column_names) and len(result.keys) > 3


def test_minimal_keys_equality_semantics_by_data_type(spark):
    # These two instants have the same local time in New York because of the DST transition.
    timestamps = [
        datetime(2024, 11, 3, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)
    ]
    columns = {
        "zero double": (0.0, -0.0),
        "nan float": (math.nan, math.nan),
        "amount decimal(5,2)": (Decimal("1.5"), Decimal("1.50")),
        "`in.case` string": ("a", "A"),
        "space string": ("a", "a "),
        "form string": ("\u00e9", "e\u0301"),
        "photo binary": (b"", b"\0"),
        "time timestamp": timestamps,
        "tags array<string>": (["a, b"], ["a", "b"]),
        "absent int": (1, None),
    }
    result = minimal_keys(
        create_local_df(spark, zip(*columns.values()), ", ".join(columns)), 0
    )
    assert result.keys == list(
        zip(["in.case", "space", "form", "photo", "time", "tags"])
    )


@pytest.mark.parametrize("rows", [[], [(1, 2), (1, 2)], [(1, None), (1, 2), (1, None)]])
def test_minimal_keys_handles_empty_single_row_and_keyless_tables(spark, rows):
    assert minimal_keys(create_local_df(spark, rows, "a int, b int")) == reference_keys(
        rows, ["a", "b"]
    )


@pytest.mark.parametrize("first_rows", [0, 100])
def test_counts_and_sampled_rows_need_no_extra_scan(spark, tmp_path, first_rows):
    df = spark.range(100).selectExpr("id", "nullif(id, 7) AS gap")
    with logged_tasks(spark, tmp_path) as tasks:
        assert minimal_keys(df, first_rows) == TableKeys(100, [("id",)])
    # One scan of the input and one of its copy, for either the initial sample or a validation pass.
    assert sum(task.rows_read for task in tasks) == 2 * 100


@pytest.mark.parametrize("first_rows", [3, 4, 5])
def test_handles_nulls_and_duplicates_when_sample_size_is_near_distinct_count(
    spark, first_rows
):
    rows = [(1, "a", None), (1, "", "x"), (2, "a", "y"), (3, "b", "z")] * 2
    result = minimal_keys(
        create_local_df(spark, rows, "a int, b string, c string"), first_rows
    )
    assert result == TableKeys(4, [("a", "b")])


def test_shop_table_keys_match_brute_force(spark, extract):
    expected = []
    for table in (spec.source_table for spec in STANDARD_REFRESH):
        column_names = [row[0] for row in fetch_sql_rows(extract, f"DESCRIBE {table}")]
        table_keys = reference_keys(
            fetch_sql_rows(extract, f"FROM {table}"), column_names
        )
        expected += [
            (table, ",".join(key), len(key), table_keys.distinct_rows)
            for key in table_keys.keys
        ]
    assert bag(structure.discover_table_keys(spark, extract)) == bag(expected)


def test_infers_shop_foreign_keys_without_a_join(spark, data_dir):
    ranked_df = rank_references(
        ShopEnvironment(spark, str(data_dir / "sf0.01")).source, SOURCE_SCHEMA
    )
    assert "Join" not in get_query_plan(ranked_df)
    assert set(FOREIGN_KEYS) <= set(
        infer_foreign_keys(ranked_df, least_containment=0.8)
    )


def test_schema_without_id_columns_has_no_foreign_key_candidates(spark):
    assert (
        rank_references(
            DataFrameSource(t=spark.sql("SELECT 'x' AS note")), "app"
        ).collect()
        == []
    )


def test_matches_renamed_columns_one_to_one_by_value(spark):
    def table(select_list: str, n_rows: int = 10):
        return spark.sql(f"SELECT id, {select_list} FROM range({n_rows})")

    stored_df = table(
        """INT(id) AS a, INT(id) AS twin, CAST(id / 4 AS DECIMAL(6, 2)) AS price,
        repeat('x', 99) || id AS long_text, 'Text' AS cased, IF(id = 0, true, NULL) AS rare,
        CAST(1.4 AS DECIMAL(38, 30)) AS fine"""
    )
    current_df = table(
        """id AS exact, IF(id < 5, id, -1) AS half, CAST(id / 4 AS DECIMAL(19, 4)) AS amount,
        repeat('x', 99) || least(id, 7) AS memo, 'text' AS lower, IF(id = 1, true, NULL) AS seldom,
        CAST(1 AS DECIMAL(38, 0)) AS coarse, STRING(id) AS digits""",
        n_rows=12,
    )
    renamed = [("a", "exact", 1.0), ("twin", "half", 0.5), ("price", "amount", 1.0)]
    assert bag(
        match_renames(current_df, stored_df.union(stored_df.limit(3)), ["id"])
    ) == bag(
        [
            (old, new, "renamed", match_ratio)
            for old, new, match_ratio in [*renamed, ("long_text", "memo", 0.8)]
        ]
        + [(name, None, "dropped", None) for name in ("cased", "rare", "fine")]
        + [
            (None, name, "added", None)
            for name in ("lower", "seldom", "coarse", "digits")
        ]
    )
    assert match_renames(stored_df, stored_df, ["id"]).collect() == []
