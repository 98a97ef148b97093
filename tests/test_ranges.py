import math
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.plans.ranges import (
    KeyRange,
    equal_width_cuts,
    integer_cuts,
    merge_adjacent_ranges,
    ranges_from_cuts,
)
from tableferry.sources.dialects import SPARK, Dialect, dialect_for
from tests.helpers import MAX_LONG, MIN_LONG

LONGS = st.integers(MIN_LONG, MAX_LONG)
KEY_STRATEGIES = [
    LONGS,
    st.floats(allow_nan=False),
    st.decimals(Decimal("-1e30"), Decimal("1e30"), places=6),
    st.dates(),
    st.datetimes(),
]


@given(st.lists(LONGS | st.integers(-5, 5), min_size=3, max_size=3), st.integers(1, 40))
def test_integer_cuts_match_exact_bucket_formula(values, n_ranges):
    lo, value, hi = sorted(values)
    range_index = sum(value >= cut for cut in integer_cuts(lo, hi, n_ranges))
    assert range_index == n_ranges * (value - lo) // (hi - lo + 1)


@given(
    st.one_of(*(st.tuples(strategy, strategy) for strategy in KEY_STRATEGIES)),
    st.integers(1, 40),
)
def test_cuts_are_strictly_increasing_and_within_bounds(bounds, n_ranges):
    lo, hi = sorted(bounds)
    cuts = equal_width_cuts(lo, hi, n_ranges)

    assert len(cuts) < n_ranges
    assert cuts == sorted(set(cuts))
    assert all(lo <= cut <= hi for cut in cuts)


@pytest.mark.parametrize(
    "bounds", [(None, None), (5, 5), (9, 1), (0.0, math.inf), (0.0, math.nan)]
)
def test_degenerate_bounds_produce_no_cuts(bounds):
    assert equal_width_cuts(*bounds, 8) == []


def test_decimal_bounds_produce_fractional_cuts():
    cuts = equal_width_cuts(Decimal("0.10"), Decimal("0.89"), 4)
    assert cuts == [Decimal("0.30"), Decimal("0.50"), Decimal("0.70")]


def test_only_adjacent_ranges_are_merged():
    first, second, _, last = ranges_from_cuts("k", [1, 2, 3])
    assert merge_adjacent_ranges([first, second, last]) == [
        KeyRange("k", None, 2),
        KeyRange("k", 3, None),
    ]


def test_subranges_are_not_merged_with_adjacent_ranges():
    first, last = ranges_from_cuts("k", [5])
    subranges = [
        replace(first, part=id_range) for id_range in ranges_from_cuts("id", [1])
    ]

    assert merge_adjacent_ranges([*subranges, last]) == [*subranges, last]
    assert (
        Dialect().condition(subranges[1:])
        == '(("k" < 5 OR "k" IS NULL) AND ("id" >= 1))'
    )


def test_outer_ranges_are_unbounded_and_first_includes_nulls():
    predicates = [
        Dialect().condition([key_range])
        for key_range in ranges_from_cuts("k", [10, 20])
    ]
    assert predicates == [
        '("k" < 10 OR "k" IS NULL)',
        '("k" >= 10 AND "k" < 20)',
        '("k" >= 20)',
    ]


@pytest.mark.parametrize(
    "url, name, first_rows",
    [
        ("jdbc:sqlserver://db.example", '[a"b]]c`d]', "SELECT TOP 5 * FROM t"),
        ("jdbc:mysql://db.example", '`a"b]c``d`', "SELECT * FROM t LIMIT 5"),
        (
            "jdbc:postgresql://db.example",
            '"a""b]c`d"',
            "SELECT * FROM t FETCH FIRST 5 ROWS ONLY",
        ),
    ],
)
def test_identifier_quoting_and_limit_syntax_are_dialect_specific(
    url, name, first_rows
):
    dialect = dialect_for(url)
    assert dialect.quote('a"b]c`d') == name
    assert dialect.first_rows.format(relation="t", count=5) == first_rows


def test_literals_are_portable():
    dialect = Dialect()
    assert dialect.literal(date(2024, 2, 29)) == "{d '2024-02-29'}"
    assert (
        dialect.literal(datetime(2024, 2, 29, 1, 2, 3, 7000))
        == "{ts '2024-02-29 01:02:03.007'}"
    )
    assert dialect.literal(Decimal("1E-8")) == "0.00000001"
    assert SPARK.literal(datetime(2024, 1, 1, tzinfo=timezone.utc)).endswith(
        "00:00:00+00:00'"
    )
    with pytest.raises(TypeError):
        dialect.literal(["1; DROP TABLE t"])


@pytest.mark.parametrize(
    "product, literal, is_exact",
    [
        ("sqlserver", r"N'é\''; --'", True),
        ("mysql", "_utf8mb4 X'c3a95c273b202d2d'", True),
        ("postgresql", r"E'é\\''; --'", True),
        ("unknown", r"'é\\''; --'", False),
    ],
)
def test_string_literals_are_escaped_against_sql_injection(product, literal, is_exact):
    dialect = dialect_for(f"jdbc:{product}://db.example")
    text = r"é\'; --"
    assert (dialect.literal(text), dialect.keeps_text(text)) == (literal, is_exact)
