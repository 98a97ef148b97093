"""Discover a table's candidate keys (minimal unique column combinations).

If two distinct rows match on a set of columns, no subset of those columns is a key. The only
candidates are therefore the minimal sets that no known pair of rows rules out. Spark validates them
in one full table scan and returns a few colliding pairs for each that fails. This repeats until all
candidates are unique, which takes a few passes instead of one per combination (as in HyUCC;
Papenbrock and Naumann, 2017).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    substring,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampType,
)

from tableferry.functions.frames import create_local_df
from tableferry.functions.names import column
from tableferry.functions.rows import has_variable_width
from tableferry.plans.discovery import read_schema
from tableferry.session import run_concurrently, scratch_copy
from tableferry.sources import Source

# Collisions in a sample of this size prune most candidates before the first validation pass.
INITIAL_SAMPLE_ROWS = 5_000
PAIRS_PER_CANDIDATE = 16
# Limits shuffle size: each pass shuffles a few numbers per row and candidate.
CANDIDATES_PER_PASS = 64

ColumnSet = frozenset[int]


@dataclass(frozen=True)
class TableKeys:
    """A table's distinct row count and its keys, shortest first, each in column order."""

    distinct_rows: int
    keys: list[tuple[str, ...]]


def discover_keys(source: Source, schema: str, concurrency: int = 5) -> DataFrame:
    """Return ``table_name``, ``key_columns``, ``column_count`` and ``distinct_rows`` per key."""
    tables = read_schema(source, schema, concurrency)
    results = run_concurrently(source.spark, minimal_keys, tables.values(), concurrency)
    report = [
        (name, ",".join(key), len(key), table_keys.distinct_rows)
        for name, table_keys in zip(tables, results)
        for key in table_keys.keys
    ]
    report_schema = (
        "table_name string, key_columns string, column_count int, distinct_rows bigint"
    )
    return create_local_df(source.spark, report, report_schema)


def minimal_keys(rows: DataFrame, first_rows: int = INITIAL_SAMPLE_ROWS) -> TableKeys:
    """Find all minimal sets of non-null columns that uniquely identify each distinct row.

    Exact duplicate rows count once. Strings compare exactly and numbers by value, with NaN equal
    to itself. An empty table has no keys. The input is read once and immediately reduced to at
    most 16 bytes per value. ``first_rows`` affects the number of passes, but not the result.
    """
    exprs = [
        _comparable_value(field).alias(f"c{i}") for i, field in enumerate(rows.schema)
    ]
    distinct_df = (
        rows.select(*exprs)
        .distinct()
        .withColumn("row_no", monotonically_increasing_id())
    )
    observation = Observation()
    counts = [F.count(name).alias(name) for name in distinct_df.columns]
    with scratch_copy(distinct_df.observe(observation, *counts)) as table:
        *non_null_counts, n_rows = itemgetter(*distinct_df.columns)(observation.get)
        non_null = frozenset(
            i for i, count in enumerate(non_null_counts) if 0 < count == n_rows
        )
        candidates = {frozenset([i]) for i in non_null}
        candidates = _refine_candidates(candidates, non_null, table.take(first_rows))
        # If the sample covers the whole table, the candidates need no further validation.
        validated = set(candidates) if n_rows <= first_rows else set()
        while batch := sorted(candidates - validated, key=sorted)[:CANDIDATES_PER_PASS]:
            candidates = _refine_candidates(
                candidates, non_null, _find_colliding_rows(table, batch)
            )
            validated |= candidates.intersection(batch)
    keys = sorted(map(sorted, candidates), key=lambda key: (len(key), key))
    return TableKeys(n_rows, [tuple(rows.columns[i] for i in key) for key in keys])


def _comparable_value(field: StructField) -> Column:
    """Encode a column compactly, preserving equality and inequality in both Spark and Python."""
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return value
    if isinstance(data_type, TimestampType):
        return unix_micros(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
    if not has_variable_width(field):
        value = (
            value.cast("string")
            if isinstance(data_type, AtomicType)
            else to_json(value)
        )
    return substring(unhex(sha2(value, 256)), 1, 16)


def _refine_candidates(
    candidates: set[ColumnSet], non_null: ColumnSet, rows: Sequence
) -> set[ColumnSet]:
    """Return the minimal supersets of the candidates that are unique across the given rows."""
    validated, pending = set(), set(candidates)
    while pending:
        candidate = min(pending, key=len)
        if collision := _find_first_collision(candidate, rows):
            differing_columns = {
                i for i in non_null if collision[0][i] != collision[1][i]
            }
            non_unique = {
                columns for columns in pending if columns.isdisjoint(differing_columns)
            }
            pending -= non_unique
            remaining = validated | pending
            supersets = {
                columns | {i} for columns in non_unique for i in differing_columns
            }
            pending |= {
                cols
                for cols in supersets
                if not any(other <= cols for other in remaining)
            }
        else:
            pending.remove(candidate)
            validated.add(candidate)
    return validated


def _find_first_collision(columns: ColumnSet, rows: Iterable) -> tuple | None:
    get_key, seen = itemgetter(*columns), {}
    for row in rows:
        if (first_row := seen.setdefault(get_key(row), row)) is not row:
            return first_row, row
    return None


def _find_colliding_rows(table: DataFrame, candidates: Sequence[ColumnSet]) -> list:
    """Return at least one pair of colliding rows for each non-unique candidate."""

    def build_hash_expr(candidate_no: int, columns: ColumnSet) -> str:
        cols = ", ".join(f"c{i}" for i in sorted(columns))
        return f"struct({candidate_no} AS no, xxhash64(1, {cols}) AS a, xxhash64(2, {cols}) AS b)"

    hash_exprs = ", ".join(
        build_hash_expr(*candidate) for candidate in enumerate(candidates)
    )
    pairs_df = (
        table.selectExpr("row_no", f"inline(array({hash_exprs}))")
        .groupBy("no", "a", "b")
        .agg(F.min("row_no").alias("first"), F.max("row_no").alias("last"))
        .where(col("first") < col("last"))
        .groupBy("no", pmod("a", lit(PAIRS_PER_CANDIDATE)))
        .agg(array(F.min("first"), min_by("last", "first")).alias("pair"))
    )
    row_ids = sorted({row_id for row in pairs_df.collect() for row_id in row.pair})
    return (
        table.where(f"row_no IN ({', '.join(map(str, row_ids))})").collect()
        if row_ids
        else []
    )
