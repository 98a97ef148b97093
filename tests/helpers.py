"""Shared test helpers for in-memory sources, fault injection and result comparison."""

import io
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, raise_error, spark_partition_id, when

from tableferry import LoadSpec, Target
from tableferry.plans.specs import DEFAULT_FETCH_SIZE
from tableferry.sources import FrameTable, Source
from tests.extracts import connect

SCHEMA = "app"
TARGET = Target("sales", "orders")
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1


class DataFrameSource(Source):
    """Exposes DataFrames as tables in the ``app`` schema. Tests may replace them between loads."""

    def __init__(self, **tables: DataFrame):
        self.spark = next(iter(tables.values())).sparkSession
        self.tables = tables

    def table_names(
        self, schema: str, limit: int | None = None
    ) -> list[tuple[str, str]]:
        return [(SCHEMA, name) for name in self.tables if schema.lower() == SCHEMA][
            :limit
        ]

    def open(self, schema: str, table: str) -> FrameTable:
        return FrameTable(self.tables[table], max_ranges=4)

    def query(self, sql: str, fetchsize: int = DEFAULT_FETCH_SIZE) -> DataFrame:
        return self.spark.sql(sql, **self.tables)


class SimulatedCrash(BaseException):
    """Simulates a process crash, which ``except Exception`` handlers cannot catch."""


def make_load_spec(table: str, *split_args, **options) -> LoadSpec:
    """Build a spec that loads ``app.<table>`` into ``sales.<table>``."""
    return LoadSpec(SCHEMA, table, Target("sales", table), *split_args, **options)


def inject_read_failure(rows: DataFrame, condition: str) -> DataFrame:
    """Return a DataFrame that fails every task attempt that reads a row matching ``condition``."""
    repartitioned_df = rows.repartition(2)
    should_fail = expr(condition) & (spark_partition_id() >= 0)
    return repartitioned_df.where(
        when(should_fail, raise_error("connection lost")).otherwise(True)
    )


def fail_nth_call(
    monkeypatch, cls: type, method_name: str, n: int, error: BaseException
) -> None:
    """Patch a method so that its ``n``-th call raises ``error`` instead of running."""
    original_method = getattr(cls, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise error
        return original_method(*args, **kwargs)

    monkeypatch.setattr(cls, method_name, wrapper)


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def fetch_sql_rows(extract_dir: str, sql: str) -> list[tuple]:
    with connect(extract_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, extract_dir: str, sql: str) -> None:
    assert actual_df.columns == [
        column[0] for column in fetch_sql_rows(extract_dir, f"DESCRIBE {sql}")
    ]
    assert bag(actual_df) == bag(fetch_sql_rows(extract_dir, sql))
