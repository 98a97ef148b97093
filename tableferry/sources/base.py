"""Abstract source interfaces used by the operators."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tableferry.errors import InvalidSpec, UnknownIdentifier, describe_error
from tableferry.functions.frames import create_local_df
from tableferry.functions.names import resolve_name
from tableferry.plans.ranges import (
    KeyRange,
    as_key,
    equal_width_cuts,
    is_splittable,
    merge_adjacent_ranges,
    ranges_from_cuts,
)
from tableferry.plans.specs import DEFAULT_FETCH_SIZE
from tableferry.session import run_concurrently
from tableferry.sources.dialects import Dialect

SAMPLE_RANK = "_sample_rank"

log = logging.getLogger(__name__)


class SourceTable(ABC):
    """A source table whose schema is captured when it is opened."""

    spark: SparkSession
    dialect: Dialect
    # Limits on the total number of key ranges per read and the number read concurrently.
    max_ranges: int
    max_connections: int

    @property
    @abstractmethod
    def schema(self) -> StructType: ...

    @abstractmethod
    def read(
        self,
        ranges: Sequence[KeyRange] | None = None,
        fetchsize: int = DEFAULT_FETCH_SIZE,
    ) -> DataFrame:
        """Read the given key ranges in parallel, or the whole table without range partitioning."""

    @abstractmethod
    def where(self, condition: str) -> "SourceTable":
        """Return the table filtered at the source by a predicate in the source's dialect."""

    @abstractmethod
    def over_connections(self, max_connections: int) -> "SourceTable":
        """Return the table with each read limited to ``max_connections`` concurrent ranges."""

    @abstractmethod
    def ranked_sample(self, columns: Sequence[str], fraction: float) -> DataFrame:
        """Randomly sample the columns, with a 1-based ``SAMPLE_RANK`` in source sort order."""

    @abstractmethod
    def evaluate(self, distinct: bool = False, **expressions: str) -> DataFrame:
        """Evaluate SQL expressions over the table at the source, using the source's dialect."""

    @abstractmethod
    def _first_rows(self, num_rows: int) -> DataFrame:
        """Return a DataFrame from which ``num_rows`` rows can be fetched cheaply."""

    def within(self, ranges: Sequence[KeyRange]) -> "SourceTable":
        """Return the table filtered at the source to rows in any of the key ranges."""
        return self.where(self.dialect.condition(merge_adjacent_ranges(ranges)))

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows, numbered by ``row_no``, without a full scan."""
        df = self._first_rows(num_rows)
        # take() stops scanning partitions once it has enough rows; a limit in a plan opens all.
        numbered_rows = [
            (row_number, *map(as_key, df.schema, row))
            for row_number, row in enumerate(df.take(num_rows), start=1)
        ]
        schema = StructType([StructField("row_no", IntegerType()), *df.schema])
        return create_local_df(df.sparkSession, numbered_rows, schema)

    def field(self, name: str) -> StructField:
        """Resolve a column name to its schema field, preserving the source's casing."""
        resolved_name = resolve_name(name, self.schema.names)
        if resolved_name is None:
            raise UnknownIdentifier(f"the source table has no column {name!r}")
        return self.schema[resolved_name]

    def split_field(self, name: str) -> StructField:
        """Resolve a column with ``field`` and check that its type supports range partitioning."""
        field = self.field(name)
        if not is_splittable(field.dataType):
            type_name = field.dataType.simpleString()
            raise InvalidSpec(
                f"cannot split on {name!r}: {type_name} is no number, date or timestamp"
            )
        return field

    def bounds(self, name: str) -> DataFrame:
        """Query the source for a column's min ``lo`` and max ``hi``; null if it has no values."""
        quoted_col = self.dialect.quote(self.field(name).name)
        return self.evaluate(lo=f"MIN({quoted_col})", hi=f"MAX({quoted_col})")

    def extent(self, changed_at: str | None = None) -> DataFrame:
        """Return one row with ``row_count`` and, if given, the max ``changed_at`` as ``newest``."""
        aggregates = {"row_count": self.dialect.count_rows}
        if changed_at:
            aggregates["newest"] = (
                f"MAX({self.dialect.quote(self.field(changed_at).name)})"
            )
        stats_df = self.evaluate(**aggregates)
        return stats_df.withColumn("row_count", stats_df["row_count"].cast("bigint"))

    def months(self, name: str) -> list[date | None]:
        """Return the sorted start dates of months with data, with None first if there are nulls."""
        quoted_col = self.dialect.quote(self.field(name).name)
        rows = self.evaluate(
            distinct=True,
            y=self.dialect.function("YEAR", quoted_col),
            m=self.dialect.function("MONTH", quoted_col),
        ).collect()
        months = sorted(
            date(int(year), int(month), 1) for year, month in rows if year is not None
        )
        return months if len(months) == len(rows) else [None, *months]

    def equal_ranges(
        self, name: str, num_ranges: int, bounds: tuple | None = None
    ) -> list[KeyRange]:
        """Return up to ``num_ranges`` equal-width ranges that cover every row exactly once.

        If ``bounds`` is omitted, it is queried eagerly from the source. An empty table, or a
        column with at most one distinct value, produces a single range.
        """
        field = self.split_field(name)
        num_ranges = min(num_ranges, self.max_ranges)
        if num_ranges == 1:
            return ranges_from_cuts(field.name, [])
        lo, hi = (
            as_key(field, bound) for bound in bounds or self.bounds(name).collect()[0]
        )
        return ranges_from_cuts(field.name, equal_width_cuts(lo, hi, num_ranges))


class Source(ABC):
    """A set of schemas to load from. Nothing is cached between calls."""

    spark: SparkSession

    @property
    def secrets(self) -> tuple[str, ...]:
        """Sensitive strings that must be redacted from reports and logs."""
        return ()

    @abstractmethod
    def table_names(
        self, schema: str, limit: int | None = None
    ) -> list[tuple[str, str]]:
        """List the exact (schema, table) names in a schema; empty if the schema does not exist."""

    @abstractmethod
    def open(self, schema: str, table: str) -> SourceTable:
        """Open a table by its exact schema and table names."""

    @abstractmethod
    def query(self, sql: str, fetchsize: int = DEFAULT_FETCH_SIZE) -> DataFrame:
        """Run a SELECT statement at the source and return the result."""

    def table(self, schema: str, table: str) -> SourceTable:
        """Open a table, matching names case-insensitively when unambiguous.

        Names are treated only as identifiers: raw input is never run as SQL or used as a path.
        """
        names = self.table_names(schema)
        resolved_schema = resolve_name(
            schema, (schema_name for schema_name, _ in names)
        )
        schema_tables = (
            name for schema_name, name in names if schema_name == resolved_schema
        )
        resolved_table = resolve_name(table, schema_tables)
        if resolved_table is None:
            raise UnknownIdentifier(
                f"the source has no table {table!r} in schema {schema!r}"
            )
        return self.open(resolved_schema, resolved_table)

    def open_all(
        self, names: Sequence[tuple[str, str]]
    ) -> dict[tuple[str, str], SourceTable]:
        """Open tables concurrently, since each requires a round trip to the source."""
        tables = run_concurrently(self.spark, lambda name: self.open(*name), names)
        return dict(zip(names, tables))

    def columns_of(self, names: Sequence[tuple[str, str]]) -> list[StructType | None]:
        """Return each table's schema, or None for a table that is listed but cannot be opened."""

        def fetch_schema(name: tuple[str, str]) -> StructType | None:
            try:
                return self.open(*name).schema
            except Exception as error:
                log.warning(
                    "cannot open %s.%s: %s", *name, describe_error(error, self.secrets)
                )
                return None

        return run_concurrently(self.spark, fetch_schema, names)

    def describe(self, *schemas: str) -> DataFrame:
        """Return ``table_schema``, ``table_name`` and ``column_count`` per table in the schemas."""
        names = [name for schema in schemas for name in self.table_names(schema)]
        counts = [
            None if columns is None else len(columns)
            for columns in self.columns_of(names)
        ]
        return create_local_df(
            self.spark,
            [(*name, count) for name, count in zip(names, counts)],
            "table_schema string, table_name string, column_count int",
        )


def as_subquery(sql: str) -> str:
    """Wrap a SQL statement in parentheses, handling a trailing semicolon or comment."""
    return f"(\n{sql.strip().removesuffix(';')}\n)"
