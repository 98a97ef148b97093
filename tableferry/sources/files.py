"""Source for database extracts stored as one Parquet file or directory per table."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct
from pyspark.sql.types import StructType

from tableferry.folders import HadoopFileSystem
from tableferry.functions.frames import union_all
from tableferry.functions.names import column, quoted
from tableferry.plans.ranges import KeyRange
from tableferry.plans.specs import DEFAULT_FETCH_SIZE
from tableferry.sources.base import SAMPLE_RANK, Source, SourceTable, as_subquery
from tableferry.sources.dialects import SPARK

SUFFIX = ".parquet"
# Each range adds a separate scan to the query plan, so too many ranges slow down planning.
MAX_RANGES = 256


@dataclass(frozen=True)
class FrameTable(SourceTable):
    """A source table backed by a DataFrame, scanned at most ``max_ranges`` times per read."""

    rows: DataFrame
    max_ranges: int = MAX_RANGES
    dialect = SPARK

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def max_connections(self) -> int:
        return self.max_ranges

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    def read(
        self,
        ranges: Sequence[KeyRange] | None = None,
        fetchsize: int = DEFAULT_FETCH_SIZE,
    ) -> DataFrame:
        if ranges is None:
            return self.rows
        group_size = max(1, math.ceil(len(ranges) / self.max_ranges))
        groups = [
            ranges[start : start + group_size]
            for start in range(0, len(ranges), group_size)
        ]
        return union_all(self.within(group).rows for group in groups or [[]])

    def where(self, condition: str) -> "FrameTable":
        return replace(self, rows=self.rows.where(condition))

    def over_connections(self, max_connections: int) -> "FrameTable":
        return replace(self, max_ranges=min(max_connections, self.max_ranges))

    def ranked_sample(self, columns: Sequence[str], fraction: float) -> DataFrame:
        sample_df = self.rows.select(struct(*map(column, columns)).alias("key")).sample(
            fraction, seed=0
        )
        ranked_df = sample_df.select(posexplode(sort_array(collect_list("key"))))
        return ranked_df.select((col("pos") + 1).alias(SAMPLE_RANK), "col.*")

    def evaluate(self, distinct: bool = False, **expressions: str) -> DataFrame:
        df = self.rows.selectExpr(*SPARK.aliased(expressions))
        return df.distinct() if distinct else df

    def _first_rows(self, num_rows: int) -> DataFrame:
        return self.rows


class FileSource(Source):
    """A source that reads tables from the ``<table>.parquet`` entries in a directory.

    ``schemas`` maps each schema name to a glob pattern matching its table names.

    A range-partitioned read runs one scan per range with predicate pushdown. If the files are
    sorted by the split column, each scan skips the row groups of other ranges. Otherwise every
    range is a full scan; set ``max_ranges=1`` to read each table once using Spark's file splits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        max_ranges: int = MAX_RANGES,
    ):
        self.spark = spark
        self._folders = HadoopFileSystem(spark, folder)
        self._schemas = dict(schemas)
        self._max_ranges = max_ranges

    def table_names(
        self, schema: str, limit: int | None = None
    ) -> list[tuple[str, str]]:
        entries = self._folders.children(self._folders.root)
        tables = [
            entry.removesuffix(SUFFIX) for entry in entries if entry.endswith(SUFFIX)
        ]
        return [
            (schema_name, table)
            for schema_name, pattern in self._schemas.items()
            for table in tables
            if schema_name.lower() == schema.lower() and fnmatchcase(table, pattern)
        ][:limit]

    def table(self, schema: str, table: str) -> SourceTable:
        # A simple identifier cannot cause path traversal, so the directory listing can be skipped.
        is_safe = re.fullmatch(r"\w+", table) and fnmatchcase(
            table, self._schemas.get(schema, "")
        )
        if is_safe and self._folders.exists(self._path(table)):
            return self.open(schema, table)
        return super().table(schema, table)

    def open(self, schema: str, table: str) -> FrameTable:
        return FrameTable(self.spark.read.parquet(self._path(table)), self._max_ranges)

    def query(self, sql: str, fetchsize: int = DEFAULT_FETCH_SIZE) -> DataFrame:
        """Run a Spark SQL query that references tables by their unqualified names.

        Tables are bound as CTEs, so no temporary views are registered in the session.
        """
        tables = {
            table for schema in self._schemas for _, table in self.table_names(schema)
        }
        ctes = [
            f"{quoted(table)} AS (SELECT * FROM parquet.{quoted(self._path(table))})"
            for table in sorted(tables)
            if re.search(re.escape(table), sql, re.IGNORECASE)
        ]
        with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
        return self.spark.sql(f"{with_clause}SELECT * FROM {as_subquery(sql)}")

    def _path(self, table: str) -> str:
        return f"{self._folders.root}/{table}{SUFFIX}"
