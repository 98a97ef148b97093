"""Manage a table's session catalog entry and switch it between versions atomically.

No single call changes an external table's types or several of its partitions, and swapping two
tables by renaming leaves the name briefly unresolvable. Readers therefore query a view, and each
version has its own external tables in a companion schema. One ALTER VIEW switches rows, columns
and partitions together. This module changes only metadata, never data files.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import astuple, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import TargetExists
from tableferry.functions.names import quoted, to_sql_literal
from tableferry.plans.specs import Target
from tableferry.session import run_concurrently
from tableferry.sinks.schemas import stored_schema
from tableferry.sinks.version import BATCH_NO, IS_DELETED, DeferredChanges, Version

SESSION_CATALOG = "spark_catalog"
FILES_SUFFIX = "__ferry_files"
LAYOUT_PROPERTY = "tableferry.layout"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CatalogEntry:
    """A target's view and its backing external tables."""

    def __init__(self, spark: SparkSession, stored_schema_name: str, target: Target):
        self._spark, self._target = spark, target
        self._view = quoted(SESSION_CATALOG, stored_schema_name, target.table)
        self._files_schema = quoted(SESSION_CATALOG, stored_schema_name + FILES_SUFFIX)
        self._prefix = f"{target.table.lower()}__"
        self._main_pattern = f"({self._prefix}[0-9a-f]{{12}})"

    def describe(self) -> Version | None:
        """Return the published version without its partitions, or None if there is none."""
        if not self._spark.catalog.tableExists(self._view):
            return None
        main_table = self._qualified(self._main_table())
        details = self._details(main_table)
        retained, changes = json.loads(
            bytes.fromhex(details["table_properties"][LAYOUT_PROPERTY])
        )
        return Version(
            self._target,
            stored_schema(self._spark.table(main_table).schema),
            details["location"],
            partition_column=next(iter(details.get("partition_columns", [])), None),
            kept=retained,
            changes=DeferredChanges(*changes) if changes else None,
        )

    def read_main_table(self) -> DataFrame:
        """Read the published version's own directory or partitions."""
        return self._spark.table(self._qualified(self._main_table()))

    def with_partitions(
        self, version: Version, skip: Iterable[str | None] = ()
    ) -> Version:
        """Return the version plus any published partitions it lacks, except those in ``skip``."""
        main_table = self._qualified(self._main_table())
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {main_table}").collect()
        published = {partition_value(partition) for (partition,) in partition_rows}
        values = list(published - {*skip, *version.partitions})

        def get_location(value: str | None) -> str:
            return self._details(f"{main_table} {_partition_clause(version, value)}")[
                "location"
            ]

        locations = dict(
            zip(values, run_concurrently(self._spark, get_location, values))
        )
        return replace(version, partitions={**locations, **version.partitions})

    def point_at(self, version: Version | None, previous: Version | None) -> None:
        """Switch the entry from ``previous`` to ``version``, where None means no table."""
        if version is None:
            self._spark.sql(f"DROP VIEW {self._view}")
        elif previous is None:
            self._define_view("CREATE", self._registered(version))
        else:
            self._drop_earlier_tables()
            self._define_view("ALTER", self._registered(version))

    def add_partitions(self, version: Version, table: str | None = None) -> None:
        clauses = " ".join(
            f"{_partition_clause(version, value)} LOCATION {to_sql_literal(location)}"
            for value, location in version.partitions.items()
        )
        if clauses:
            qualified_name = self._qualified(table or self._main_table())
            self._spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {clauses}")

    def _define_view(self, command: str, query: str) -> None:
        self._spark.sql(f"{command} VIEW {self._view} AS {query}")

    def _registered(self, version: Version) -> str:
        """Register the version's directories as uniquely named tables and return the view query."""
        main_table = self._prefix + uuid4().hex[:12]
        query = f"SELECT * FROM {self._register(main_table, version)}"
        for index, (path, min_bytes) in enumerate(version.kept.items(), start=1):
            table = self._register(
                f"{main_table}_{index}", Version(self._target, version.schema, path)
            )
            query += f" UNION ALL SELECT * FROM {table} WHERE _metadata.file_size >= {min_bytes}"
        if version.changes is None:
            return query
        return _merge_on_read_sql(
            query, self._register(f"{main_table}_0", version.change_batches), version
        )

    def _register(self, table: str, version: Version) -> str:
        storage_clause = (
            f"PARTITIONED BY ({quoted(version.partition_column)})"
            if version.partition_column
            else "OPTIONS (recursiveFileLookup 'true')"
        )
        layout = json.dumps(
            [dict(version.kept), version.changes and astuple(version.changes)]
        )
        # Hex-encode the layout: Spark redacts properties containing words such as "url" or "token".
        self._spark.sql(
            f"CREATE TABLE {self._qualified(table)} ({version.schema.toDDL()}) "
            f"USING parquet {storage_clause} LOCATION {to_sql_literal(version.folder)} "
            f"TBLPROPERTIES ('{LAYOUT_PROPERTY}' = '{layout.encode().hex()}')"
        )
        self.add_partitions(version, table)
        return self._qualified(table)

    def _drop_earlier_tables(self) -> None:
        """Drop stale backing tables. Keep the current ones, which readers may still resolve."""
        main_table = self._main_table()
        tables_df = self._spark.sql(
            f"SHOW TABLES IN {self._files_schema} LIKE '{self._prefix}*'"
        )
        for table in (row.tableName for row in tables_df.collect()):
            match = re.fullmatch(rf"{self._main_pattern}(_\d+)?", table)
            if match and match[1] != main_table:
                self._spark.sql(f"DROP TABLE {self._qualified(table)}")

    def _main_table(self) -> str:
        """Return the name of the first backing table in the view definition."""
        query = self._details(self._view).get("view_text", "")
        match = re.search(
            rf"{re.escape(self._files_schema)}\.`{self._main_pattern}`", query
        )
        if match is None:
            raise TargetExists(
                f"{self._target} exists but is not a table of this warehouse"
            )
        return match[1]

    def _qualified(self, table: str) -> str:
        return f"{self._files_schema}.{quoted(table)}"

    def _details(self, name: str) -> dict:
        details_df = self._spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON")
        return json.loads(details_df.collect()[0][0])


def partition_value(dir_name: str) -> str | None:
    """Parse the value from a partition directory name such as ``month=2024-01-01``."""
    value = unquote(dir_name.partition("=")[2])
    return None if value == NULL_PARTITION else value


def _partition_clause(version: Version, value: str | None) -> str:
    literal = "NULL" if value is None else to_sql_literal(value)
    return f"PARTITION ({quoted(version.partition_column)} = {literal})"


def _merge_on_read_sql(base_query: str, changes_table: str, version: Version) -> str:
    """Build a query for unchanged base rows plus each key's latest change, unless it's a delete."""
    key = quoted(version.changes.key)
    columns = ", ".join(map(quoted, version.schema.names))
    return (
        f"SELECT * FROM ({base_query}) s LEFT ANTI JOIN {changes_table} c ON c.{key} = s.{key} "
        f"UNION ALL SELECT {columns} FROM ("
        f"SELECT *, max({BATCH_NO}) OVER (PARTITION BY {key}) AS _last FROM {changes_table}"
        f") WHERE {BATCH_NO} = _last AND NOT {IS_DELETED}"
    )
