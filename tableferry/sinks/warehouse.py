"""Catalog tables addressed by logical name, with support for Spark save modes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tableferry.errors import InvalidSpec, TargetExists
from tableferry.functions.frames import add_label_columns, create_local_df, union_all
from tableferry.functions.names import quoted, to_sql_literal
from tableferry.plans.specs import SAVE_MODES, Target, validate_name


class Warehouse(ABC):
    """Base class for target table storage. A failed write leaves the target unchanged."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._schema_lock = Lock()

    @abstractmethod
    def schema_name(self, schema: str, catalog: str = "") -> str:
        """Return the quoted catalog identifier for a logical schema."""

    @abstractmethod
    def overwrite(self, df: DataFrame, target: Target) -> None:
        """Create the table, or replace both its rows and its schema."""

    @abstractmethod
    def append(self, df: DataFrame, target: Target) -> None:
        """Create the table, or append rows to it, matching columns by name."""

    def name(self, target: Target) -> str:
        """Return the quoted, qualified table name for use in Spark SQL."""
        return (
            f"{self.schema_name(target.schema, target.catalog)}.{quoted(target.table)}"
        )

    def create_schema(self, schema: str, catalog: str = "") -> None:
        """Create a schema if it does not exist. The catalog must already exist."""
        name = self.schema_name(validate_name(schema), catalog)
        schema_path = self._schema_folder(schema, catalog)
        location_clause = (
            f" LOCATION {to_sql_literal(schema_path)}" if schema_path else ""
        )
        with self._schema_lock:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}{location_clause}")

    def exists(self, target: Target) -> bool:
        return self.spark.catalog.tableExists(self.name(target))

    def read(self, target: Target) -> DataFrame:
        return self.spark.table(self.name(target))

    def targets(self, schema: str, catalog: str = "") -> list[Target]:
        """List the tables in a schema, excluding temporary views."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {self.schema_name(schema, catalog)}"
        ).collect()
        return [
            Target(schema, row.tableName, catalog)
            for row in tables
            if not row.isTemporary
        ]

    def needs_write(self, target: Target, mode: str) -> bool:
        """Return whether the save mode requires a write, so a load can check before reading."""
        if mode not in SAVE_MODES:
            raise InvalidSpec(f"mode {mode!r} is none of {', '.join(SAVE_MODES)}")
        if mode in ("overwrite", "append") or not self.exists(target):
            return True
        if mode == "ignore":
            return False
        raise TargetExists(f"{target} already exists")

    def write(self, df: DataFrame, target: Target, mode: str = "overwrite") -> None:
        """Write using a Spark save mode, creating the schema if it is missing."""
        if mode == "append":
            self.append(df, target)
        elif self.needs_write(target, mode):
            self.overwrite(df, target)

    def row_counts(self, targets: Iterable[Target]) -> DataFrame:
        """Return ``target`` and ``row_count`` per table. Missing tables have a null count."""

        def count_rows(target: Target) -> DataFrame:
            if self.exists(target):
                return self.read(target).agg(count("*").alias("row_count"))
            return create_local_df(self.spark, [(None,)], "row_count bigint")

        return union_all(
            add_label_columns(count_rows(target), target=str(target))
            for target in targets
        )

    def column_catalog(self, schemas: Iterable[str], catalog: str = "") -> DataFrame:
        """Return catalog metadata for every table in the schemas, with one row per column."""
        columns = [
            (schema, target.table, ordinal, field.name, field.dataType.simpleString())
            for schema in schemas
            for target in self.targets(schema, catalog)
            for ordinal, field in enumerate(self.read(target).schema, start=1)
        ]
        return create_local_df(
            self.spark,
            columns,
            "target_schema string, target_table string, ordinal int, "
            "column_name string, data_type string",
        )

    def _schema_folder(self, schema: str, catalog: str) -> str | None:
        """Return the storage location for a new schema, or None to use the catalog default."""
        return None


class TableFormatWarehouse(Warehouse):
    """Managed tables in a transactional table format, such as Delta Lake or Iceberg.

    Logical names are used unchanged. The format must be on Spark's classpath. Plain Parquet is
    not supported because its overwrite drops the table before the new rows are written.
    """

    def __init__(self, spark: SparkSession, table_format: str = "delta"):
        super().__init__(spark)
        self.table_format = table_format

    def schema_name(self, schema: str, catalog: str = "") -> str:
        return quoted(catalog or self.spark.catalog.currentCatalog(), schema)

    def overwrite(self, df: DataFrame, target: Target) -> None:
        self._save(df, target, "overwrite", overwriteSchema="true")

    def append(self, df: DataFrame, target: Target) -> None:
        self._save(df, target, "append")

    def _save(self, df: DataFrame, target: Target, mode: str, **options: str) -> None:
        self.create_schema(target.schema, target.catalog)
        df.write.saveAsTable(self.name(target), self.table_format, mode, **options)
