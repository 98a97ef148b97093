"""Atomic writes to plain Parquet tables in Spark's session catalog.

Spark's built-in Parquet overwrite drops the table before writing the new data. This module stages
the data first, then commits it with a single catalog call or directory rename:

* an overwrite writes a new directory and points the table at it;
* an append or change batch writes a hidden subdirectory and renames it;
* a partition overwrite registers the new partition directories along with the unchanged ones.

Published files are never modified or deleted, so concurrent readers are unaffected and input can
be re-read after executor loss. Each table expects a single writer, although appends to an
existing table may run concurrently.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from copy import copy
from dataclasses import replace
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tableferry.errors import InvalidSpec
from tableferry.folders import HadoopFileSystem
from tableferry.functions.frames import create_local_df
from tableferry.functions.names import quoted
from tableferry.plans.specs import Target, validate_name
from tableferry.session import shared_folder
from tableferry.sinks.entries import (
    FILES_SUFFIX,
    SESSION_CATALOG,
    CatalogEntry,
    partition_value,
)
from tableferry.sinks.schemas import conform_to_schema, evolve_schema, stored_schema
from tableferry.sinks.version import (
    BATCH_NO,
    FILE_BYTES,
    FILE_PATH,
    DeferredChanges,
    Version,
)
from tableferry.sinks.warehouse import Warehouse

LOAD_PREFIX = "load-"
# Readers skip directories whose name starts with an underscore.
PENDING_PREFIX = "_pending-"
EARLIER_LOADS_PATH = "_earlier/loads"

# A guard receives the DataFrame, its staging directory and the write function.
# It must call that function, and can reject the write by raising an exception.
WriteGuard = Callable[[DataFrame, str, Callable[[DataFrame], None]], None]


class ParquetWarehouse(Warehouse):
    """External Parquet tables under ``root``, a directory shared by all executors.

    The session catalog has no namespace above schemas, so a logical catalog becomes part of the
    schema name: ``lake.sales.customer`` is stored as ``lake__sales.customer``.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        super().__init__(spark)
        self.folders = HadoopFileSystem(spark, root)
        self.root = self.folders.root
        self.schema_prefix = schema_prefix
        self._unpublished: set[str] = set()
        self._guards: tuple[WriteGuard, ...] = ()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ParquetWarehouse":
        """Create an empty warehouse with a unique schema prefix in the shared directory."""
        run_id = uuid4().hex[:12]
        return cls(
            spark, f"{shared_folder(spark)}/tableferry/{run_id}", f"run_{run_id}_"
        )

    def guarded(self, guard: WriteGuard) -> Self:
        """Return a copy that applies ``guard`` to every data write, wrapping existing guards."""
        warehouse = copy(self)
        warehouse._guards = (*self._guards, guard)
        return warehouse

    def schema_name(self, schema: str, catalog: str = "") -> str:
        return quoted(SESSION_CATALOG, self._stored_schema_name(schema, catalog))

    def read(self, target: Target) -> DataFrame:
        # Refresh the cached file listing in case another process has appended to the table.
        self.spark.catalog.refreshTable(self.name(target))
        return super().read(target)

    def create_if_missing(
        self, schema: StructType, target: Target, partition_column: str | None = None
    ) -> Version:
        """Create an empty table unless the target exists. A partition column must come last."""
        version = self._entry(target).describe()
        if version is None:
            version = replace(
                self.combine(target, schema, {}), partition_column=partition_column
            )
            self.publish(version)
        _validate_layout(version, partition_column)
        return version

    def overwrite(
        self, df: DataFrame, target: Target, partition_column: str | None = None
    ) -> None:
        self.publish(self.stage(df, target, partition_column))

    def overwrite_once(self, df: DataFrame, target: Target, load_id: str) -> None:
        """Overwrite the table unless its current version already includes ``load_id``.

        This makes the overwrite idempotent even if ``df`` is derived from the table itself.
        """
        previous = self._entry(target).describe()
        subdir = _load_folder_name(load_id)
        if previous is None or not self._has_landed(previous, subdir):
            staged = self.stage(df, target)
            self.publish(self.combine(target, staged.schema, {subdir: staged.folder}))

    def append(
        self,
        df: DataFrame,
        target: Target,
        load_id: str | None = None,
        grow_schema: bool = False,
    ) -> None:
        """Append rows without modifying existing files.

        Repeating a ``load_id`` is a no-op, provided the table has not been overwritten since.
        ``grow_schema`` enables schema evolution: columns are added and types widened as needed,
        and existing files are upcast on read.
        """
        load_id = load_id or uuid4().hex
        previous = self._entry(target).describe()
        subdir = _load_folder_name(load_id)
        if previous is None:
            self.overwrite_once(df, target, load_id)
            return
        _validate_layout(previous, None)
        if self._has_landed(previous, subdir):
            return
        if previous.changes:
            raise InvalidSpec(
                f"{target} has changes that could hide these rows; fold them first"
            )

        schema = (
            evolve_schema(previous.schema, df.schema)
            if grow_schema
            else previous.schema
        )
        updated = replace(previous, schema=schema)
        self._add_part(
            conform_to_schema(df, schema), previous.folder, subdir, previous, updated
        )

    def add_changes(
        self, changes_df: DataFrame, previous: Version, key: str
    ) -> Version:
        """Add a merge-on-read batch, one change per key, without rewriting the ``current`` version.

        ``changes_df`` has the table's columns plus ``IS_DELETED``. See ``operators.deferred``.
        """
        change_log = previous.changes or DeferredChanges(
            key, self._new_folder(previous.target)
        )
        if change_log.key != key:
            raise InvalidSpec(
                f"{previous.target} has changes by {change_log.key}; fold them first"
            )
        updated = replace(previous, changes=change_log)
        batch_no = len(self.parts(previous.change_batches)) if previous.changes else 0
        batch_df = conform_to_schema(
            changes_df.withColumn(BATCH_NO, lit(batch_no)),
            updated.change_batches.schema,
        )
        if not previous.changes:
            self._unpublished.add(change_log.folder)
        try:
            self._add_part(
                batch_df,
                change_log.folder,
                f"{LOAD_PREFIX}{batch_no}",
                previous,
                updated,
            )
        finally:
            # Clean up the empty directory if the first batch was rejected.
            self._remove_unpublished(change_log.folder)
        return updated

    def has_changes(self, target: Target) -> bool:
        version = self._entry(target).describe()
        return bool(version and version.changes)

    def has_files(self, version: Version) -> bool:
        """Return whether a ``current`` version has any files, excluding deferred changes."""
        return any(map(self.folders.children, version.least_bytes))

    def stage(
        self, df: DataFrame, target: Target, partition_column: str | None = None
    ) -> Version:
        """Write a new version of the target that is invisible to readers until published."""
        path = self._new_folder(target)
        self._write_files(df, path, partition_column)
        schema = stored_schema(df.schema)
        if partition_column is None:
            return Version(target, schema, path)
        partition_dirs = [name for name in self.folders.children(path) if "=" in name]
        partitions = {
            partition_value(name): f"{path}/{name}" for name in partition_dirs
        }
        fields = sorted(schema, key=lambda field: field.name == partition_column)
        return Version(target, StructType(fields), path, partition_column, partitions)

    def combine(
        self, target: Target, schema: StructType, staged_dirs: Mapping[str, str]
    ) -> Version:
        """Move staged directories into a new version under the given names, without a rewrite."""
        version_dir = self._new_folder(target)
        self._unpublished.add(version_dir)
        self.folders.make(version_dir)
        for name, staged_dir in staged_dirs.items():
            if not {staged_dir, staged_dir.rpartition("/")[0]} & self._unpublished:
                raise ValueError(f"{staged_dir} was not staged by this run")
            self.folders.rename(staged_dir, f"{version_dir}/{name}")
        return Version(target, stored_schema(schema), version_dir)

    def parts(self, version: Version) -> list[str]:
        """List the load subdirectories in the version's own directory."""
        return [
            name
            for name in self.folders.children(version.folder)
            if name.startswith(LOAD_PREFIX)
        ]

    def inherit_loads(self, staged: Version, previous: Version) -> None:
        """Copy the load history of ``previous`` to a staged version."""
        loads_df = create_local_df(self.spark, zip(self.parts(previous)), "part string")
        if (history_df := self._earlier_loads(previous)) is not None:
            loads_df = loads_df.union(history_df)
        loads_df.coalesce(1).write.parquet(f"{staged.folder}/{EARLIER_LOADS_PATH}")

    def read_unchanged(self, version: Version) -> DataFrame:
        """Read the published version's base rows without applying deferred changes."""
        if version.partition_column:
            return self._entry(version.target).read_main_table()
        return self.read_version(version)

    def read_version(self, version: Version) -> DataFrame:
        """Read the data files of an unpartitioned version, whether staged or published."""
        if version.kept:
            return version.rows_by_file(self.spark).drop(FILE_PATH, FILE_BYTES)
        reader = self.spark.read.schema(version.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(version.folder)

    @contextmanager
    def working_copy(self, df: DataFrame, target: Target) -> Iterator[DataFrame]:
        """Yield a temporary copy materialized in the target's directory, and delete it on exit."""
        version = self.stage(df, target)
        try:
            yield self.read_version(version)
        finally:
            self.discard(version)

    def discard(self, version: Version) -> None:
        """Delete a version that this warehouse instance staged but never published."""
        self._remove_unpublished(version.folder)

    def publish(self, *versions: Version) -> None:
        """Make the versions current. If one fails, roll back those already published."""
        for version in versions:
            self._unpublished -= _referenced_folders(version)
        with ExitStack() as rollback:
            for version in versions:
                target, entry = version.target, self._entry(version.target)
                # Look up partitions only for versions that a rollback may need to restore.
                previous = (
                    entry.describe()
                    if version is versions[-1]
                    else self.current(target)
                )
                if previous is None:
                    self.create_schema(target.schema, target.catalog)
                    self.create_schema(target.schema + FILES_SUFFIX, target.catalog)
                entry.point_at(version, previous)
                rollback.callback(entry.point_at, previous, version)
            rollback.pop_all()

    def replace_partitions(
        self, staged: Version, values: Collection[str | None]
    ) -> None:
        """Atomically overwrite only the given partitions, clearing any that have no staged rows.

        This discards deferred changes, so they must already be applied to the staged rows.
        """
        self.publish(self._entry(staged.target).with_partitions(staged, skip=values))

    def add_partitions(self, version: Version) -> None:
        """Publish the version's partitions that are missing from the table, in one catalog call."""
        self._unpublished.discard(version.folder)
        self._entry(version.target).add_partitions(version)

    def current(self, target: Target) -> Version | None:
        """Return the published version, which can be republished later to roll back a load."""
        entry = self._entry(target)
        version = entry.describe()
        return (
            entry.with_partitions(version)
            if version and version.partition_column
            else version
        )

    def unused_folders(self, target: Target) -> list[str]:
        """List the target's superseded or orphaned directories and files replaced by compaction.

        The library does not delete them. Expire them once no reader or load can be using them.
        """
        table_dir = self._table_folder(target)
        if not self.folders.exists(table_dir):
            return []
        version = self.current(target)
        active_dirs = _referenced_folders(version) if version else set()
        obsolete_files = []
        if version and version.kept:
            obsolete_files = [
                file.path
                for file in version.files(self.spark).where("NOT counts").collect()
            ]

        def find_unused_dirs(parent: str) -> Iterator[str]:
            for name in self.folders.children(parent):
                path = f"{parent}/{name}"
                if name.startswith(PENDING_PREFIX) or (
                    "=" in name and path not in active_dirs
                ):
                    yield path
                elif parent == table_dir:
                    is_used = any(
                        active_dir.startswith(path) for active_dir in active_dirs
                    )
                    yield from find_unused_dirs(path) if is_used else [path]

        return [*find_unused_dirs(table_dir), *sorted(obsolete_files)]

    def _entry(self, target: Target) -> CatalogEntry:
        stored_name = self._stored_schema_name(target.schema, target.catalog)
        return CatalogEntry(self.spark, stored_name, target)

    def _stored_schema_name(self, schema: str, catalog: str) -> str:
        catalog_prefix = (
            "" if catalog.lower() in ("", SESSION_CATALOG) else f"{catalog}__"
        )
        return f"{self.schema_prefix}{catalog_prefix}{schema}".lower()

    def _schema_folder(self, schema: str, catalog: str) -> str:
        return f"{self.root}/{self._stored_schema_name(schema, catalog)}"

    def _table_folder(self, target: Target) -> str:
        return f"{self._schema_folder(target.schema, target.catalog)}/{target.table.lower()}"

    def _new_folder(self, target: Target) -> str:
        return f"{self._table_folder(target)}/v-{uuid4().hex}"

    def _earlier_loads(self, version: Version) -> DataFrame | None:
        path = f"{version.folder}/{EARLIER_LOADS_PATH}"
        reader = self.spark.read.schema("part string")
        return reader.parquet(path) if self.folders.exists(path) else None

    def _has_landed(self, version: Version, subdir: str) -> bool:
        if self.folders.exists(f"{version.folder}/{subdir}"):
            return True
        history_df = self._earlier_loads(version)
        return (
            history_df is not None
            and not history_df.where(col("part") == subdir).isEmpty()
        )

    def _add_part(
        self,
        df: DataFrame,
        parent_dir: str,
        subdir: str,
        previous: Version,
        updated: Version,
    ) -> None:
        """Commit rows as a new subdirectory, publishing ``updated`` first if it has changed."""
        staging_dir = f"{parent_dir}/{PENDING_PREFIX}{uuid4().hex}"
        self._write_files(df, staging_dir)
        try:
            if updated != previous:
                self.publish(updated)
            self.folders.rename(staging_dir, f"{parent_dir}/{subdir}")
        except Exception:
            if updated != previous and self.folders.exists(staging_dir):
                self.publish(previous)
            self._remove_unpublished(staging_dir)
            raise
        self._unpublished.discard(staging_dir)
        self.spark.catalog.refreshTable(self.name(previous.target))

    def _write_files(
        self, df: DataFrame, path: str, partition_by: str | None = None
    ) -> None:
        def write(df: DataFrame, guards: tuple[WriteGuard, ...]) -> None:
            if guards:
                guards[-1](df, path, partial(write, guards=guards[:-1]))
            else:
                df.write.parquet(path, partitionBy=partition_by)

        self._unpublished.add(path)
        try:
            write(df, self._guards)
        except Exception:
            self._remove_unpublished(path)
            raise

    def _remove_unpublished(self, path: str) -> None:
        if path in self._unpublished:
            self.folders.remove(path)
            self._unpublished.discard(path)


def _load_folder_name(load_id: str) -> str:
    """Return the name of a load's subdirectory, which also serves as its commit marker."""
    return LOAD_PREFIX + validate_name(load_id)


def _referenced_folders(version: Version) -> set[str]:
    change_dirs = [version.changes.folder] if version.changes else []
    return {version.folder, *version.partitions.values(), *version.kept, *change_dirs}


def _validate_layout(version: Version, partition_column: str | None) -> None:
    if version.partition_column != partition_column:
        layout = version.partition_column or "no column"
        raise InvalidSpec(
            f"{version.target} is partitioned by {layout}, unlike this write"
        )
