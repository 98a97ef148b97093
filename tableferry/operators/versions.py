"""Table version history, so that a bad refresh can be rolled back.

A ``ParquetWarehouse`` never deletes published files, so a small catalog table only has to track
each version's schema and files. A restore repoints the table at those files without copying data
or querying the source.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tableferry.errors import UnknownVersion
from tableferry.functions.frames import create_local_df, union_all
from tableferry.operators.deferred import apply_deferred_changes
from tableferry.operators.load import DEFAULT_CONCURRENCY, load_tables
from tableferry.plans.specs import LoadResult, LoadSpec, Target
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse, Version
from tableferry.sources import Source

VERSION_LOG = Target("ops", "table_versions")
LOG_SCHEMA = """target string, version_no int, restores int, columns string, folder string,
    partition_column string, partitions string, paths array<string>, n_bytes bigint"""


@dataclass(frozen=True)
class _Entry:
    """A version log row. ``paths`` pins the snapshot, since appends add files to the folder."""

    target: str
    version_no: int
    restores: int | None
    columns: str
    folder: str
    partition_column: str | None
    partitions: str
    paths: list[str]
    n_bytes: int

    @property
    def content(self) -> tuple:
        return self.columns, self.folder, self.paths

    @property
    def version(self) -> Version:
        schema = StructType.fromJson(json.loads(self.columns))
        partitions = dict(json.loads(self.partitions))
        target = Target.parse(self.target)
        return Version(target, schema, self.folder, self.partition_column, partitions)


class VersionLog:
    """Version history of a warehouse's tables, numbered from 1. Assumes a single writer.

    No state is held in memory between calls, so any later run can read or restore a version as
    long as its files have not been expired. Deferred changes are applied before a version is
    recorded.
    """

    def __init__(self, warehouse: ParquetWarehouse, log: Target = VERSION_LOG):
        self._warehouse, self._log = warehouse, log
        self._folders = warehouse.folders

    def refresh(
        self,
        source: Source,
        specs: Sequence[LoadSpec],
        concurrency: int = DEFAULT_CONCURRENCY,
    ) -> list[LoadResult]:
        """Run the loads, recording each target's state before and after."""
        targets = [spec.target for spec in specs]
        self.record(targets)
        results = load_tables(source, self._warehouse, specs, concurrency)
        self.record(targets)
        return results

    def record(self, targets: Iterable[Target]) -> None:
        """Record a new version for each target that changed since its latest version."""
        entries = self._entries()
        updated_entries = self._with_current(entries, targets)
        if updated_entries != entries:
            self._warehouse.publish(self._stage(updated_entries))

    def versions(self, target: Target) -> DataFrame:
        """Return the version history of a target.

        Each row has a ``version_no``, the version it ``restores``, its ``n_bytes`` and ``folder``.
        """
        log_df = create_local_df(
            self._warehouse.spark, map(astuple, self._entries()), LOG_SCHEMA
        )
        history_df = log_df.where(col("target") == _normalize_target_name(target))
        return history_df.select(
            "target", "version_no", "restores", "n_bytes", "folder"
        )

    def read(self, target: Target, version_no: int) -> DataFrame:
        """Read a target as of the given version, using that version's schema."""
        return self._rows(self._intact(self._entries(), target, version_no))

    def restore(self, target_versions: Mapping[Target, int]) -> dict[Target, int]:
        """Restore the given versions as new current versions and return the new version numbers.

        Either all targets are restored or none are. Their previous contents stay readable, so a
        restore can itself be rolled back. An unknown or expired version raises ``UnknownVersion``.
        """
        entries = self._with_current(self._entries(), target_versions)
        to_restore = [
            self._intact(entries, target, n) for target, n in target_versions.items()
        ]
        versions = [self._publishable(entry) for entry in to_restore]
        new_entries = [
            replace(self._describe(version, entries), restores=entry.version_no)
            for entry, version in zip(to_restore, versions)
        ]
        # Publish the log last. If the process crashes first, the next call records the new state.
        self._warehouse.publish(*versions, self._stage(entries + new_entries))
        return {
            target: entry.version_no
            for target, entry in zip(target_versions, new_entries)
        }

    def _entries(self) -> list[_Entry]:
        if not self._warehouse.exists(self._log):
            return []
        entries = [_Entry(*row) for row in self._warehouse.read(self._log).collect()]
        return sorted(entries, key=lambda entry: entry.version_no)

    def _stage(self, entries: list[_Entry]) -> Version:
        log_df = create_local_df(
            self._warehouse.spark, map(astuple, entries), LOG_SCHEMA
        )
        return self._warehouse.stage(log_df.coalesce(1), self._log)

    def _with_current(
        self, entries: list[_Entry], targets: Iterable[Target]
    ) -> list[_Entry]:
        latest = {entry.target: entry.content for entry in entries}
        current_versions = run_concurrently(
            self._warehouse.spark, self._folded, set(targets)
        )
        candidates = [
            self._describe(version, entries) for version in current_versions if version
        ]
        return entries + [
            entry for entry in candidates if entry.content != latest.get(entry.target)
        ]

    def _folded(self, target: Target) -> Version | None:
        apply_deferred_changes(self._warehouse, target)
        return self._warehouse.current(target)

    def _describe(self, version: Version, entries: list[_Entry]) -> _Entry:
        """Build a log entry for a version, using its target's next version number."""
        target_name = _normalize_target_name(version.target)
        paths = self._paths(version)
        partitions = sorted(
            version.partitions.items(), key=lambda partition: partition[1]
        )
        return _Entry(
            target=target_name,
            version_no=1 + sum(entry.target == target_name for entry in entries),
            restores=None,
            columns=version.schema.json(),
            folder=version.folder,
            partition_column=version.partition_column,
            partitions=json.dumps(partitions),
            paths=paths,
            n_bytes=self._size(paths),
        )

    def _paths(self, version: Version) -> list[str]:
        if version.partition_column:
            return sorted(version.partitions.values())
        if version.kept:
            files_df = version.files(self._warehouse.spark).where("counts")
            return sorted(file.path for file in files_df.collect())
        names = self._folders.children(version.folder)
        return [
            f"{version.folder}/{name}"
            for name in names
            if not name.startswith(("_", "."))
        ]

    def _size(self, paths: list[str]) -> int:
        def get_size(path: str) -> int:
            return self._folders.size(path) if self._folders.exists(path) else 0

        return sum(run_concurrently(self._warehouse.spark, get_size, paths))

    def _intact(self, entries: list[_Entry], target: Target, version_no: int) -> _Entry:
        for entry in entries:
            if (entry.target, entry.version_no) == (
                _normalize_target_name(target),
                version_no,
            ):
                if self._size(entry.paths) != entry.n_bytes:
                    raise UnknownVersion(
                        f"version {version_no} of {target} has lost files"
                    )
                return entry
        raise UnknownVersion(f"{target} has no version {version_no}")

    def _publishable(self, entry: _Entry) -> Version:
        """Return the entry's version, or a staged copy if later appends share its folder."""
        version = entry.version
        if self._folders.exists(version.folder) and self._paths(version) == entry.paths:
            return version
        return self._warehouse.stage(
            self._rows(entry), version.target, version.partition_column
        )

    def _rows(self, entry: _Entry) -> DataFrame:
        spark = self._warehouse.spark
        version = entry.version
        if not entry.paths:
            return create_local_df(spark, [], version.schema)
        reader = spark.read.schema(version.schema).option("recursiveFileLookup", "true")
        if not version.partition_column:
            return reader.parquet(*entry.paths)
        field = version.schema[version.partition_column]
        return union_all(
            reader.parquet(folder).withColumn(
                field.name, lit(value).cast(field.dataType)
            )
            for value, folder in version.partitions.items()
        )


def _normalize_target_name(target: Target) -> str:
    """Lowercase the target name so that the log is case-insensitive, like the catalog."""
    return str(target).lower()
