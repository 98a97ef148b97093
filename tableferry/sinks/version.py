"""Parquet table snapshots: the files in each version and how to read them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tableferry.functions.frames import union_all
from tableferry.plans.specs import Target

FILE_PATH = "_file_path"
FILE_BYTES = "_file_bytes"
# Metadata columns that change records have in addition to the table's columns.
IS_DELETED, BATCH_NO = "_is_deleted", "_batch_no"


@dataclass(frozen=True)
class DeferredChanges:
    """Numbered change batches in ``folder``. The latest row per ``key`` replaces the base row."""

    key: str
    folder: str


@dataclass(frozen=True)
class Version:
    """A staged or published table snapshot: its schema and file locations.

    ``partitions`` maps each ``partition_column`` value, as a string, to its directory. ``kept``
    maps directories retained from earlier versions after compaction to the minimum size of the
    files still in the table. ``changes`` holds deferred changes not yet merged into these files.
    """

    target: Target
    schema: StructType
    folder: str
    partition_column: str | None = None
    partitions: Mapping[str | None, str] = field(default_factory=dict)
    kept: Mapping[str, int] = field(default_factory=dict)
    changes: DeferredChanges | None = None

    @property
    def least_bytes(self) -> dict[str, int]:
        """The minimum size for a file to belong to this version, by data directory."""
        if self.partition_column:
            return dict.fromkeys(self.partitions.values(), 0)
        return {self.folder: 0, **self.kept}

    @property
    def change_batches(self) -> "Version":
        """The deferred ``changes`` as a separate table."""
        metadata_fields = StructType.fromDDL(f"{IS_DELETED} boolean, {BATCH_NO} int")
        return Version(
            self.target,
            StructType([*self.schema, *metadata_fields]),
            self.changes.folder,
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List each file's ``folder``, ``path`` and ``bytes``; ``counts`` flags active files."""
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        return union_all(
            reader.load(data_dir).select(
                lit(data_dir).alias("folder"),
                "path",
                col("length").alias("bytes"),
                (col("length") >= min_bytes).alias("counts"),
            )
            for data_dir, min_bytes in self.least_bytes.items()
        )

    def rows_by_file(self, spark: SparkSession) -> DataFrame:
        """Read the active files, adding ``FILE_PATH`` and ``FILE_BYTES`` columns.

        Filters on these columns are pushed down to the listing, so pruned files are never opened.
        """
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        df = reader.parquet(*self.least_bytes)
        path, size = (
            df.metadataColumn("_metadata")[name] for name in ("file_path", "file_size")
        )
        for data_dir, min_bytes in self.kept.items():
            # Match on the directory's basename: it is unique and the only part never escaped.
            df = df.where(
                (size >= min_bytes) | ~path.contains(data_dir.rpartition("/")[2])
            )
        return df.withColumns({FILE_PATH: path, FILE_BYTES: size})
