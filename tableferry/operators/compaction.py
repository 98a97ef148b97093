"""Compact the small files produced by frequent appends, leaving large files in place."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from tableferry.errors import InvalidSpec, LoadFailed
from tableferry.functions.frames import union_all
from tableferry.plans.specs import Target
from tableferry.sinks import ParquetWarehouse
from tableferry.sinks.version import FILE_BYTES, FILE_PATH, Version

SMALL_FILE_BYTES = 64 * 1024 * 1024
TARGET_FILE_BYTES = 256 * 1024 * 1024
# A partition is rewritten only if small files make up at least this fraction of its size.
MIN_SMALL_FILE_RATIO = 0.5


@dataclass(frozen=True)
class CompactionResult:
    merged_files: int = 0
    merged_bytes: int = 0
    new_files: int = 0


def compact_files(
    warehouse: ParquetWarehouse,
    target: Target,
    small_bytes: int = SMALL_FILE_BYTES,
    merged_bytes: int = TARGET_FILE_BYTES,
    least_files: int = 2,
) -> CompactionResult:
    """Compact files smaller than ``small_bytes`` to a target file size of ``merged_bytes``.

    Small files are bin-packed, largest first, up to the target size, and each bin is rewritten by
    one task without a shuffle. Larger files are neither opened nor moved. Readers see the same
    rows throughout, and appends remain idempotent by load id after compaction. The table is
    unchanged if there are fewer than ``least_files`` small files or if compaction fails.

    Each partition is a single folder and must be replaced in full. It is rewritten only if it has
    at least ``least_files`` small files making up at least half of its size, which limits write
    amplification to 2x. Other partitions keep their folders. Deferred changes are not applied.
    """
    base_version = warehouse.current(target)
    if base_version is None:
        raise InvalidSpec(f"{target} doesn't exist")
    if not 0 < small_bytes <= merged_bytes:
        raise InvalidSpec("small_bytes must be positive and at most merged_bytes")
    if base_version.partition_column:
        return _compact_partitions(
            warehouse, base_version, small_bytes, merged_bytes, least_files
        )

    base_parts = warehouse.parts(base_version)
    is_small = col("bytes") < small_bytes
    files_df = (
        base_version.files(warehouse.spark)
        .where("counts")
        .withColumn("is_small", is_small)
    )
    file_stats = (
        files_df.groupBy("folder", "is_small").agg(count("*"), F.sum("bytes")).collect()
    )
    n_small_files = sum(n_files for _, small, n_files, _ in file_stats if small)
    if n_small_files < max(least_files, 1):
        return CompactionResult()

    df = base_version.rows_by_file(
        _create_packing_session(warehouse.spark, merged_bytes)
    )
    df = df.where(col(FILE_BYTES) < small_bytes).drop(FILE_PATH, FILE_BYTES)
    min_bytes_by_folder = {
        folder: max(base_version.least_bytes[folder], small_bytes)
        for folder, small, *_ in file_stats
        if not small
    }
    staged = warehouse.stage(df, target)
    try:
        warehouse.inherit_loads(staged, base_version)
        n_new_files = staged.files(warehouse.spark).count()
        if (
            warehouse.current(target) != base_version
            or warehouse.parts(base_version) != base_parts
        ):
            raise LoadFailed(f"{target} was written to while its files were merged")
        warehouse.publish(
            replace(staged, kept=min_bytes_by_folder, changes=base_version.changes)
        )
    finally:
        warehouse.discard(staged)
    return CompactionResult(
        n_small_files,
        sum(n_bytes for _, small, _, n_bytes in file_stats if small),
        n_new_files,
    )


def _compact_partitions(
    warehouse: ParquetWarehouse,
    base_version: Version,
    small_bytes: int,
    merged_bytes: int,
    least_files: int,
) -> CompactionResult:
    fragmented = _find_fragmented_partitions(
        warehouse.spark, base_version, small_bytes, least_files
    )
    if not fragmented:
        return CompactionResult()

    session, (*data_fields, partition_field) = (
        _create_packing_session(warehouse.spark, merged_bytes),
        base_version.schema,
    )

    def read_partition(value: str | None, folder: str) -> DataFrame:
        df = session.read.schema(StructType(data_fields)).parquet(folder)
        return df.withColumn(
            partition_field.name, lit(value).cast(partition_field.dataType)
        )

    # Scan each partition separately: a bin that mixed partitions would be split again on write.
    scans = (
        read_partition(value, folder)
        for value, folder in base_version.partitions.items()
        if folder in fragmented
    )
    unchanged = {
        value: folder
        for value, folder in base_version.partitions.items()
        if folder not in fragmented
    }
    staged = warehouse.stage(
        union_all(scans), base_version.target, partition_field.name
    )
    try:
        n_new_files = staged.files(warehouse.spark).count() if staged.partitions else 0
        if warehouse.current(base_version.target) != base_version:
            raise LoadFailed(
                f"{base_version.target} was written to while its files were merged"
            )
        partitions = {**unchanged, **staged.partitions}
        warehouse.publish(
            replace(staged, partitions=partitions, changes=base_version.changes)
        )
    finally:
        warehouse.discard(staged)
    n_files, n_bytes = map(sum, zip(*fragmented.values()))
    return CompactionResult(n_files, n_bytes, n_new_files)


def _find_fragmented_partitions(
    spark: SparkSession, version: Version, small_bytes: int, least_files: int
) -> dict[str, tuple[int, int]]:
    """Return the file count and total bytes of each partition folder that needs compaction."""
    if not version.partitions:
        return {}
    small_file_size = when(col("bytes") < small_bytes, col("bytes"))
    is_fragmented = (count(small_file_size) >= least_files) & (
        F.sum(small_file_size) >= MIN_SMALL_FILE_RATIO * F.sum("bytes")
    )
    stats_df = (
        version.files(spark)
        .groupBy("folder")
        .agg(is_fragmented, count("*"), F.sum("bytes"))
    )
    return {
        folder: (n_files, size)
        for folder, fragmented, n_files, size in stats_df.collect()
        if fragmented
    }


def _create_packing_session(spark: SparkSession, bin_bytes: int) -> SparkSession:
    """Clone the session so scans bin-pack files by size only, leaving the caller's config intact."""
    # Unlike a new session, a clone also inherits configs that Spark doesn't allow setting at runtime.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", bin_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
