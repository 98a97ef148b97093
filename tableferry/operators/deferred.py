"""Merge-on-read updates, which defer the table rewrite so write cost scales with the change.

Each batch of changed rows and tombstones is stored alongside the table and applied at read time by
the table's view. Once the batches exceed a fraction of the table's size, they are compacted into
its base files. This keeps write amplification low for a stream of small batches.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from tableferry.functions.frames import get_latest_records
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column
from tableferry.plans.specs import Target
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse, Version
from tableferry.sinks.months import gathered
from tableferry.sinks.parquet import LOAD_PREFIX
from tableferry.sinks.version import BATCH_NO, IS_DELETED


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds for compacting deferred changes, which add a join to every read until applied.

    Changes are applied to the base files once they exceed ``max_share`` of the table's size.
    Below that, batches are merged into one when there are more than ``max_batches``.
    """

    max_share: float = 0.25
    max_batches: int = 64


class EmptyBatchError(Exception):
    """A change batch was found to be empty during the write, so nothing was published."""


def with_change_validation(warehouse: ParquetWarehouse, key: str) -> ParquetWarehouse:
    """Wrap the warehouse to reject writes that are empty or contain a null ``key``.

    Row counts are observed during the write, so validation needs no extra scan.
    """

    def write_and_validate(
        df: DataFrame, folder: str, write: Callable[[DataFrame], None]
    ) -> None:
        observation = Observation()
        write(
            df.observe(
                observation, count("*").alias("rows"), count(column(key)).alias("keys")
            )
        )
        counts = observation.get
        if counts["keys"] < counts["rows"]:
            raise ValueError(f"a change has no {key}, so it can't be matched")
        if not counts["rows"]:
            raise EmptyBatchError

    return warehouse.guarded(write_and_validate)


def defer_changes(
    warehouse: ParquetWarehouse,
    base_version: Version,
    changes_df: DataFrame,
    key: str,
    policy: CompactionPolicy,
) -> None:
    """Publish a change batch, then compact if a policy threshold is exceeded.

    ``changes_df`` must have one row per key and an ``IS_DELETED`` column. It is evaluated once and
    written directly to a batch alongside the current version. Raises ``EmptyBatchError`` if empty.
    """
    version = with_change_validation(warehouse, key).add_changes(
        changes_df, base_version, key
    )
    change_bytes = warehouse.folders.size(version.changes.folder)
    if change_bytes > policy.max_share * _stored_bytes(warehouse, version):
        apply_deferred_changes(warehouse, version.target)
    elif len(warehouse.parts(version.change_batches)) > policy.max_batches:
        _merge_batches(warehouse, version)


def apply_deferred_changes(warehouse: ParquetWarehouse, target: Target) -> None:
    """Compact any deferred changes into the table's base files. Query results are unchanged."""
    if warehouse.has_changes(target):
        version = warehouse.current(target)
        with _materialize_latest_changes(warehouse, version) as changes_df:
            rewrite_with_changes(warehouse, version, changes_df, version.changes.key)


def rewrite_with_changes(
    warehouse: ParquetWarehouse, version: Version, changes_df: DataFrame, key: str
) -> None:
    """Apply materialized changes, one per key, to the base files of the published version.

    For a partitioned table, only partitions that contain or receive a changed key are rewritten.
    Unchanged rows are copied to the new files without a shuffle.
    """
    target = version.target
    partition_col = version.partition_column
    upserts_df = changes_df.where(~col(IS_DELETED)).drop(IS_DELETED)
    if not warehouse.has_files(version):
        output_df = (
            gathered(upserts_df, partition_col, [key]) if partition_col else upserts_df
        )
        warehouse.overwrite(output_df, target, partition_col)
        return

    base_df = warehouse.read_unchanged(version)
    changed_keys = KeySet(changes_df.select(column(key)))
    if partition_col is None:
        warehouse.overwrite(
            changed_keys.drop(base_df, key, is_unique=True).unionByName(upserts_df),
            target,
        )
        return

    # Partitions that receive upserts are rewritten anyway, so scan only the rest for changed keys.
    affected_partitions = _distinct_partition_values(upserts_df, partition_col)
    if other_partitions := version.partitions.keys() - affected_partitions:
        stale_df = changed_keys.keep(
            base_df.where(_partition_filter(partition_col, other_partitions)),
            key,
            is_unique=True,
        )
        affected_partitions |= _distinct_partition_values(stale_df, partition_col)
    unchanged_df = changed_keys.drop(
        base_df.where(_partition_filter(partition_col, affected_partitions)),
        key,
        is_unique=True,
    )
    output_df = unchanged_df.unionByName(gathered(upserts_df, partition_col, [key]))
    warehouse.replace_partitions(
        warehouse.stage(output_df, target, partition_col), affected_partitions
    )


def _distinct_partition_values(df: DataFrame, partition_col: str) -> set[str | None]:
    return {
        value
        for (value,) in df.select(column(partition_col).cast("string"))
        .distinct()
        .collect()
    }


def _partition_filter(partition_col: str, values: set[str | None]) -> Column:
    value = column(partition_col).cast("string")
    return value.isin(values) | (value.isNull() & lit(None in values))


def _materialize_latest_changes(
    warehouse: ParquetWarehouse, version: Version
) -> AbstractContextManager[DataFrame]:
    """Materialize the latest change per key. A single batch is already deduplicated on disk."""
    if len(warehouse.parts(version.change_batches)) == 1:
        return nullcontext(
            warehouse.read_version(version.change_batches).drop(BATCH_NO)
        )
    return warehouse.working_copy(
        _get_latest_changes(warehouse, version), version.target
    )


def _get_latest_changes(warehouse: ParquetWarehouse, version: Version) -> DataFrame:
    batches_df = warehouse.read_version(version.change_batches)
    return get_latest_records(batches_df, [version.changes.key], [BATCH_NO]).drop(
        BATCH_NO
    )


def _merge_batches(warehouse: ParquetWarehouse, version: Version) -> None:
    changes_df = _get_latest_changes(warehouse, version).withColumn(BATCH_NO, lit(0))
    staged = warehouse.stage(changes_df, version.target)
    merged = warehouse.combine(
        version.target, staged.schema, {f"{LOAD_PREFIX}0": staged.folder}
    )
    warehouse.publish(
        replace(version, changes=replace(version.changes, folder=merged.folder))
    )


def _stored_bytes(warehouse: ParquetWarehouse, version: Version) -> int:
    folders = (
        version.partitions.values() if version.partition_column else version.least_bytes
    )
    return sum(run_concurrently(warehouse.spark, warehouse.folders.size, folders))
