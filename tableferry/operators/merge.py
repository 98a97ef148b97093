"""Key-based merge operations. Each operation publishes its result atomically."""

from collections.abc import Sequence
from contextlib import ExitStack, suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tableferry.functions.frames import get_latest_records
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column
from tableferry.operators.deferred import (
    CompactionPolicy,
    EmptyBatchError,
    with_change_validation,
    defer_changes,
    apply_deferred_changes,
    rewrite_with_changes,
)
from tableferry.plans.specs import Target
from tableferry.sinks import ByMonth, ParquetWarehouse, Warehouse
from tableferry.sinks.schemas import conform_to_schema
from tableferry.sinks.version import IS_DELETED

# Tiebreaker ranks: among rows with the same key and revision, the highest rank is kept.
YIELDING, STORED, DELETING, WINNING = range(4)


def create_for_upserts(
    warehouse: ParquetWarehouse,
    target: Target,
    changes: DataFrame,
    layout: ByMonth | None = None,
    tiebreaker_column: str | None = None,
) -> None:
    """Create an empty target table for batch or streaming ``changes`` if it doesn't exist."""
    df = changes.drop(tiebreaker_column) if tiebreaker_column else changes
    if layout:
        warehouse.create_if_missing(layout.add_to(df).schema, target, layout.name)
    else:
        warehouse.create_if_missing(df.schema, target)


def upsert(
    warehouse: ParquetWarehouse,
    target: Target,
    changes: DataFrame,
    key: str,
    layout: ByMonth | None = None,
    revision: str | None = None,
    tiebreaker_column: str | None = None,
    folding: CompactionPolicy | None = None,
) -> None:
    """Insert rows with new keys and fully replace rows with existing keys.

    ``changes`` is evaluated once. Without ``revision``, a change always replaces the existing row.
    With it, the highest revision per key is kept. Ties keep the existing row unless the boolean
    ``tiebreaker_column`` is true. That column is not written to the target.

    With a ``layout``, only the monthly partitions that contain or receive a changed key are
    rewritten. Finding them reads only the target's keys, and other partitions keep their files.
    With a compaction policy (``folding``), the rewrite is deferred until enough changes have
    accumulated; see ``operators.deferred``.
    """
    create_for_upserts(warehouse, target, changes, layout, tiebreaker_column)
    wins_ties = (
        column(tiebreaker_column) if tiebreaker_column else lit(revision is None)
    )
    ranked_df = changes.withColumn(
        "_rank", when(wins_ties, WINNING).otherwise(YIELDING)
    )
    if tiebreaker_column:
        ranked_df = ranked_df.drop(tiebreaker_column)
    _merge(warehouse, target, ranked_df, key, layout, folding, revision)


def replace_keys(
    warehouse: ParquetWarehouse,
    target: Target,
    keys: DataFrame,
    df: DataFrame,
    key: str,
    layout: ByMonth | None = None,
    folding: CompactionPolicy | None = None,
    is_unique: bool = False,
) -> None:
    """Upsert ``df`` and delete any key in the single-column ``keys`` that has no row in ``df``.

    Set ``is_unique`` to skip deduplication if each key appears only once across both inputs.
    """
    create_for_upserts(warehouse, target, df, layout)
    deletes_df = keys.toDF(key).withColumn("_rank", lit(DELETING))
    ranked_df = df.withColumn("_rank", lit(WINNING))
    ranked_df = ranked_df.unionByName(deletes_df, allowMissingColumns=True)
    _merge(warehouse, target, ranked_df, key, layout, folding, is_unique=is_unique)


def _merge(
    warehouse: ParquetWarehouse,
    target: Target,
    ranked_df: DataFrame,
    key: str,
    layout: ByMonth | None,
    folding: CompactionPolicy | None,
    revision: str | None = None,
    is_unique: bool = False,
) -> None:
    if folding is None:
        apply_deferred_changes(warehouse, target)
    version = warehouse.current(target)
    target_df = warehouse.read(target).withColumn("_rank", lit(STORED))
    schema = (target_df.drop(layout.name) if layout else target_df).schema
    with ExitStack() as stack, suppress(EmptyBatchError):
        batch_df, order_by = conform_to_schema(ranked_df, schema), (
            [revision, "_rank"] if revision else ["_rank"]
        )
        if revision and (version.changes or warehouse.has_files(version)):
            batch_df = stack.enter_context(warehouse.working_copy(batch_df, target))
            # Read only the target's key and revision columns to identify stale changes.
            existing_df = target_df.select(*map(column, [key, *order_by]))
            existing_df = KeySet(batch_df.select(column(key))).narrow(existing_df, key)
            batch_df = batch_df.unionByName(existing_df, allowMissingColumns=True)
        latest_df = (
            batch_df if is_unique else get_latest_records(batch_df, [key], order_by)
        )
        accepted_df = latest_df.where(col("_rank") != STORED)
        changes = accepted_df.withColumn(IS_DELETED, col("_rank") == DELETING).drop(
            "_rank"
        )
        changes = layout.add_to(changes) if layout else changes
        if folding:
            defer_changes(warehouse, version, changes, key, folding)
        else:
            with with_change_validation(warehouse, key).working_copy(
                changes, target
            ) as validated_df:
                rewrite_with_changes(warehouse, version, validated_df, key)


def mirror_with_soft_deletes(
    warehouse: ParquetWarehouse,
    target: Target,
    df: DataFrame,
    key: str,
    flag_column: str = "is_deleted",
) -> None:
    """Sync the target to ``df``, soft-deleting rows missing from it by setting ``flag_column``.

    The source is read once and written without a shuffle. Deleted rows are found by comparing
    keys only, then staged separately and published together with the new files.
    """
    df = df.withColumn(flag_column, lit(False))
    warehouse.create_if_missing(df.schema, target)
    target_df = warehouse.read(target)
    active_version = warehouse.stage(conform_to_schema(df, target_df.schema), target)
    try:
        missing_keys = target_df.select(column(key)).join(
            warehouse.read_version(active_version), key, "left_anti"
        )
        with warehouse.working_copy(missing_keys, target) as deleted_keys:
            deleted_df = KeySet(deleted_keys).keep(target_df, key, is_unique=True)
            deleted_version = warehouse.stage(
                deleted_df.withColumn(flag_column, lit(True)), target
            )
        parts = {"live": active_version.folder, "deleted": deleted_version.folder}
        warehouse.publish(warehouse.combine(target, target_df.schema, parts))
    finally:
        warehouse.discard(active_version)


def compact_revisions(
    warehouse: Warehouse, target: Target, keys: Sequence[str], revision: str
) -> None:
    """Deduplicate an append-loaded table in place, keeping the highest revision per key."""
    warehouse.overwrite(
        get_latest_records(warehouse.read(target), keys, [revision]), target
    )
