"""Incremental loads that derive their progress from the target table instead of saved state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
)

from tableferry.functions.joins import KeySet
from tableferry.functions.names import column
from tableferry.operators.load import open_table, read_table
from tableferry.operators.merge import create_for_upserts, replace_keys, upsert
from tableferry.plans.ranges import KeyRange, as_key
from tableferry.plans.specs import LoadSpec, Target
from tableferry.plans.splits import rows_per_range
from tableferry.sinks import ByMonth, ParquetWarehouse, Warehouse
from tableferry.sources import Source
from tableferry.sources.dialects import SPARK


def get_high_watermark(
    warehouse: Warehouse, target: Target, column_name: str
) -> object:
    """Return the column's maximum value, or None if the target is missing or has no values."""
    if not warehouse.exists(target):
        return None
    watermark_df = warehouse.read(target).agg(F.max(column(column_name)))
    return as_key(watermark_df.schema[0], watermark_df.collect()[0][0])


def append_new_keys(
    source: Source, warehouse: Warehouse, spec: LoadSpec, key: str
) -> None:
    """Append source rows whose monotonically increasing key exceeds the target's high watermark.

    The watermark filter is pushed down to the source, so a partitioned read splits only the new
    keys. Updates and deletes at or below the watermark are not detected.
    """
    table = open_table(source, spec)
    watermark = get_high_watermark(warehouse, spec.target, key)
    if watermark is None:
        warehouse.append(read_table(table, spec), spec.target)
        return
    key_name = table.field(key).name
    source_df = read_table(table.within([KeyRange(key_name, start=watermark)]), spec)
    # The range start is inclusive, but the row at the watermark is already loaded.
    warehouse.append(
        source_df.where(f"{SPARK.quote(key_name)} > {SPARK.literal(watermark)}"),
        spec.target,
    )


def append_missing_keys(
    source: Source, warehouse: ParquetWarehouse, spec: LoadSpec, key: str
) -> None:
    """Append source rows whose unique key is missing from the target, even below the watermark.

    This backfills gaps from skipped runs or late commits, which a watermark-based load never
    revisits. All source keys are read, but full rows are fetched only from ranges with gaps.
    """
    table = open_table(source, spec)
    ranges = table.equal_ranges(key, spec.num_partitions or 1)
    warehouse.create_if_missing(read_table(table, spec, ranges).schema, spec.target)
    target_keys_df = warehouse.read(spec.target).select(column(key)).distinct()
    unmatched_df = (
        table.read(ranges, spec.fetchsize)
        .select(column(key))
        .join(target_keys_df, key, "left_anti")
    )
    with warehouse.working_copy(unmatched_df, spec.target) as missing_keys_df:
        if gap_ranges := list(rows_per_range(missing_keys_df, key, ranges)):
            inserts_df = KeySet(missing_keys_df).keep(
                read_table(table, spec, gap_ranges), key, is_unique=True
            )
            warehouse.append(inserts_df, spec.target)


def merge_recent_changes(
    source: Source,
    warehouse: ParquetWarehouse,
    spec: LoadSpec,
    key: str,
    changed_at: str,
    lookback: timedelta,
    layout: ByMonth | None = None,
) -> None:
    """Upsert source rows changed since the target's high watermark minus ``lookback``.

    The lookback window catches late-committed or backdated changes; use ``audit_lookback`` to
    size it. Deletes are not detected. A missing or empty target gets a full load.
    """
    table = open_table(source, spec)
    watermark = get_high_watermark(warehouse, spec.target, changed_at)
    if watermark is not None:
        table = table.within(
            [KeyRange(table.field(changed_at).name, start=watermark - lookback)]
        )
    upsert(warehouse, spec.target, read_table(table, spec), key, layout)


def sync_by_revision(
    source: Source,
    warehouse: ParquetWarehouse,
    spec: LoadSpec,
    key: str,
    revision: str,
    layout: ByMonth | None = None,
) -> None:
    """Sync inserts, updates and deletes using a revision column that increases on every change.

    Unlike a timestamp-based merge, this detects every change regardless of its timestamp. All
    source keys and revisions are read, but full rows are fetched only from ranges that differ.
    """
    table = open_table(source, spec)
    ranges = table.equal_ranges(key, spec.num_partitions or 1)
    source_df = read_table(table, spec, ranges)
    create_for_upserts(warehouse, spec.target, source_df, layout)

    def select_revisions(df: DataFrame, alias: str) -> DataFrame:
        return df.select(column(key), struct(column(revision)).alias(alias))

    joined_df = select_revisions(source_df, "live").join(
        select_revisions(warehouse.read(spec.target), "held"), key, "full"
    )
    mismatched_df = joined_df.where(~col("live").eqNullSafe(col("held"))).select(
        column(key)
    )
    with warehouse.working_copy(mismatched_df, spec.target) as changed_keys_df:
        if changed_ranges := list(rows_per_range(changed_keys_df, key, ranges)):
            upserts_df = KeySet(changed_keys_df).keep(
                read_table(table, spec, changed_ranges), key, is_unique=True
            )
            replace_keys(
                warehouse, spec.target, changed_keys_df, upserts_df, key, layout
            )


def audit_lookback(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    revision: str,
    changed_at: str,
    lookback_days: Sequence[int],
) -> DataFrame:
    """Count the rows a timestamp-based merge would fetch and miss for each lookback window.

    A source row is pending if its key is missing from ``target_df`` or the latest revision there
    differs. Returns ``lookback_days``, ``fetched_rows``, ``pending_rows`` and ``missed_rows``. All
    lookback windows are evaluated in a single pass.
    """
    target_revisions_df = target_df.groupBy(column(key)).agg(
        F.max(column(revision)).alias("_held_revision"),
        max_by(column(changed_at), column(revision)).alias("_held_at"),
    )
    comparison_df = source_df.join(target_revisions_df, key, "left").select(
        coalesce(column(revision) != col("_held_revision"), lit(True)).alias("pending"),
        column(changed_at).alias("changed_at"),
        target_revisions_df.agg(F.max("_held_at")).scalar().alias("mark"),
    )

    def build_counts(days: int) -> Column:
        in_window = col("changed_at") >= col("mark") - lit(timedelta(days=days))
        is_fetched = col("mark").isNull() | coalesce(in_window, lit(False))
        return struct(
            lit(days).alias("lookback_days"),
            count_if(is_fetched).alias("fetched_rows"),
            count_if("pending").alias("pending_rows"),
            count_if(col("pending") & ~is_fetched).alias("missed_rows"),
        )

    counts_df = comparison_df.agg(
        array(*map(build_counts, lookback_days)).alias("counts")
    )
    return counts_df.select(inline("counts"))
