"""Replay and audit a full-row change data capture (CDC) log against its initial snapshot."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
)

from tableferry.functions.frames import get_latest_records
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column, quoted
from tableferry.sources.dialects import SPARK

INSERT, DELETE = "insert", "delete"


@dataclass(frozen=True)
class LogColumns:
    """Names of the CDC metadata columns. Changes are ordered by ``time``, then ``number``."""

    time: str = "committed_at"
    number: str = "change_id"
    operation: str = "operation"

    @property
    def order(self) -> tuple[str, str]:
        return self.time, self.number

    def is_a(self, operation: str) -> Column:
        return column(self.operation).eqNullSafe(operation)

    def rows_left_by(self, changes_df: DataFrame) -> DataFrame:
        """Filter out deletes and drop the CDC metadata columns."""
        return changes_df.where(~self.is_a(DELETE)).drop(self.operation, *self.order)


def rows_as_of(
    snapshot_df: DataFrame,
    log_df: DataFrame,
    key: str,
    as_of: datetime,
    columns: LogColumns = LogColumns(),
) -> DataFrame:
    """Return the table state after applying all changes committed at or before ``as_of``.

    Changes in a transaction share a commit time, so tables read as of the same time are mutually
    consistent. The snapshot is not shuffled as long as the changed keys can be broadcast.
    """
    committed_df = log_df.where(f"{quoted(columns.time)} <= {SPARK.literal(as_of)}")
    unchanged_df = KeySet(committed_df.select(column(key))).drop(snapshot_df, key)
    return unchanged_df.unionByName(
        columns.rows_left_by(get_latest_records(committed_df, [key], columns.order))
    )


def audit_change_log(
    snapshot_df: DataFrame,
    log_df: DataFrame,
    key: str,
    columns: LogColumns = LogColumns(),
) -> DataFrame:
    """Return a one-row summary of whether a change log is consistent with its snapshot.

    Besides ``changes`` and ``changed_keys``, it reports two indicators of missing changes.
    ``bad_starts`` counts keys whose first change inserts a row already in the snapshot, or updates
    or deletes one that is not. ``unbalanced_keys`` counts keys whose snapshot state plus inserts
    and deletes does not match the state after their last change. The log is aggregated before the
    join, so frequently changed keys do not cause skew.
    """
    sort_key = struct(*map(column, columns.order))
    is_insert = columns.is_a(INSERT)
    is_delete = columns.is_a(DELETE)
    key_stats_df = log_df.groupBy(column(key)).agg(
        count("*").alias("changes"),
        (count_if(is_insert) - count_if(is_delete)).alias("balance"),
        min_by(is_insert, sort_key).alias("starts_new"),
        max_by(~is_delete, sort_key).alias("ends_present"),
    )
    snapshot_keys_df = snapshot_df.select(column(key), lit(True).alias("held"))
    in_snapshot = isnotnull("held")
    is_balanced = in_snapshot.cast("int") + col("balance") == col("ends_present").cast(
        "int"
    )
    return key_stats_df.join(snapshot_keys_df, key, "left").agg(
        coalesce(F.sum("changes"), lit(0)).alias("changes"),
        count("*").alias("changed_keys"),
        count_if(col("starts_new") == in_snapshot).alias("bad_starts"),
        count_if(~is_balanced).alias("unbalanced_keys"),
    )
