"""Build SCD Type 2 validity intervals from the revisions collected across loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    greatest,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from tableferry.functions.frames import get_latest_records
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column

REVISIONS_PER_BLOCK = 10_000


def version_history(
    history_df: DataFrame,
    current_df: DataFrame,
    key: str,
    revision: str,
    changed_at: str,
    revisions_per_block: int = REVISIONS_PER_BLOCK,
) -> DataFrame:
    """Return one row per key and revision, with ``valid_from``, ``valid_to`` and ``is_current``.

    Both inputs must have the same columns; ``current_df`` takes precedence for revisions in both.
    ``valid_from`` is the running maximum of ``changed_at``, so it never decreases, even for
    backdated changes. A key's latest revision is current only if the key is in ``current_df``.

    To limit skew, no window spans all rows of a key. Revisions are bucketed into blocks, and
    values needed across blocks are computed from one summary row per block.
    """
    block = floor(column(revision) / revisions_per_block).alias("_block")
    combined_df = history_df.select("*", block, lit(False).alias("_live")).unionByName(
        current_df.select("*", block, lit(True).alias("_live"))
    )
    # Wrap in a struct to distinguish "no next revision" from "next revision has a null timestamp".
    change_time = struct(column(changed_at).alias("at"))

    def deduplicate_revisions(df: DataFrame) -> DataFrame:
        return get_latest_records(df, [key, revision], ["_live"])

    # Nearly all keys fit in block 0 and need no cross-block values.
    multi_block_keys = KeySet(
        combined_df.where(col("_block") != 0).select(column(key)).distinct()
    )
    block_summary_df = (
        deduplicate_revisions(multi_block_keys.keep(combined_df, key))
        .groupBy(column(key), "_block")
        .agg(
            F.max(column(changed_at)).alias("latest"),
            min_by(change_time, column(revision)).alias("opening"),
            bool_or("_live").alias("live"),
        )
    )
    block_window = Window.partitionBy(column(key)).orderBy("_block")
    preceding_blocks_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_boundaries_df = block_summary_df.select(
        column(key),
        "_block",
        F.max("latest").over(preceding_blocks_window).alias("_latest_before"),
        bool_or("live").over(preceding_blocks_window).alias("_live_before"),
        lead("opening").over(block_window).alias("_opening_after"),
    )

    revision_window = Window.partitionBy(column(key), "_block").orderBy(
        column(revision)
    )
    running_window = revision_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valid_from = greatest(
        F.max(column(changed_at)).over(running_window), "_latest_before"
    )
    next_change = coalesce(lead(change_time).over(revision_window), "_opening_after")
    valid_to = when(next_change.isNotNull(), greatest(valid_from, next_change["at"]))
    is_live = bool_or("_live").over(running_window) | coalesce(
        "_live_before", lit(False)
    )
    return (
        deduplicate_revisions(combined_df)
        .join(block_boundaries_df, [key, "_block"], "left")
        .select(
            *(column(name) for name in current_df.columns if name != changed_at),
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            (next_change.isNull() & is_live).alias("is_current"),
        )
    )
