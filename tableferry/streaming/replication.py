"""Change data capture (CDC) replication to keep a fully loaded table in sync with its source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.frames import get_latest_records
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column
from tableferry.operators.change_log import DELETE, LogColumns
from tableferry.operators.deferred import CompactionPolicy
from tableferry.operators.merge import replace_keys
from tableferry.plans.specs import Target
from tableferry.sinks import ByMonth, ParquetWarehouse
from tableferry.streaming.batches import for_each_batch


def replicate_stream(
    stream_df: DataFrame,
    warehouse: ParquetWarehouse,
    target: Target,
    checkpoint: str,
    key: str,
    log_columns: LogColumns = LogColumns(),
    layout: ByMonth | None = None,
    compaction: CompactionPolicy | None = CompactionPolicy(),
) -> DataStreamWriter:
    """Apply a CDC stream of full row images, tolerating duplicate and out-of-order events.

    The latest change for each key is applied: ``delete`` removes the row, and any other operation
    upserts it. Deleted rows are never visible to readers. The ``get_offsets_target(target)`` table
    records the key and offset of every applied change, which prevents late events from restoring
    deleted rows. Each batch writes only its own rows until the ``compaction`` policy triggers a
    rewrite. With a ``layout``, only the affected monthly partitions are rewritten.

    Each batch updates the target before the offsets table. If the query stops between the two
    writes, the replay reapplies the same changes idempotently.
    """
    offsets_target = get_offsets_target(target)
    offset_cols = [column(name) for name in (key, *log_columns.order)]
    warehouse.create_if_missing(stream_df.select(*offset_cols).schema, offsets_target)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        combined_df = batch_df.withColumn("_applied", lit(False))
        offsets_snapshot = warehouse.current(offsets_target)
        if offsets_snapshot.changes or warehouse.has_files(offsets_snapshot):
            applied_df = KeySet(batch_df.select(column(key))).narrow(
                warehouse.read(offsets_target), key
            )
            combined_df = combined_df.unionByName(
                applied_df.withColumn("_applied", lit(True)), allowMissingColumns=True
            )
        # A single aggregation finds each key's latest change and whether an equal or later
        # offset has already been applied.
        latest_df = get_latest_records(
            combined_df, [key], [*log_columns.order, "_applied"]
        )
        latest_df = latest_df.where(~col("_applied")).drop("_applied")
        with warehouse.working_copy(latest_df, target) as changes_df:
            deletes_df = changes_df.where(log_columns.is_a(DELETE)).select(column(key))
            upserts_df = log_columns.rows_left_by(changes_df)
            replace_keys(
                warehouse,
                target,
                deletes_df,
                upserts_df,
                key,
                layout,
                compaction,
                is_unique=True,
            )
            warehouse.append(changes_df.select(*offset_cols), offsets_target, load_id)

    return for_each_batch(stream_df, write_batch, checkpoint)


def get_offsets_target(target: Target) -> Target:
    """Return the table in the separate ``ops`` schema that tracks a target's applied offsets."""
    return Target("ops", f"{target.schema}_{target.table}_applied", target.catalog)
