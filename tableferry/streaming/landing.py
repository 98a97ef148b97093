"""Streaming writers that append, deduplicate or upsert into a catalog table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.frames import get_latest_records
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column
from tableferry.operators.deferred import CompactionPolicy
from tableferry.operators.merge import create_for_upserts, upsert
from tableferry.plans.specs import Target
from tableferry.sinks import ByMonth, ParquetWarehouse
from tableferry.streaming.batches import for_each_batch


def append_stream(
    stream_df: DataFrame, warehouse: ParquetWarehouse, target: Target, checkpoint: str
) -> DataStreamWriter:
    """Append every row exactly once, using each batch's load ID to make replays idempotent."""
    warehouse.create_if_missing(stream_df.schema, target)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(batch_df, target, load_id)

    return for_each_batch(stream_df, write_batch, checkpoint)


def append_unseen_stream(
    stream_df: DataFrame,
    warehouse: ParquetWarehouse,
    target: Target,
    checkpoint: str,
    keys: Sequence[str],
) -> DataStreamWriter:
    """Append only rows whose ``keys`` are not already in the target, regardless of age.

    Rows are deduplicated against the target itself, so no streaming state accumulates and rows
    from other loads are also considered. Only the target's key columns are read, and the scan is
    pruned using the batch's values for the first key, which must be non-null.
    """
    warehouse.create_if_missing(stream_df.schema, target)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        target_keys_df = warehouse.read(target).select(*map(column, keys))
        existing_keys_df = KeySet(batch_df.select(column(keys[0]))).narrow(
            target_keys_df, keys[0]
        )
        # A single aggregation deduplicates both within the batch and against the target.
        combined_df = batch_df.withColumn("_landed", lit(False)).unionByName(
            existing_keys_df.withColumn("_landed", lit(True)), allowMissingColumns=True
        )
        new_df = (
            get_latest_records(combined_df, keys, ["_landed"])
            .where(~col("_landed"))
            .drop("_landed")
        )
        warehouse.append(new_df, target, load_id)

    return for_each_batch(stream_df, write_batch, checkpoint)


def upsert_stream(
    stream_df: DataFrame,
    warehouse: ParquetWarehouse,
    target: Target,
    checkpoint: str,
    key: str,
    revision: str,
    wins_ties: str | None = None,
    layout: ByMonth | None = None,
    folding: CompactionPolicy | None = CompactionPolicy(),
) -> DataStreamWriter:
    """Upsert the highest revision of each key, tolerating duplicate and out-of-order records.

    ``wins_ties`` names a boolean column that lets a row replace one with the same revision; the
    column is not persisted. Each batch writes only its inserted and updated rows until the
    ``folding`` policy triggers compaction. With a ``layout``, compaction rewrites only the
    affected monthly partitions.
    """
    create_for_upserts(warehouse, target, stream_df, layout, wins_ties)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        upsert(warehouse, target, batch_df, key, layout, revision, wins_ties, folding)

    return for_each_batch(stream_df, write_batch, checkpoint)
