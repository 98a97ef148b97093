"""Running metrics for monitoring a streaming load and reconciling it with the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.names import column
from tableferry.plans.specs import Target
from tableferry.sinks import ParquetWarehouse
from tableferry.streaming.batches import for_each_batch


def daily_progress(rows: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Compute the daily row count, key bounds and latest change time of a batch or source table."""
    return rows.groupBy(column(changed_at).cast("date").alias("load_day")).agg(
        count("*").alias("row_count"),
        F.min(column(key)).alias("first_id"),
        F.max(column(key)).alias("last_id"),
        F.max(column(changed_at)).alias("newest"),
    )


def progress_stream(
    stream_df: DataFrame,
    warehouse: ParquetWarehouse,
    target: Target,
    checkpoint: str,
    key: str,
    changed_at: str,
) -> DataStreamWriter:
    """Maintain a table of cumulative ``daily_progress`` metrics, updated after each micro-batch.

    The table itself holds the aggregation state, with one row per day. A Spark streaming
    aggregation would instead maintain and checkpoint a state store for every shuffle partition.
    """
    warehouse.create_if_missing(
        daily_progress(stream_df, key, changed_at).schema, target
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        combined_df = warehouse.read(target).unionByName(
            daily_progress(batch_df, key, changed_at)
        )
        totals_df = combined_df.groupBy("load_day").agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
            F.max("newest").alias("newest"),
        )
        warehouse.overwrite_once(totals_df, target, load_id)

    return for_each_batch(stream_df, write_batch, checkpoint)
