"""Helpers for reading extracts as a stream and processing its micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def read_extracts(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None], checkpoint: str
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and a unique load ID that is stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with each new checkpoint, so include the query ID for uniqueness.
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id.replace('-', '')}_{batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
