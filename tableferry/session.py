"""Spark session utilities for shared storage, checkpointing and concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tableferry.folders import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Catalog and schema lookups are short and I/O-bound, so they allow higher concurrency than loads.
MAX_CONCURRENT_LOOKUPS = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name its own,
    because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
    return sc.getCheckpointDir()


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    checkpoint_dir = shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def scratch_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy in the shared directory, and delete it on exit."""
    spark = df.sparkSession
    temp_dir = f"{shared_folder(spark)}/tableferry/scratch-{uuid4().hex}"
    try:
        df.write.parquet(temp_dir)
        yield spark.read.schema(df.schema).parquet(temp_dir)
    finally:
        HadoopFileSystem(spark, temp_dir).remove(temp_dir)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = MAX_CONCURRENT_LOOKUPS,
) -> list[Result]:
    """Apply ``func`` to up to ``limit`` items concurrently and return the results in input order.

    Each call submits its own Spark jobs under the caller's job group and tags. After an error
    or an interrupt, running calls finish, queued calls are skipped, and the error is re-raised.
    """
    aborted = Event()

    def run_item(item: Item) -> Result | None:
        if aborted.is_set():
            return None
        try:
            return func(item)
        except BaseException:
            aborted.set()
            raise

    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_item), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            aborted.set()
