"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from tableferry.functions.joins import BROADCAST_BYTES
from tableferry.functions.names import column
from tableferry.session import shared_folder

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ID_ENTRY_BYTES = 32
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = Lock()


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def to_utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions across lambda functions, so an array indexed
    inside one would otherwise be rebuilt for every element.
    """
    return transform(array(value), body)[0]


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct, so added working columns cannot collide."""
    aliased_columns = (value.alias(name) for name, value in working_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_rows``, then add or replace ``new_columns``."""
    temp_column = _unique_column_name(
        [*rows.schema["row"].dataType.names, *new_columns]
    )
    values = struct(*(value.alias(name) for name, value in new_columns.items()))
    rows = rows.select("row.*", values.alias(temp_column))
    return rows.withColumns(
        {name: col(temp_column)[name] for name in new_columns}
    ).drop(temp_column)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it survives executor loss.

    Upstream shuffle files are cleaned up immediately, since retries no longer need them.
    """
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    # A DataFrame captures this setting at creation, so the session only needs it briefly.
    with _SETTINGS_LOCK, _temporary_conf(spark, SHUFFLE_CLEANUP_KEY, "true"):
        rows = rows.select("*")
    return rows.checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{shared_folder(spark)}/tableferry/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing to Parquet in the shared folder and reading the result back.

    Iterative joins must use this instead of a checkpoint. A checkpoint inherits Spark's size
    estimate, and each join multiplies the estimates, so their digit count grows exponentially
    until query planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    folder = create_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def broadcast_if_small(
    rows: DataFrame, n_bytes: int, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size ``n_bytes`` is at most ``max_bytes``."""
    return broadcast(rows) if n_bytes <= max_bytes else rows


def exclude_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Anti-join against single-column ``ids``, broadcasting it when small to avoid a shuffle."""
    join_key = _unique_column_name(rows.columns)
    ids = checkpoint_df(ids.toDF(join_key))
    ids = broadcast_if_small(ids, ids.count() * ID_ENTRY_BYTES)
    return rows.join(ids, column(id_column).eqNullSafe(col(join_key)), "left_anti")


def _unique_column_name(existing_names: list[str]) -> str:
    return "_" * (max(map(len, existing_names), default=0) + 1)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)
