"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.functions.names import column


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small report or config DataFrame via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def add_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify each row's origin after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined map-side and
    each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*map(column, value_columns)), struct(*map(column, order_by)))
    latest_df = df.groupBy(*map(column, keys)).agg(latest.alias("_newest"))
    return latest_df.select(*map(column, keys), "_newest.*").select(
        *map(column, df.columns)
    )
