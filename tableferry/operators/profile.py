"""Column profiling to detect values lost or truncated during a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
)
from pyspark.sql.types import StructField

from tableferry.functions.frames import add_label_columns, create_local_df, union_all
from tableferry.functions.names import quoted, to_sql_literal
from tableferry.functions.rows import has_variable_width

# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15
# Per-task sketches are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 64


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table in a single pass, returning one row per column.

    ``row_count``, ``null_count`` and ``max_bytes`` (for string and binary columns) are exact, and
    ``approx_distinct`` estimates the number of distinct non-null values.
    """
    partial_df = union_all(
        add_label_columns(_partial_profiles(df), table_name=table)
        for table, df in tables.items()
    )
    # Add zero-count rows so that the columns of empty tables still appear in the result.
    zero_counts_df = create_local_df(
        partial_df.sparkSession,
        [(table, name, 0, 0) for table, df in tables.items() for name in df.columns],
        "table_name string, column_name string, row_count bigint, value_count bigint",
    )
    return (
        partial_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(col("row_count") - col("value_count")).alias("null_count"),
            F.max("max_bytes").alias("max_bytes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def _partial_profiles(df: DataFrame) -> DataFrame:
    profiles = expr(f"array({', '.join(map(_build_profile_expr, df.schema))})")
    grouped_df = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        profiles.alias("entries")
    )
    return grouped_df.select(inline("entries"))


def _build_profile_expr(field: StructField) -> str:
    name = quoted(field.name)
    max_bytes_expr = (
        f"max(octet_length({name}))" if has_variable_width(field) else "NULL"
    )
    # Hash the values first, because HLL sketches support few types and ignore empty strings.
    hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}))"
    return (
        f"struct({to_sql_literal(field.name)} AS column_name, count(*) AS row_count, "
        f"count({name}) AS value_count, CAST({max_bytes_expr} AS BIGINT) AS max_bytes, "
        f"hll_sketch_agg({hash_expr}, {SKETCH_BITS}) AS sketch)"
    )
