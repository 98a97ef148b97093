"""Measure skew and plan range splits from the distribution of a key column.

The largest range determines the duration of a parallel read. Every function here reads only the
key columns and pre-aggregates within each task, so shuffle size is independent of key cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from tableferry.functions.frames import create_local_df
from tableferry.functions.names import column
from tableferry.plans.ranges import KeyRange, as_key, integer_cuts
from tableferry.sources.dialects import SPARK

# Sketch sizes that keep the quantile rank error within about 0.1%.
KLL_SIZE = 4096
PERCENTILE_ACCURACY = 10_000
# Per-task sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 64


def range_number(column_name: str, boundaries: Sequence) -> Column:
    """Return the range index: the number of ascending boundaries <= the value, or 0 for null.

    The expression is a binary search, so each row needs only a few comparisons even with many
    ranges, and 64-bit keys are never cast or subtracted.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{SPARK.quote(column_name)} >= {SPARK.literal(boundaries[mid])}"
        return f"IF({condition}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return expr(build_search_sql(0, len(boundaries)))


def rows_per_range(
    df: DataFrame, key_col: str, ranges: Sequence[KeyRange]
) -> dict[KeyRange, int]:
    """Return the row count of each non-empty range in a complete split, in ascending key order."""
    range_no = range_number(key_col, [key_range.start for key_range in ranges[1:]])
    counts = df.select(range_no.alias("range_no")).groupBy("range_no").count().collect()
    return {ranges[index]: count for index, count in sorted(counts)}


def equal_width_counts(
    df: DataFrame, table_name: str, columns: Sequence[str], num_ranges: int
) -> DataFrame:
    """Count the rows in ``num_ranges`` equal-width ranges for each given integer column.

    Returns ``table_name``, ``column_name``, ``range_no``, ``row_count`` and ``null_rows``, empty
    ranges included. Nulls are assigned to range 0, as they are during a load.
    """
    bounds = df.select(
        *(array(F.min(column(c)), F.max(column(c))) for c in columns)
    ).collect()
    range_structs = [
        struct(
            lit(name).alias("column_name"),
            range_number(
                name, [] if lo is None else integer_cuts(lo, hi, num_ranges)
            ).alias("range_no"),
            lit(1).cast("bigint").alias("row_count"),
            column(name).isNull().cast("bigint").alias("null_rows"),
        )
        for name, (lo, hi) in zip(columns, bounds[0])
    ]
    empty_ranges_df = create_local_df(
        df.sparkSession,
        [(name, index, 0, 0) for name in columns for index in range(num_ranges)],
        "column_name string, range_no int, row_count bigint, null_rows bigint",
    )
    return (
        df.select(inline(array(*range_structs)))
        .unionByName(empty_ranges_df)
        .groupBy(lit(table_name).alias("table_name"), "column_name", "range_no")
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("null_rows").alias("null_rows")
        )
    )


def with_load_factor(counts_df: DataFrame) -> DataFrame:
    """Add ``load_factor`` to ``equal_width_counts`` output, where 1 is an average-sized range."""
    window = Window.partitionBy("table_name", "column_name")
    num_ranges = F.count("*").over(window)
    total_rows = F.sum("row_count").over(window)
    return counts_df.withColumn(
        "load_factor", try_divide(col("row_count") * num_ranges, total_rows)
    )


def rank_columns(counts_df: DataFrame) -> DataFrame:
    """Rank each table's columns in ``equal_width_counts`` output by their largest range.

    The column with ``choice_no`` 1 is the least skewed and gives the fastest parallel read.
    """
    summary_df = counts_df.groupBy("table_name", "column_name").agg(
        F.sum("null_rows").alias("null_rows"),
        count_if(col("row_count") > 0).cast("int").alias("used_ranges"),
        F.max("row_count").alias("largest_range_rows"),
    )
    window = Window.partitionBy("table_name").orderBy(
        "largest_range_rows", "column_name"
    )
    return summary_df.withColumn("choice_no", row_number().over(window))


def balanced_cuts(df: DataFrame, key_col: str, num_ranges: int) -> list:
    """Compute ascending boundaries for ``num_ranges`` ranges of similar row count in one pass.

    A boundary repeats when a single key value has more rows than one range should hold.
    """
    if num_ranges == 1:
        return []
    ranks = [index / num_ranges for index in range(1, num_ranges)]
    keys_df = df.select(column(key_col).alias("key")).where(col("key").isNotNull())
    field = keys_df.schema["key"]
    if not isinstance(field.dataType, IntegralType):
        boundaries = keys_df.agg(
            percentile_approx("key", ranks, PERCENTILE_ACCURACY)
        ).collect()[0][0]
        return [as_key(field, boundary) for boundary in boundaries or []]

    # percentile_approx uses doubles, which lose precision for large 64-bit ids.
    sketches_df = keys_df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        kll_sketch_agg_bigint(col("key").cast("bigint"), KLL_SIZE).alias("sketch")
    )
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), lit(ranks)
    )
    upper_bounds = sketches_df.agg(when(F.count("*") > 0, quantiles)).collect()[0][0]
    # Each quantile is an inclusive upper bound, so the next range starts one above it.
    return [key + 1 for key in upper_bounds or []]
