"""Jobs that inspect the source before a load to discover tables and plan partitioned reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tableferry.functions.frames import add_label_columns, union_all
from tableferry.functions.frequency import find_frequent_values
from tableferry.jobs.shop import (
    HEADERS,
    LINES,
    SOURCE_SCHEMA,
    PARTITIONED_LOADS,
    STANDARD_REFRESH,
    ShopEnvironment,
)
from tableferry.operators.load import open_table
from tableferry.operators.tuning import tune_loads
from tableferry.plans.bisection import bisect_ranges
from tableferry.plans.sizing import measure_rows
from tableferry.plans.specs import LoadSpec
from tableferry.plans.splits import equal_width_counts, rank_columns, with_load_factor
from tableferry.session import run_concurrently

PARTITION_COLUMNS = (
    *((spec.source_table, spec.partition_column) for spec in PARTITIONED_LOADS),
    (HEADERS.source_table, "ship_to_address_id"),
)
NUM_CANDIDATE_RANGES = 16
HOT_KEY_CANDIDATES = {
    LINES: ("product_id", "sales_order_id"),
    HEADERS: ("customer_id",),
}
HOT_KEY_SHARE = 0.01
BISECT_PARTS = 64
# The standard refresh's peak connection count: one per range of its five partitioned loads.
MAX_CONNECTIONS = sum(spec.num_partitions for spec in PARTITIONED_LOADS)


def list_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the source tables in the shop and depot schemas; the depot schema may not exist."""
    return ShopEnvironment(spark, folder).source.describe(SOURCE_SCHEMA, "depot")


SOURCE_TABLES_SQL = """
    SELECT 'shop' AS table_schema, table_name, count(*)::INTEGER AS column_count
    FROM information_schema.columns WHERE starts_with(table_name, 'src_') GROUP BY ALL
"""


def preview_source_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return five arbitrary order lines with row numbers, without a full table scan."""
    return open_table(ShopEnvironment(spark, folder).source, LINES).preview(5)


def split_key_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Query the source for the lower and upper bounds of each partition column."""
    source = ShopEnvironment(spark, folder).source
    tables = source.open_all(
        [(SOURCE_SCHEMA, spec.source_table) for spec in PARTITIONED_LOADS]
    )
    return union_all(
        add_label_columns(
            tables[SOURCE_SCHEMA, table].bounds(column),
            table_name=table,
            column_name=column,
        )
        for table, column in PARTITION_COLUMNS
    )


KEY_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    f"min({column}) AS lo, max({column}) AS hi FROM {table}"
    for table, column in PARTITION_COLUMNS
)


def equal_width_range_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure skew across equal-width ranges for the standard refresh's five partitioned loads."""
    shop = ShopEnvironment(spark, folder)

    def count_by_range(spec: LoadSpec) -> DataFrame:
        column = spec.partition_column
        num_ranges = spec.num_partitions
        return equal_width_counts(
            shop.rows(spec), spec.source_table, [column], num_ranges
        )

    skew_df = with_load_factor(
        union_all(run_concurrently(spark, count_by_range, PARTITIONED_LOADS))
    )
    return skew_df.select("table_name", "range_no", "row_count", "load_factor")


def _rows_per_range_sql(table: str, column: str, num_ranges: int) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, range_no::INTEGER AS range_no,
               count(present) AS row_count, count(present) - count(value) AS null_rows
        FROM range({num_ranges}) numbers(range_no) LEFT JOIN (
            SELECT true AS present, {column}::HUGEINT AS value,
                   coalesce({num_ranges} * (value - min(value) OVER ())
                            // (max(value) OVER () - min(value) OVER () + 1), 0) AS range_no
            FROM {table}
        ) USING (range_no)
        GROUP BY range_no
    """


RANGE_SKEW_SQL = " UNION ALL ".join(f"""
    SELECT table_name, range_no, row_count,
           row_count * {spec.num_partitions} / nullif(sum(row_count) OVER (), 0) AS load_factor
    FROM ({_rows_per_range_sql(spec.source_table, spec.partition_column, spec.num_partitions)})
    """ for spec in PARTITIONED_LOADS)


def rank_split_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ID columns of the two largest tables by how evenly they would partition a read."""
    shop = ShopEnvironment(spark, folder)

    def count_by_range(spec: LoadSpec) -> DataFrame:
        df = shop.rows(spec)
        id_columns = [
            field.name for field in df.schema if isinstance(field.dataType, LongType)
        ]
        return equal_width_counts(
            df, spec.source_table, id_columns, NUM_CANDIDATE_RANGES
        )

    return rank_columns(
        union_all(run_concurrently(spark, count_by_range, [LINES, HEADERS]))
    )


_CANDIDATE_RANGES_SQL = " UNION ALL ".join(
    _rows_per_range_sql(spec.source_table, column, NUM_CANDIDATE_RANGES)
    for spec, columns in {
        LINES: ("sales_order_detail_id", "sales_order_id", "product_id"),
        HEADERS: (
            "sales_order_id",
            "customer_id",
            "ship_to_address_id",
            "bill_to_address_id",
        ),
    }.items()
    for column in columns
)

PARTITION_COLUMN_RANKING_SQL = f"""
    SELECT table_name, column_name, sum(null_rows)::BIGINT AS null_rows,
           (count(*) FILTER (row_count > 0))::INTEGER AS used_ranges,
           max(row_count) AS largest_range_rows,
           row_number() OVER (PARTITION BY table_name ORDER BY max(row_count), column_name)::INTEGER
               AS choice_no
    FROM ({_CANDIDATE_RANGES_SQL}) GROUP BY table_name, column_name
"""


def find_hot_split_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys with at least 1% of a table's rows, which range partitioning can't split."""
    shop = ShopEnvironment(spark, folder)

    def find_hot_keys(spec: LoadSpec) -> DataFrame:
        frequent_df = find_frequent_values(
            shop.rows(spec), HOT_KEY_CANDIDATES[spec], HOT_KEY_SHARE
        )
        return add_label_columns(frequent_df, table_name=spec.source_table)

    hot_keys_df = union_all(run_concurrently(spark, find_hot_keys, HOT_KEY_CANDIDATES))
    return hot_keys_df.withColumnRenamed("row_count", "approx_rows")


HOT_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.source_table}' AS table_name, '{column}' AS column_name,
           {column} AS key_value, count(*) AS approx_rows
    FROM {spec.source_table} WHERE {column} IS NOT NULL
    GROUP BY {column} HAVING count(*) >= {HOT_KEY_SHARE} * (SELECT count(*) FROM {spec.source_table})
    """ for spec, columns in HOT_KEY_CANDIDATES.items() for column in columns)


def bisect_ranges_to_size(spark: SparkSession, folder: str) -> DataFrame:
    """Plan product ranges that each hold at most 1/64 of the order lines, or a single product."""
    return bisect_ranges(
        ShopEnvironment(spark, folder).rows(LINES), "product_id", BISECT_PARTS
    )


BISECTED_RANGES_SQL = f"""
    WITH RECURSIVE keys AS (
        SELECT product_id::HUGEINT AS key, count(*) AS n
        FROM src_sales_order_detail WHERE product_id IS NOT NULL GROUP BY ALL
    ), cap AS (
        SELECT (sum(n) + {BISECT_PARTS - 1}) // {BISECT_PARTS} AS most FROM keys
    ), spans AS (
        SELECT min(key) AS lo, max(key) AS hi, 0 AS depth, sum(n) AS row_count FROM keys
        UNION ALL
        SELECT CASE WHEN key > lo + (hi - lo) // 2 THEN lo + (hi - lo) // 2 + 1 ELSE lo END,
               CASE WHEN key > lo + (hi - lo) // 2 THEN hi ELSE lo + (hi - lo) // 2 END,
               depth + 1, sum(n)
        FROM spans JOIN keys ON key BETWEEN lo AND hi
        WHERE lo < hi AND row_count > (SELECT most FROM cap)
        GROUP BY 1, 2, 3
    )
    SELECT row_number() OVER (ORDER BY lo)::INTEGER AS range_no,
           lo::BIGINT AS lo, hi::BIGINT AS hi, depth, row_count::BIGINT AS row_count
    FROM spans WHERE lo = hi OR row_count <= (SELECT most FROM cap)
    UNION ALL
    SELECT 0, NULL, NULL, 0, count(*) FROM src_sales_order_detail
    WHERE product_id IS NULL HAVING count(*) > 0
"""


def size_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each table's size and largest row, and derive a fetch size that fits in memory."""
    tables = ShopEnvironment(spark, folder).tables()
    return union_all(
        add_label_columns(measure_rows(df), table_name=table)
        for table, df in tables.items()
    )


TABLE_SIZES_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.source_table}' AS table_name, count(*) AS row_count,
           coalesce(sum(size), 0)::BIGINT AS total_bytes,
           coalesce(max(size), 0)::BIGINT AS max_row_bytes,
           least(greatest(67108864 // greatest(max_row_bytes, 1), 1), 10000)::INTEGER AS fetch_rows
    FROM (
        SELECT list_sum([*COLUMNS(*)]) AS size
        FROM (
            SELECT CASE WHEN COLUMNS(*) IS NULL THEN 0
                        WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN strlen(COLUMNS(*)::VARCHAR)
                        WHEN typeof(COLUMNS(*)) = 'BLOB'
                            THEN octet_length(COLUMNS(*)::VARCHAR::BLOB)
                        ELSE 8 END
            FROM {spec.source_table}
        )
    )
    """ for spec in STANDARD_REFRESH)


def tune_fetch_size_and_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark loads of the five large tables under several settings and flag the one to use.

    Trials are capped at the standard refresh's connection count.
    """
    shop = ShopEnvironment(spark, folder)
    return tune_loads(
        shop.source, shop.warehouse, PARTITIONED_LOADS, max_connections=MAX_CONNECTIONS
    )
