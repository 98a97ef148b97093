"""Jobs that validate loaded tables against their source and against each other."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.frames import add_label_columns, union_all
from tableferry.jobs.shop import (
    CHANGED_AT,
    CUSTOMER_ADDRESSES,
    FOREIGN_KEYS,
    HEADER_COMPARISON_CTES_SQL,
    HEADERS,
    EXPECTED_KEYS,
    LINE_KEY,
    LINES,
    MODEL_DESCRIPTIONS,
    LEGACY_HEADERS,
    ORDER_KEY,
    REVISION,
    SHARED_HEADER_COLUMNS,
    STANDARD_REFRESH,
    TABLE_COLUMNS_SQL,
    ShopEnvironment,
)
from tableferry.operators.audit import (
    find_mismatched_totals,
    count_orphans,
    count_duplicate_keys,
)
from tableferry.operators.drift import RANGE_WIDTHS, locate_drift
from tableferry.operators.load import load_tables
from tableferry.operators.profile import profile_columns
from tableferry.operators.reconcile import (
    compare_by_month,
    compare_extents,
    diff_rows,
    schema_drift,
)

KEY_AUDIT_SPECS = (LINES, CUSTOMER_ADDRESSES, MODEL_DESCRIPTIONS)
AUDITED_KEYS = {
    LEGACY_HEADERS: (ORDER_KEY,),
    **{spec.source_table: EXPECTED_KEYS[spec.source_table] for spec in KEY_AUDIT_SPECS},
}
TOTAL_TOLERANCE = Decimal("0.01")


def reconcile_counts_and_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target row counts and freshness after a refresh that skips the headers."""
    shop = ShopEnvironment(spark, folder)
    shop.restore_old_copy()
    refresh_specs = [spec for spec in STANDARD_REFRESH if spec is not HEADERS]
    load_tables(shop.source, shop.warehouse, refresh_specs, raise_on_failure=True)
    return compare_extents(shop.source, shop.warehouse, STANDARD_REFRESH, CHANGED_AT)


SOURCE_AND_TARGET_STATS_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.target}' AS target, source_rows, target_rows, source_newest, target_newest,
           source_rows = target_rows AND source_newest IS NOT DISTINCT FROM target_newest AS in_step
    FROM (
        SELECT count(*) AS source_rows, max(modified_date) AS source_newest
        FROM {spec.source_table}
    ) POSITIONAL JOIN (
        SELECT count(*) AS target_rows, max(modified_date) AS target_newest
        FROM {LEGACY_HEADERS if spec is HEADERS else spec.source_table}
    )
    """ for spec in STANDARD_REFRESH)


def reconcile_content_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Flag order months where the legacy copy differs from the source, even if row counts match."""
    shop = ShopEnvironment(spark, folder)
    diff_df = compare_by_month(
        shop.rows(HEADERS), shop.old_copy, ORDER_KEY, REVISION, "order_date"
    )
    return diff_df.withColumnRenamed("month", "order_month")


MONTH_DIFFERENCES_SQL = f"""
    WITH {HEADER_COMPARISON_CTES_SQL}, entries AS (
        SELECT order_date, 'source_rows' AS kind FROM source
        UNION ALL SELECT order_date, 'copy_rows' FROM held
        UNION ALL SELECT order_date, 'source_only' FROM (FROM source EXCEPT FROM held)
        UNION ALL SELECT order_date, 'copy_only' FROM (FROM held EXCEPT FROM source)
    )
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(*) FILTER (kind = 'source_rows') AS source_rows,
           count(*) FILTER (kind = 'copy_rows') AS copy_rows,
           count(*) FILTER (kind = 'source_only') AS source_only,
           count(*) FILTER (kind = 'copy_only') AS copy_only,
           source_only + copy_only = 0 AS in_sync
    FROM entries GROUP BY order_month
"""


def diff_copy_against_source(spark: SparkSession, folder: str) -> DataFrame:
    """List the orders that a refresh would insert, update or delete, with their changed columns."""
    shop = ShopEnvironment(spark, folder)
    return diff_rows(shop.rows(HEADERS), shop.newest_old_headers(), ORDER_KEY)


_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN s.{column} IS DISTINCT FROM h.{column} THEN '{column}' END"
    for column in SHARED_HEADER_COLUMNS[1:]
)

ORDER_CHANGES_SQL = f"""
    WITH {HEADER_COMPARISON_CTES_SQL}, differences AS (
        SELECT sales_order_id,
               s.revision_number IS NULL AS is_gone, h.revision_number IS NULL AS is_new,
               concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS names
        FROM source s FULL JOIN held h USING (sales_order_id)
    )
    SELECT sales_order_id,
           if(is_new, 'insert', if(is_gone, 'delete', 'update')) AS change_type,
           CASE WHEN change_type = 'update' THEN names END AS changed_columns
    FROM differences WHERE names <> ''
"""


def locate_drift_by_key_range(spark: SparkSession, folder: str) -> DataFrame:
    """Locate drift in the legacy order lines by narrowing wide key ranges down to single rows."""
    shop = ShopEnvironment(spark, folder, single_pass=True)
    return locate_drift(shop.source, LINES, shop.old_lines, LINE_KEY)


DRIFTED_LINE_RANGES_SQL = f"""
    WITH source AS (SELECT * EXCLUDE rowguid FROM src_sales_order_detail), drifted AS (
        (FROM source EXCEPT FROM old_sales_order_detail)
        UNION (FROM old_sales_order_detail EXCEPT FROM source)
    ), ids AS (
        SELECT sales_order_detail_id AS id, true AS in_source FROM source
        UNION ALL SELECT sales_order_detail_id, false FROM old_sales_order_detail
    )
    SELECT range_width, id >> log2(range_width)::INTEGER AS range_no,
           count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS copy_rows
    FROM ids, unnest({[*RANGE_WIDTHS, 1]}::BIGINT[]) widths(range_width)
    GROUP BY 1, 2 HAVING bool_or(id IN (SELECT sales_order_detail_id FROM drifted))
"""


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which header columns an overwrite would add, drop or retype, with non-null counts."""
    shop = ShopEnvironment(spark, folder)
    return schema_drift(shop.rows(HEADERS), shop.old_copy)


HEADER_COLUMN_DRIFT_SQL = f"""
    WITH counted AS (
        SELECT 'old_sales_order_header' AS table_name, *
        FROM (SELECT count(COLUMNS(*)) FROM old_sales_order_header)
        UNPIVOT (n FOR column_name IN (*))
        UNION ALL
        SELECT 'src_sales_order_header', *
        FROM (SELECT count(COLUMNS(*)) FROM src_sales_order_header)
        UNPIVOT (n FOR column_name IN (*))
    ), sides AS (
        SELECT column_name,
               max(data_type) FILTER (table_name LIKE 'old%') AS target_type,
               max(data_type) FILTER (table_name LIKE 'src%') AS source_type,
               max(n) FILTER (table_name LIKE 'old%') AS target_values,
               max(n) FILTER (table_name LIKE 'src%') AS source_values
        FROM counted JOIN ({TABLE_COLUMNS_SQL}) USING (table_name, column_name)
        GROUP BY column_name
    )
    SELECT column_name,
           CASE WHEN target_type IS NULL THEN 'added' WHEN source_type IS NULL THEN 'dropped'
                WHEN target_type <> source_type THEN 'retyped' ELSE 'same' END AS drift,
           target_type, source_type, target_values, source_values
    FROM sides
"""


def audit_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys and rows in four tables, since copies have no unique constraints."""
    shop = ShopEnvironment(spark, folder)
    tables = {LEGACY_HEADERS: shop.old_copy, **shop.tables(KEY_AUDIT_SPECS)}
    return union_all(
        add_label_columns(count_duplicate_keys(tables[table], keys), table_name=table)
        for table, keys in AUDITED_KEYS.items()
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
           coalesce(max(n), 0) AS most_rows_per_key
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {", ".join(keys)})
    """ for table, keys in AUDITED_KEYS.items())


def audit_orphans_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned foreign keys, which can occur when tables are read at different times."""
    return count_orphans(ShopEnvironment(spark, folder).tables(), FOREIGN_KEYS)


ORPHAN_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{fk.child_table}' AS child_table, '{fk.child_column}' AS child_column,
           count(*) AS child_rows, count(*) - count(value) AS null_rows,
           count(value) FILTER (unknown) AS orphan_rows,
           count(DISTINCT value) FILTER (unknown) AS orphan_keys
    FROM (
        SELECT {fk.child_column} AS value,
               value NOT IN (SELECT p.{fk.parent_column} FROM {fk.parent_table} p) AS unknown
        FROM {fk.child_table}
    )
    """ for fk in FOREIGN_KEYS)


def audit_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose header and lines are inconsistent, e.g. after a change during a load."""
    shop = ShopEnvironment(spark, folder)
    return find_mismatched_totals(
        shop.rows(HEADERS),
        shop.rows(LINES),
        ORDER_KEY,
        "sub_total",
        "line_total",
        TOTAL_TOLERANCE,
    )


MISMATCHED_ORDERS_SQL = f"""
    SELECT sales_order_id,
           CASE WHEN revision_number IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
                WHEN sub_total IS NULL THEN 'no_total'
                WHEN abs(sub_total - coalesce(total, 0)) > {TOTAL_TOLERANCE} THEN 'mismatch'
           END AS problem,
           sub_total, coalesce(n, 0) AS line_count, coalesce(total, 0)::DECIMAL(31, 6) AS line_sum
    FROM src_sales_order_header FULL JOIN (
        SELECT sales_order_id, count(*) AS n, sum(line_total) AS total
        FROM src_sales_order_detail GROUP BY ALL
    ) USING (sales_order_id)
    WHERE problem IS NOT NULL
"""


def profile_loaded_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column's nulls, distinct values and maximum length to detect data loss."""
    return profile_columns(ShopEnvironment(spark, folder).tables())
