"""Jobs that migrate the legacy copies of the order tables and update them incrementally."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableferry.jobs.audits import MONTH_DIFFERENCES_SQL
from tableferry.jobs.shop import (
    BY_ORDER_MONTH,
    CHANGED_AT,
    HEADER_COMPARISON_CTES_SQL,
    HEADERS,
    LINE_KEY,
    LINES,
    ORDER_KEY,
    REVISION,
    SHARED_HEADER_COLUMNS_SQL,
    ShopEnvironment,
)
from tableferry.operators.drift import repair_drift
from tableferry.operators.history import version_history
from tableferry.operators.incremental import (
    append_missing_keys,
    append_new_keys,
    audit_lookback,
    merge_recent_changes,
    sync_by_revision,
)
from tableferry.operators.load import read_source
from tableferry.operators.merge import compact_revisions, mirror_with_soft_deletes
from tableferry.operators.monthly import repair_months
from tableferry.plans.specs import LoadSpec, Target
from tableferry.sinks import ByMonth

LOOKBACK = timedelta(days=3)
LOOKBACK_CANDIDATES = (0, 1, 3, 7, 30)
HISTORY_COLUMNS = (
    ORDER_KEY,
    REVISION,
    "order_status",
    "ship_date",
    "freight",
    CHANGED_AT,
)


def incremental_append_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Append orders with keys above the legacy copy's high-water mark; return the full target."""
    shop = ShopEnvironment(spark, folder)
    shop.warehouse.overwrite(shop.old_headers(), HEADERS.target)
    append_new_keys(shop.source, shop.warehouse, _shared_header_spec(shop), ORDER_KEY)
    return shop.warehouse.read(HEADERS.target)


LEGACY_HEADERS_AND_NEW_KEYS_SQL = f"""
    SELECT {SHARED_HEADER_COLUMNS_SQL} FROM old_sales_order_header
    UNION ALL
    SELECT {SHARED_HEADER_COLUMNS_SQL} FROM src_sales_order_header
    WHERE coalesce(sales_order_id > (SELECT max(sales_order_id) FROM old_sales_order_header), true)
"""


def append_missing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append all missing orders, backfilling skipped nightly loads, and return the target."""
    shop = ShopEnvironment(spark, folder)
    shop.warehouse.overwrite(shop.old_headers(), HEADERS.target)
    append_missing_keys(
        shop.source, shop.warehouse, _shared_header_spec(shop), ORDER_KEY
    )
    return shop.warehouse.read(HEADERS.target)


LEGACY_HEADERS_AND_MISSING_KEYS_SQL = f"""
    SELECT {SHARED_HEADER_COLUMNS_SQL} FROM old_sales_order_header
    UNION ALL
    SELECT {SHARED_HEADER_COLUMNS_SQL}
    FROM src_sales_order_header ANTI JOIN old_sales_order_header USING (sales_order_id)
"""


def incremental_upsert_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders modified since the watermark minus a three-day lookback; return the target.

    The target is partitioned by order month, so unchanged partitions aren't rewritten.
    """
    shop = ShopEnvironment(spark, folder)
    _partition_by_month(shop)
    spec = _shared_header_spec(shop)
    merge_recent_changes(
        shop.source,
        shop.warehouse,
        spec,
        ORDER_KEY,
        CHANGED_AT,
        LOOKBACK,
        BY_ORDER_MONTH,
    )
    return shop.warehouse.read(HEADERS.target).drop(BY_ORDER_MONTH.name)


HEADERS_AFTER_MERGE_SQL = f"""
    WITH {HEADER_COMPARISON_CTES_SQL}, fetched AS (
        SELECT * FROM source
        WHERE modified_date >= (SELECT max(modified_date) FROM held) - INTERVAL 72 HOURS
           OR NOT EXISTS (FROM held)
    )
    SELECT * FROM fetched UNION ALL SELECT * FROM held ANTI JOIN fetched USING (sales_order_id)
"""


def incremental_lookback_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order changes that a merge by modification time would miss, per lookback window."""
    shop = ShopEnvironment(spark, folder)
    return audit_lookback(
        shop.rows(HEADERS),
        shop.old_copy,
        ORDER_KEY,
        REVISION,
        CHANGED_AT,
        LOOKBACK_CANDIDATES,
    )


MISSES_BY_LOOKBACK_SQL = f"""
    WITH {HEADER_COMPARISON_CTES_SQL}, compared AS (
        SELECT source.modified_date, (SELECT max(modified_date) FROM held) AS mark,
               source.revision_number IS DISTINCT FROM held.revision_number AS pending
        FROM source LEFT JOIN held USING (sales_order_id)
    )
""" + " UNION ALL ".join(
    f"""
    SELECT {days} AS lookback_days, count(*) FILTER (fetched) AS fetched_rows,
           count(*) FILTER (pending) AS pending_rows,
           count(*) FILTER (pending AND NOT fetched) AS missed_rows
    FROM (
        SELECT *, coalesce(modified_date >= mark - INTERVAL {days} DAYS, true) AS fetched
        FROM compared
    )
    """ for days in LOOKBACK_CANDIDATES
)


def sync_orders_by_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Apply order inserts, updates and deletes to the legacy copy by comparing revision numbers.

    This catches backdated changes that a lookback window would miss. Returns the target.
    """
    shop = ShopEnvironment(spark, folder)
    _partition_by_month(shop)
    spec = _shared_header_spec(shop)
    sync_by_revision(
        shop.source, shop.warehouse, spec, ORDER_KEY, REVISION, BY_ORDER_MONTH
    )
    return shop.warehouse.read(HEADERS.target).drop(BY_ORDER_MONTH.name)


HEADERS_AT_SOURCE_REVISIONS_SQL = f"""
    WITH {HEADER_COMPARISON_CTES_SQL}
    SELECT * FROM source ANTI JOIN held USING (sales_order_id, revision_number)
    UNION ALL SELECT * FROM held SEMI JOIN source USING (sales_order_id, revision_number)
"""


def sync_with_soft_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the legacy copy with the source, soft-deleting orders that no longer exist there."""
    shop = ShopEnvironment(spark, folder)
    legacy_df = shop.newest_old_headers().withColumn("is_deleted", lit(False))
    shop.warehouse.overwrite(legacy_df, HEADERS.target)
    source_df = read_source(shop.source, _shared_header_spec(shop))
    mirror_with_soft_deletes(shop.warehouse, HEADERS.target, source_df, ORDER_KEY)
    return shop.warehouse.read(HEADERS.target)


HEADERS_WITH_DELETED_FLAG_SQL = f"""
    WITH {HEADER_COMPARISON_CTES_SQL}
    SELECT *, false AS is_deleted FROM source
    UNION ALL SELECT *, true FROM held ANTI JOIN source USING (sales_order_id)
"""


def compact_appended_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the legacy copy in place, keeping only each order's highest revision."""
    shop = ShopEnvironment(spark, folder)
    shop.restore_old_copy()
    compact_revisions(shop.warehouse, HEADERS.target, [ORDER_KEY], REVISION)
    return shop.warehouse.read(HEADERS.target)


def build_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history table of all known order revisions for point-in-time queries."""
    shop = ShopEnvironment(spark, folder)
    target = Target("sales", "sales_order_history")
    legacy_df = shop.old_copy.select(*HISTORY_COLUMNS)
    current_df = shop.rows(HEADERS).select(*HISTORY_COLUMNS)
    history_df = version_history(legacy_df, current_df, ORDER_KEY, REVISION, CHANGED_AT)
    shop.warehouse.overwrite(history_df, target)
    return shop.warehouse.read(target)


ORDER_HISTORY_SQL = f"""
    WITH versions AS (
        SELECT * FROM (
            SELECT {SHARED_HEADER_COLUMNS_SQL}, false AS live FROM old_sales_order_header
            UNION ALL SELECT {SHARED_HEADER_COLUMNS_SQL}, true FROM src_sales_order_header
        )
        QUALIFY row_number()
            OVER (PARTITION BY sales_order_id, revision_number ORDER BY live DESC) = 1
    ), periods AS (
        SELECT *, max(modified_date) OVER revisions AS valid_from
        FROM versions WINDOW revisions AS (PARTITION BY sales_order_id ORDER BY revision_number)
    )
    SELECT sales_order_id, revision_number, order_status, ship_date, freight, valid_from,
           lead(valid_from) OVER revisions AS valid_to,
           valid_to IS NULL AND bool_or(live) OVER revisions AS is_current
    FROM periods WINDOW revisions AS (PARTITION BY sales_order_id ORDER BY revision_number)
"""


def repair_drifted_months(spark: SparkSession, folder: str) -> DataFrame:
    """Reload only the order month partitions that differ from the source; report on each month."""
    shop = ShopEnvironment(spark, folder)
    _partition_by_month(shop)
    spec = _shared_header_spec(shop)
    return repair_months(shop.source, shop.warehouse, spec, BY_ORDER_MONTH)


MONTH_REPAIRS_SQL = f"""
    SELECT order_month,
           CASE WHEN copy_rows = 0 THEN 'added' WHEN source_rows = 0 THEN 'removed'
                WHEN in_sync THEN 'kept' ELSE 'replaced' END AS repair,
           copy_rows AS rows_before, source_rows AS rows_after
    FROM ({MONTH_DIFFERENCES_SQL})
"""


def repair_drifted_line_months(spark: SparkSession, folder: str) -> DataFrame:
    """Reload only the drifted month partitions of the legacy order lines; report on each month.

    This also detects quantity and price corrections that didn't update the modification time.
    """
    shop = ShopEnvironment(spark, folder)
    partitioning = ByMonth(CHANGED_AT, "line_month")
    shop.warehouse.overwrite(
        partitioning.gathered(shop.old_lines), LINES.target, partitioning.name
    )
    spec = replace(LINES, columns=tuple(shop.old_lines.columns))
    return repair_months(shop.source, shop.warehouse, spec, partitioning)


LINE_MONTH_REPAIRS_SQL = """
    WITH source AS (SELECT * EXCLUDE rowguid FROM src_sales_order_detail),
    held AS (FROM old_sales_order_detail), entries AS (
        SELECT modified_date, 'source' AS kind FROM source
        UNION ALL SELECT modified_date, 'held' FROM held
        UNION ALL SELECT modified_date, 'differs' FROM (FROM source EXCEPT ALL FROM held)
        UNION ALL SELECT modified_date, 'differs' FROM (FROM held EXCEPT ALL FROM source)
    )
    SELECT line_month,
           CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed'
                WHEN differing = 0 THEN 'kept' ELSE 'replaced' END AS repair,
           rows_before, rows_after
    FROM (
        SELECT date_trunc('month', modified_date)::DATE AS line_month,
               count(*) FILTER (kind = 'held') AS rows_before,
               count(*) FILTER (kind = 'source') AS rows_after,
               count(*) FILTER (kind = 'differs') AS differing
        FROM entries GROUP BY line_month
    )
"""


def repair_drifted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repair individual legacy order lines with mismatched checksums, rather than whole months.

    Returns every line in the repaired target, plus the ID of every deleted line, with its
    ``repair`` action.
    """
    shop = ShopEnvironment(spark, folder, single_pass=True)
    shop.warehouse.overwrite(shop.old_lines, LINES.target)
    repairs_df = repair_drift(shop.source, shop.warehouse, LINES, LINE_KEY)
    lines_df = shop.warehouse.read(LINES.target).join(repairs_df, LINE_KEY, "full")
    return lines_df.fillna("kept", "repair")


REPAIRED_LINES_SQL = """
    WITH source AS (SELECT * EXCLUDE rowguid FROM src_sales_order_detail),
    held AS (SELECT sales_order_detail_id, true AS is_held FROM old_sales_order_detail),
    sound AS (
        SELECT sales_order_detail_id, true AS is_sound
        FROM (FROM source INTERSECT FROM old_sales_order_detail)
    )
    SELECT * EXCLUDE (is_current, is_held, is_sound),
           CASE WHEN is_sound THEN 'kept' WHEN is_current AND is_held THEN 'updated'
                WHEN is_held THEN 'deleted' ELSE 'inserted' END AS repair
    FROM (SELECT *, true AS is_current FROM source)
    FULL JOIN held USING (sales_order_detail_id) LEFT JOIN sound USING (sales_order_detail_id)
"""


def _shared_header_spec(shop: ShopEnvironment) -> LoadSpec:
    return replace(HEADERS, columns=tuple(shop.shared_header_schema.names))


def _partition_by_month(shop: ShopEnvironment) -> None:
    """Overwrite the target with the legacy copy's latest revisions, partitioned by order month."""
    latest_df = BY_ORDER_MONTH.gathered(shop.newest_old_headers())
    shop.warehouse.overwrite(latest_df, HEADERS.target, BY_ORDER_MONTH.name)
