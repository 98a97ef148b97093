"""Jobs that roll the order tables back to an earlier version or replay their change logs."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tableferry.functions.frames import add_label_columns, union_all
from tableferry.jobs.shop import (
    CHANGED_AT,
    HEADERS,
    LINE_KEY,
    LINES,
    ORDER_KEY,
    REVISION,
    ShopEnvironment,
)
from tableferry.operators.change_log import audit_change_log, rows_as_of
from tableferry.operators.load import load_tables
from tableferry.operators.release import publish_release, read_release
from tableferry.operators.versions import VersionLog
from tableferry.plans.specs import LoadSpec, Target
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse, Version

ORDER_TABLES = (HEADERS, LINES)
AMOUNT_COLUMNS = {HEADERS.target: "sub_total", LINES.target: "line_total"}
RECOVERY_TIMESTAMP = datetime(2026, 1, 1, 12)


def roll_back_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the legacy copies of orders and lines, then roll back without reading the source.

    Returns the row count, columns, total amount and latest modification time for all three
    versions of both tables.
    """
    shop = ShopEnvironment(spark, folder)
    shop.restore_old_copy()
    shop.warehouse.overwrite(shop.old_lines, LINES.target)
    for result in VersionLog(shop.warehouse).refresh(shop.source, ORDER_TABLES):
        result.raise_if_failed()

    # From here on, rely only on state persisted in the catalog and the warehouse directory.
    warehouse = ParquetWarehouse(
        spark, shop.warehouse.root, shop.warehouse.schema_prefix
    )
    version_log = VersionLog(warehouse)
    restored = version_log.restore(dict.fromkeys(AMOUNT_COLUMNS, 1))

    def get_version_stats(table_version: tuple) -> DataFrame:
        target, version_no = table_version
        df = (
            warehouse.read(target)
            if version_no == restored[target]
            else version_log.read(target, version_no)
        )
        stats_df = df.agg(
            count("*").alias("row_count"),
            lit(",".join(df.columns)).alias("column_names"),
            coalesce(F.sum(AMOUNT_COLUMNS[target]), lit(0))
            .cast("decimal(31,6)")
            .alias("amount"),
            F.max(CHANGED_AT).alias("newest"),
        )
        return add_label_columns(stats_df, target=str(target), version_no=version_no)

    versions = [
        (target, n) for target, latest in restored.items() for n in range(1, latest + 1)
    ]
    return union_all(run_concurrently(spark, get_version_stats, versions))


VERSIONS_AFTER_ROLLBACK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target, {version_no} AS version_no, count(*) AS row_count,
           (SELECT string_agg(column_name, ',' ORDER BY ordinal_position)
            FROM information_schema.columns
            WHERE table_name = '{prefix}_{target.table}') AS column_names,
           coalesce(sum({amount_column}), 0)::DECIMAL(31, 6) AS amount, max(modified_date) AS newest
    FROM {prefix}_{target.table}
    """
    for target, amount_column in AMOUNT_COLUMNS.items()
    for version_no, prefix in enumerate(("old", "src", "old"), start=1)
)


def recover_orders_to_instant(spark: SparkSession, folder: str) -> DataFrame:
    """Recover orders and lines as of ``RECOVERY_TIMESTAMP`` and publish them in a single release.

    Returns every line with its header, and every header that has no lines.
    """
    shop = ShopEnvironment(spark, folder)
    release = Target("ops", "orders_release")

    def stage_snapshot(spec: LoadSpec) -> Version:
        change_log_df = shop.change_log(spec)
        key_column = spec.partition_column
        snapshot_df = rows_as_of(
            shop.rows(spec), change_log_df, key_column, RECOVERY_TIMESTAMP
        )
        return shop.warehouse.stage(snapshot_df, spec.target)

    publish_release(
        shop.warehouse, run_concurrently(spark, stage_snapshot, ORDER_TABLES), release
    )
    tables = read_release(shop.warehouse, release)
    return _join_orders_with_lines(tables[HEADERS.target], tables[LINES.target])


def _orders_with_lines_sql(change_predicate: str) -> str:
    headers_sql, lines_sql = (f"""
        WITH log AS (SELECT * FROM log_{spec.target.table} WHERE {change_predicate})
        SELECT * FROM {spec.source_table} ANTI JOIN log USING ({spec.partition_column})
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, committed_at, operation) FROM log
        QUALIFY operation <> 'delete' AND 1 = row_number()
            OVER (PARTITION BY {spec.partition_column} ORDER BY committed_at DESC, change_id DESC)
        """ for spec in ORDER_TABLES)
    return f"""
        SELECT sales_order_id, sales_order_detail_id, revision_number, order_status, sub_total,
               product_id, order_qty, line_total
        FROM ({lines_sql}) FULL JOIN ({headers_sql}) USING (sales_order_id)
    """


POINT_IN_TIME_ORDERS_SQL = _orders_with_lines_sql(
    f"committed_at <= TIMESTAMP '{RECOVERY_TIMESTAMP}'"
)
ORDERS_AFTER_ALL_CHANGES_SQL = _orders_with_lines_sql("true")


def audit_change_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Count inconsistencies that indicate missing events in both change logs before replication."""
    shop = ShopEnvironment(spark, folder)
    return union_all(
        add_label_columns(
            audit_change_log(
                shop.rows(spec), shop.change_log(spec), spec.partition_column
            ),
            target=str(spec.target),
        )
        for spec in ORDER_TABLES
    )


LOG_GAPS_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.target}' AS target, coalesce(sum(len(steps)), 0) AS changes,
           count(*) AS changed_keys,
           count(*) FILTER ((steps[1] = 'insert') = held) AS bad_starts,
           count(*) FILTER (held::INT + balance <> (steps[-1] <> 'delete')::INT) AS unbalanced_keys
    FROM (
        SELECT list(operation ORDER BY committed_at, change_id) AS steps,
               count_if(operation = 'insert') - count_if(operation = 'delete') AS balance,
               {spec.partition_column} IN
                   (SELECT {spec.partition_column} FROM {spec.source_table}) AS held
        FROM log_{spec.target.table} GROUP BY {spec.partition_column}
    )
    """ for spec in ORDER_TABLES)


def replicate_orders(
    shop: ShopEnvironment, replicate_table: Callable[[LoadSpec], None]
) -> DataFrame:
    """Load orders and lines if not yet loaded, apply their change logs, and join the two tables.

    ``replicate_table`` runs ``replicate_stream`` for one table until it has caught up. Returns
    every line, with its header if there is one, and every header that has no lines.
    """
    specs = [replace(spec, mode="ignore") for spec in ORDER_TABLES]
    load_tables(shop.source, shop.warehouse, specs, raise_on_failure=True)
    run_concurrently(shop.spark, replicate_table, specs)
    return _join_orders_with_lines(
        *(shop.warehouse.read(spec.target) for spec in specs)
    )


def _join_orders_with_lines(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    header_columns = (REVISION, "order_status", "sub_total")
    line_columns = ("product_id", "order_qty", "line_total")
    headers_df = headers_df.select(ORDER_KEY, *header_columns)
    lines_df = lines_df.select(ORDER_KEY, LINE_KEY, *line_columns)
    # Spark can split a large order's skewed partition in a left join, but not in a full outer join.
    unmatched_headers_df = headers_df.join(
        lines_df.select(ORDER_KEY).distinct(), ORDER_KEY, "left_anti"
    )
    joined_df = lines_df.join(headers_df, ORDER_KEY, "left").unionByName(
        unmatched_headers_df, allowMissingColumns=True
    )
    return joined_df.select(ORDER_KEY, LINE_KEY, *header_columns, *line_columns)
