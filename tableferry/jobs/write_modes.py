"""Jobs that load into an existing table with each save mode."""

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableferry.functions.frames import create_local_df
from tableferry.jobs.shop import CUSTOMER_ADDRESSES, HEADERS, ShopEnvironment
from tableferry.operators.load import load_report, load_table, load_tables, read_source
from tableferry.plans.specs import Target
from tableferry.session import run_concurrently

CREATE_ONLY_MODES = ("ignore", "error", "errorifexists")


def overwrite_with_new_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the legacy order headers with the source's data and schema."""
    shop = ShopEnvironment(spark, folder)
    shop.restore_old_copy()
    return shop.load(HEADERS)


ALL_HEADERS_SQL = "SELECT * FROM src_sales_order_header"


def append_keeps_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Append the customer-address links twice, reversing the column order the second time.

    Append mode matches columns by name and never deduplicates.
    """
    shop = ShopEnvironment(spark, folder)
    spec = replace(CUSTOMER_ADDRESSES, mode="append")
    first_load_df = shop.load(spec)
    return shop.load(replace(spec, columns=tuple(reversed(first_load_df.columns))))


DUPLICATED_CUSTOMER_ADDRESSES_SQL = """
    SELECT * FROM src_customer_address UNION ALL SELECT * FROM src_customer_address
"""


def append_rejects_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Try to append the current order headers to the legacy table, whose schema is incompatible.

    Returns the failed load result with the row and column counts of the unchanged target.
    """
    shop = ShopEnvironment(spark, folder)
    shop.restore_old_copy()
    result = load_table(shop.source, shop.warehouse, replace(HEADERS, mode="append"))
    target_df = shop.warehouse.read(HEADERS.target)
    return load_report(spark, [result]).withColumns(
        {
            "rows_in_target": lit(target_df.count()).cast("bigint"),
            "columns_in_target": lit(len(target_df.columns)),
        }
    )


def append_with_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Append the current order headers to the legacy table with schema evolution, and return it."""
    shop = ShopEnvironment(spark, folder)
    shop.restore_old_copy()
    shop.warehouse.append(
        read_source(shop.source, HEADERS), HEADERS.target, grow_schema=True
    )
    return shop.warehouse.read(HEADERS.target)


LEGACY_AND_CURRENT_HEADERS_SQL = """
    SELECT * FROM old_sales_order_header UNION ALL BY NAME SELECT * FROM src_sales_order_header
"""


def load_only_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load order headers into a missing and an existing table with each create-only mode."""
    shop = ShopEnvironment(spark, folder)
    specs = {
        (mode, state): replace(
            HEADERS, target=Target("sales", f"header_{mode}_{state}"), mode=mode
        )
        for mode, state in product(CREATE_ONLY_MODES, ("missing", "existing"))
    }
    warehouse = shop.warehouse
    legacy_df = shop.old_copy
    existing_targets = [
        spec.target for (_, state), spec in specs.items() if state == "existing"
    ]
    run_concurrently(
        spark, lambda target: warehouse.overwrite(legacy_df, target), existing_targets
    )

    results = load_tables(shop.source, warehouse, list(specs.values()))
    row_counts = dict(
        warehouse.row_counts(spec.target for spec in specs.values()).collect()
    )
    report_rows = [
        (*case, result.status, result.row_count, row_counts[result.table])
        for case, result in zip(specs, results)
    ]
    return create_local_df(
        spark,
        report_rows,
        "write_mode string, target_state string, status string, row_count bigint, "
        "rows_in_target bigint",
    )


CREATE_ONLY_OUTCOMES_SQL = """
    SELECT write_mode, target_state, CASE WHEN refused THEN 'failed' ELSE 'success' END AS status,
           CASE WHEN refused THEN 0 ELSE rows_in_target END AS row_count, rows_in_target
    FROM (
        SELECT unnest(['ignore', 'error', 'errorifexists']) AS write_mode, *,
               target_state = 'existing' AND write_mode <> 'ignore' AS refused
        FROM (
            SELECT 'missing' AS target_state, count(*) AS rows_in_target FROM src_sales_order_header
            UNION ALL SELECT 'existing', count(*) FROM old_sales_order_header
        )
    )
"""
