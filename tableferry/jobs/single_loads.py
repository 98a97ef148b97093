"""Single-table load jobs, each with a different partitioning or filtering strategy."""

import json
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tableferry.functions.frames import add_label_columns, create_local_df
from tableferry.jobs.shop import (
    CUSTOMERS,
    HEADERS,
    LINE_KEY,
    LINES,
    ORDER_KEY,
    PRODUCTS,
    SOURCE_SCHEMA,
    ShopEnvironment,
)
from tableferry.operators.balanced import load_balanced, load_spread
from tableferry.operators.load import load_from_parameters, load_query, read_source
from tableferry.operators.quarantine import REASON_COLUMN, NotInKeys, load_or_quarantine
from tableferry.operators.subset import load_by_keys
from tableferry.operators.traced import load_with_lineage
from tableferry.plans.specs import LoadResult, LoadSpec, Target

STALE_BOUNDS_SINCE = date(2025, 1, 1)
REJECTED_OR_CANCELLED = "order_status IN (4, 6)"


def load_table_in_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines in parallel key ranges using nine string parameters, and return them."""
    return _run_task(
        ShopEnvironment(spark, folder),
        source_schema=SOURCE_SCHEMA,
        source_table="src_sales_order_detail",
        target_catalog="spark_catalog",
        target_schema="sales",
        target_table="sales_order_detail",
        partition_column="sales_order_detail_id",
        num_partitions="16",
        fetchsize="5000",
        mode="overwrite",
    )


ALL_LINES_SQL = "SELECT * FROM src_sales_order_detail"


def load_table_single_connection(spark: SparkSession, folder: str) -> DataFrame:
    """Load product descriptions unpartitioned using nine string parameters, and return them."""
    return _run_task(
        ShopEnvironment(spark, folder),
        source_schema=SOURCE_SCHEMA,
        source_table="src_product_description",
        target_catalog="spark_catalog",
        target_schema="reference",
        target_table="product_description",
        partition_column="",
        num_partitions="",
        fetchsize="10000",
        mode="overwrite",
    )


ALL_DESCRIPTIONS_SQL = "SELECT * FROM src_product_description"


def load_split_on_skewed_key(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines partitioned by product ID, a non-unique, nullable and skewed key."""
    return ShopEnvironment(spark, folder).load(
        replace(LINES, partition_column="product_id")
    )


def load_split_on_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Load customers partitioned by last login timestamp, which is often null."""
    return ShopEnvironment(spark, folder).load(
        replace(CUSTOMERS, partition_column="last_login_at")
    )


ALL_CUSTOMERS_SQL = "SELECT * FROM src_customer"


def load_split_on_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Load products, including photos, partitioned by their decimal list price."""
    return ShopEnvironment(spark, folder).load(
        replace(PRODUCTS, partition_column="list_price")
    )


ALL_PRODUCTS_SQL = "SELECT * FROM src_product"


def load_partitioned_by_text_key(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines in 16 balanced GUID ranges and return each line's read partition."""
    shop = ShopEnvironment(spark, folder)
    spec = _lines_spec_with_sampled_key("rowguid")
    return load_with_lineage(shop.source, shop.warehouse, spec).select(
        LINE_KEY, "rowguid", "read_no"
    )


def load_partitioned_by_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines range-partitioned by (product ID, line ID), in composite index order.

    A hot product's lines can span multiple partitions. Returns statistics per read partition.
    """
    shop = ShopEnvironment(spark, folder)
    spec = _lines_spec_with_sampled_key("product_id", LINE_KEY)
    by_partition = load_with_lineage(shop.source, shop.warehouse, spec).groupBy(
        "read_no"
    )
    return by_partition.agg(
        F.min("product_id").alias("first_product_id"),
        F.max("product_id").alias("last_product_id"),
        count("*").alias("row_count"),
    )


def load_with_stale_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Load order headers with legacy table bounds, and count rows below, within and above them.

    Reusing bounds avoids a source query. Stale bounds are safe because they only determine
    partition boundaries and don't filter rows.
    """
    shop = ShopEnvironment(spark, folder)
    recent_df = shop.old_copy.where(
        col("order_date").cast("date") >= STALE_BOUNDS_SINCE
    )
    lower, upper = recent_df.agg(F.min(ORDER_KEY), F.max(ORDER_KEY)).collect()[0]
    loaded_df = shop.load(replace(HEADERS, bounds=(lower, upper)))

    key = col(ORDER_KEY)
    side = when(key < lower, "below").when(key > upper, "above").otherwise("within")
    counts_df = loaded_df.groupBy(side.alias("side")).agg(
        count("*").alias("row_count"),
        F.min(key).alias("first_id"),
        F.max(key).alias("last_id"),
    )
    sides_df = create_local_df(
        spark, [("below",), ("within",), ("above",)], "side string"
    )
    return sides_df.join(counts_df, "side", "left").fillna(0, "row_count")


ROWS_AROUND_BOUNDS_SQL = f"""
    WITH recent AS (
        SELECT sales_order_id FROM old_sales_order_header WHERE order_date >= '{STALE_BOUNDS_SINCE}'
    ), placed AS (
        SELECT sales_order_id, CASE
            WHEN sales_order_id < (SELECT min(sales_order_id) FROM recent) THEN 'below'
            WHEN sales_order_id > (SELECT max(sales_order_id) FROM recent) THEN 'above'
            ELSE 'within' END AS side
        FROM src_sales_order_header
    )
    SELECT side, count(sales_order_id) AS row_count,
           min(sales_order_id) AS first_id, max(sales_order_id) AS last_id
    FROM (VALUES ('below'), ('within'), ('above')) sides(side) LEFT JOIN placed USING (side)
    GROUP BY side
"""


def load_in_balanced_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines in 16 ranges of nearly equal size and return statistics for each."""
    shop = ShopEnvironment(spark, folder)
    return load_balanced(shop.source, shop.warehouse, LINES)


def load_with_hot_key_splitting(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines partitioned by product ID, splitting hot keys further by line ID.

    Returns statistics per read partition. No partition holds much more than 1/16 of the table.
    """
    shop = ShopEnvironment(spark, folder)
    spec = replace(LINES, partition_column="product_id")
    return load_spread(shop.source, shop.warehouse, spec, spread_by=LINE_KEY)


def load_filtered_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load four columns of courier orders, pushing the projection and filter down to the source."""
    spec = replace(
        HEADERS,
        target=Target("sales", "courier_order"),
        columns=("sales_order_id", "order_date", "customer_id", "sub_total"),
        matching={"ship_method": "Courier"},
    )
    return ShopEnvironment(spark, folder).load(spec)


COURIER_ORDERS_SQL = """
    SELECT sales_order_id, order_date, customer_id, sub_total
    FROM src_sales_order_header WHERE ship_method = 'Courier'
"""


def load_lines_of_chosen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the lines of all rejected and cancelled orders.

    The key set grows with order volume, so it is always sent as a Bloom filter, never as a list.
    """
    shop = ShopEnvironment(spark, folder, single_pass=True)
    spec = replace(LINES, target=Target("sales", "lost_order_detail"))
    keys_spec = replace(HEADERS, columns=(ORDER_KEY,), where=REJECTED_OR_CANCELLED)
    keys_df = read_source(shop.source, keys_spec)
    result = load_by_keys(
        shop.source, shop.warehouse, spec, ORDER_KEY, keys_df, broadcast_bytes=0
    )
    result.raise_if_failed()
    return shop.warehouse.read(spec.target)


REJECTED_OR_CANCELLED_LINES_SQL = f"""
    SELECT * FROM src_sales_order_detail WHERE sales_order_id
    IN (SELECT sales_order_id FROM src_sales_order_header WHERE {REJECTED_OR_CANCELLED})
"""

# Pre-aggregate lines by order and product so that very large orders add few rows to the join.
PRODUCT_MONTH_QUERY = """
    SELECT line.product_id,
           trunc(CAST(header.order_date AS DATE), 'MONTH') AS order_month,
           sum(line.line_count) AS line_count,
           sum(line.quantity) AS quantity,
           CAST(sum(line.amount) AS DECIMAL(31, 6)) AS amount
    FROM (
        SELECT sales_order_id, product_id,
               count(*) AS line_count, sum(order_qty) AS quantity, sum(line_total) AS amount
        FROM src_sales_order_detail
        GROUP BY sales_order_id, product_id
    ) line
    JOIN src_sales_order_header header ON header.sales_order_id = line.sales_order_id
    GROUP BY 1, 2
"""


def load_source_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load sales by product and month, aggregating in the source to avoid transferring lines."""
    shop = ShopEnvironment(spark, folder)
    target = Target("sales", "product_month")
    load_query(
        shop.source, shop.warehouse, PRODUCT_MONTH_QUERY, target
    ).raise_if_failed()
    return shop.warehouse.read(target)


SALES_BY_PRODUCT_MONTH_SQL = """
    SELECT product_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
           sum(order_qty)::BIGINT AS quantity, sum(line_total)::DECIMAL(31, 6) AS amount
    FROM src_sales_order_detail JOIN src_sales_order_header USING (sales_order_id)
    GROUP BY ALL
"""


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines, quarantining those with an invalid quantity, price or order reference.

    Returns each line's destination and its quarantine reason, if any.
    """
    shop = ShopEnvironment(spark, folder)
    quarantine = Target("sales", "sales_order_detail_quarantine")
    quarantine_rules = {
        "quantity": "order_qty IS NULL OR order_qty < 1",
        "price": "unit_price IS NULL OR unit_price < 0",
        "order": NotInKeys(ORDER_KEY, shop.rows(HEADERS).select(ORDER_KEY)),
    }
    load_or_quarantine(shop.source, shop.warehouse, LINES, quarantine_rules, quarantine)
    valid_df = add_label_columns(
        shop.warehouse.read(LINES.target), destination="target"
    )
    quarantined_df = add_label_columns(
        shop.warehouse.read(quarantine), destination="quarantine"
    )
    loaded_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
    return loaded_df.select(LINE_KEY, "destination", REASON_COLUMN)


LINE_DESTINATIONS_SQL = """
    SELECT sales_order_detail_id,
           CASE WHEN reason IS NULL THEN 'target' ELSE 'quarantine' END AS destination, reason
    FROM (
        SELECT sales_order_detail_id, CASE
            WHEN order_qty IS NULL OR order_qty < 1 THEN 'quantity'
            WHEN unit_price IS NULL OR unit_price < 0 THEN 'price'
            WHEN sales_order_id NOT IN (SELECT sales_order_id FROM src_sales_order_header)
                THEN 'order'
        END AS reason
        FROM src_sales_order_detail
    )
"""


def _lines_spec_with_sampled_key(*key: str) -> LoadSpec:
    return replace(LINES, partition_column=None, sampled_key=key)


def _run_task(shop: ShopEnvironment, **parameters: str) -> DataFrame:
    """Run a load as a scheduler would and return the table named in its JSON result."""
    result_json = load_from_parameters(shop.source, shop.warehouse, **parameters)
    result = LoadResult(**json.loads(result_json)).raise_if_failed()
    return shop.warehouse.read(Target.parse(result.table))
