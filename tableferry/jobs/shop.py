"""Standard refresh specs, key definitions and job environment for the shop database."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.frames import get_latest_records
from tableferry.operators.audit import ForeignKey
from tableferry.operators.load import load_table
from tableferry.plans.specs import LoadSpec, Target
from tableferry.sinks import ByMonth, ParquetWarehouse
from tableferry.sinks.schemas import project_to_schema, shared_schema
from tableferry.sources import FileSource
from tableferry.sources.files import MAX_RANGES

SOURCE_SCHEMA = "shop"
SOURCE_PREFIX = "src_"
TARGET_SCHEMAS = ("sales", "reference")


def _build_load_spec(
    target_name: str,
    key: str | None = None,
    num_partitions: int | None = None,
    **options,
) -> LoadSpec:
    target = Target.parse(target_name)
    return LoadSpec(
        SOURCE_SCHEMA,
        SOURCE_PREFIX + target.table,
        target,
        key,
        num_partitions,
        **options,
    )


# Standard refresh specs. Large tables also set a partition column, partition count and fetch size.
CUSTOMERS = _build_load_spec("sales.customer", "customer_id", 8)
HEADERS = _build_load_spec("sales.sales_order_header", "sales_order_id", 8)
LINES = _build_load_spec(
    "sales.sales_order_detail", "sales_order_detail_id", 16, fetchsize=5_000
)
ADDRESSES = _build_load_spec("reference.address", "address_id", 8)
PRODUCTS = _build_load_spec("reference.product", "product_id", 4)
CATEGORIES = _build_load_spec("reference.product_category")
MODELS = _build_load_spec("reference.product_model")
DESCRIPTIONS = _build_load_spec("reference.product_description")
MODEL_DESCRIPTIONS = _build_load_spec("reference.product_model_product_description")
CUSTOMER_ADDRESSES = _build_load_spec("sales.customer_address")

PARTITIONED_LOADS = (CUSTOMERS, HEADERS, LINES, ADDRESSES, PRODUCTS)
UNPARTITIONED_LOADS = (
    CATEGORIES,
    MODELS,
    DESCRIPTIONS,
    MODEL_DESCRIPTIONS,
    CUSTOMER_ADDRESSES,
)
STANDARD_REFRESH = PARTITIONED_LOADS + UNPARTITIONED_LOADS

# Expected unique keys. The source enforces them for all but the two junction tables.
EXPECTED_KEYS = {
    **{spec.source_table: (spec.partition_column,) for spec in PARTITIONED_LOADS},
    CATEGORIES.source_table: ("product_category_id",),
    MODELS.source_table: ("product_model_id",),
    DESCRIPTIONS.source_table: ("product_description_id",),
    MODEL_DESCRIPTIONS.source_table: (
        "product_model_id",
        "product_description_id",
        "culture",
    ),
    CUSTOMER_ADDRESSES.source_table: ("customer_id", "address_id"),
}

# Each entry is (child table, child column, parent table, parent key).
FOREIGN_KEYS = tuple(
    ForeignKey(child.source_table, child_column, parent.source_table, parent_column)
    for child, child_column, parent, parent_column in [
        (LINES, "sales_order_id", HEADERS, "sales_order_id"),
        (LINES, "product_id", PRODUCTS, "product_id"),
        (HEADERS, "customer_id", CUSTOMERS, "customer_id"),
        (HEADERS, "ship_to_address_id", ADDRESSES, "address_id"),
        (HEADERS, "bill_to_address_id", ADDRESSES, "address_id"),
        (CUSTOMER_ADDRESSES, "customer_id", CUSTOMERS, "customer_id"),
        (CUSTOMER_ADDRESSES, "address_id", ADDRESSES, "address_id"),
        (PRODUCTS, "product_category_id", CATEGORIES, "product_category_id"),
        (PRODUCTS, "product_model_id", MODELS, "product_model_id"),
        (CATEGORIES, "parent_product_category_id", CATEGORIES, "product_category_id"),
        (MODEL_DESCRIPTIONS, "product_model_id", MODELS, "product_model_id"),
        (
            MODEL_DESCRIPTIONS,
            "product_description_id",
            DESCRIPTIONS,
            "product_description_id",
        ),
    ]
)

ORDER_KEY = "sales_order_id"
LINE_KEY = "sales_order_detail_id"
REVISION = "revision_number"
CHANGED_AT = "modified_date"
BY_ORDER_MONTH = ByMonth("order_date", "order_month")

# Order headers and lines written by earlier runs, and a manifest of additional load requests.
LEGACY_HEADERS = "old_sales_order_header"
LEGACY_LINES = "old_sales_order_detail"
MANIFEST = "load_specs"

# Header columns common to the legacy and source tables, in source column order.
SHARED_HEADER_COLUMNS = (
    "sales_order_id",
    "revision_number",
    "order_date",
    "due_date",
    "ship_date",
    "order_status",
    "online_order_flag",
    "customer_id",
    "ship_to_address_id",
    "bill_to_address_id",
    "ship_method",
    "sub_total",
    "tax_amt",
    "freight",
    "order_comment",
    "modified_date",
)

SHARED_HEADER_COLUMNS_SQL = ", ".join(
    "freight::DECIMAL(19, 4) AS freight" if name == "freight" else name
    for name in SHARED_HEADER_COLUMNS
)

LATEST_LEGACY_HEADERS_SQL = """
    SELECT * FROM old_sales_order_header
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
"""

# CTEs that project the source headers and the latest legacy headers to their shared columns.
HEADER_COMPARISON_CTES_SQL = f"""
    source AS (SELECT {SHARED_HEADER_COLUMNS_SQL} FROM src_sales_order_header),
    held AS (SELECT {SHARED_HEADER_COLUMNS_SQL} FROM ({LATEST_LEGACY_HEADERS_SQL}))
"""

# The columns of every table, with data types mapped to Spark type names.
TABLE_COLUMNS_SQL = """
    SELECT table_name, ordinal_position::INTEGER AS ordinal, column_name,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'BLOB' THEN 'binary' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                          ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
"""


class ShopEnvironment:
    """An extract of the shop database and a scratch warehouse to load it into.

    Jobs that don't need range-partitioned reads can set ``single_pass`` to scan the files once.
    """

    def __init__(self, spark: SparkSession, folder: str, single_pass: bool = False):
        self.spark = spark
        self.folder = folder
        schemas = {SOURCE_SCHEMA: f"{SOURCE_PREFIX}*"}
        self.source = FileSource(
            spark, folder, schemas, 1 if single_pass else MAX_RANGES
        )

    @cached_property
    def warehouse(self) -> ParquetWarehouse:
        return ParquetWarehouse.scratch(self.spark)

    @cached_property
    def old_copy(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{LEGACY_HEADERS}.parquet")

    @cached_property
    def old_lines(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{LEGACY_LINES}.parquet")

    @cached_property
    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{MANIFEST}.parquet")

    @cached_property
    def shared_header_schema(self) -> StructType:
        return shared_schema(self.rows(HEADERS).schema, self.old_copy.schema)

    def rows(self, spec: LoadSpec) -> DataFrame:
        """Read the full source table for a spec."""
        return self.source.open(spec.source_schema, spec.source_table).read()

    def change_log(self, spec: LoadSpec) -> DataFrame:
        """Read the changes made to an order table since the extract was taken."""
        return self.spark.read.parquet(f"{self.folder}/log_{spec.target.table}.parquet")

    def tables(
        self, specs: Iterable[LoadSpec] = STANDARD_REFRESH
    ) -> dict[str, DataFrame]:
        """Return the full source table for each spec, keyed by table name."""
        tables = self.source.open_all(
            [(spec.source_schema, spec.source_table) for spec in specs]
        )
        return {name: table.read() for (_, name), table in tables.items()}

    def old_headers(self) -> DataFrame:
        """Project the legacy headers to the schema they share with the source."""
        return project_to_schema(self.old_copy, self.shared_header_schema)

    def newest_old_headers(self) -> DataFrame:
        """Return the latest revision of each order in ``old_headers``."""
        return get_latest_records(self.old_headers(), [ORDER_KEY], [REVISION])

    def restore_old_copy(self, target: Target = HEADERS.target) -> None:
        """Overwrite the target with the unmodified legacy headers."""
        self.warehouse.overwrite(self.old_copy, target)

    def load(self, spec: LoadSpec) -> DataFrame:
        """Run a load and return the target table, raising if the load fails."""
        load_table(self.source, self.warehouse, spec).raise_if_failed()
        return self.warehouse.read(spec.target)
