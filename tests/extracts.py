"""Helpers to generate variants of the shop extract and query an extract with DuckDB."""

from collections.abc import Callable
from pathlib import Path

import duckdb

# Columns that are never null in the shop data, in addition to each table's first column.
NON_NULL_COLUMNS = {
    "address_id",
    "committed_at",
    "modified_date",
    "operation",
    "order_date",
    "product_description_id",
    "revision_number",
    "sales_order_detail_id",
    "sales_order_id",
}
BOUNDARY_VALUES = {
    "DATE": ("0001-01-01", "9999-12-31"),
    "DECIMAL(19,4)": ("-999999999999999.9999", "999999999999999.9999"),
    "TIMESTAMP": ("0001-01-01 00:00:00", "9999-12-31 23:59:59.999999"),
}
TABLES_ALLOWING_DUPLICATES = {
    "old_sales_order_header",
    "src_customer_address",
    "src_product_model_product_description",
}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each table of the extract registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def write_empty_extract(original: Path, folder: Path) -> None:
    _rewrite_extract(
        original, folder, lambda table, columns: f"SELECT * FROM {table} LIMIT 0"
    )


def write_awkward_extract(original: Path, folder: Path) -> None:
    """Copy the extract with boundary values, extra nulls, duplicates and shuffled row order."""

    def build_column_expr(name: str, data_type: str, is_first: bool) -> str:
        sql = name
        if data_type == "BIGINT":
            sql = f"CASE {name} % 3 WHEN 0 THEN {name} - {2**63} WHEN 1 THEN {2**63} - {name} "
            sql = f"({sql} ELSE {name} END)::BIGINT"
        if data_type in BOUNDARY_VALUES:
            min_value, max_value = (
                f"'{bound}'::{data_type}" for bound in BOUNDARY_VALUES[data_type]
            )
            sql = f"CASE hash({name}) % 30 WHEN 0 THEN {min_value} WHEN 1 THEN {max_value} "
            sql += f"ELSE {name} END"
        if name == "revision_number":
            sql = f"({name} - 2) * 9999"
        if not is_first and name not in NON_NULL_COLUMNS:
            sql = f"CASE WHEN hash(modified_date, '{name}') % 9 > 0 THEN {sql} END"
        return f"{sql} AS {name}"

    def build_query(table: str, columns: list[tuple[str, str]]) -> str:
        select_list = ", ".join(
            build_column_expr(*column, i == 0) for i, column in enumerate(columns)
        )
        duplicates_sql = f"UNION ALL FROM {table} WHERE hash(modified_date) % 5 = 0"
        subquery = f"FROM {table} {duplicates_sql if table in TABLES_ALLOWING_DUPLICATES else ''}"
        return f"SELECT {select_list} FROM ({subquery}) ORDER BY hash(modified_date)"

    _rewrite_extract(original, folder, build_query)


def _rewrite_extract(
    original: Path, folder: Path, build_query: Callable[[str, list], str]
) -> None:
    with connect(original) as connection:
        connection.execute(f"COPY load_specs TO '{folder}/load_specs.parquet'")
        for path in (
            p for prefix in ("src", "old", "log") for p in original.glob(f"{prefix}_*")
        ):
            columns = [
                row[:2]
                for row in connection.execute(f"DESCRIBE {path.stem}").fetchall()
            ]
            connection.execute(
                f"COPY ({build_query(path.stem, columns)}) TO '{folder / path.name}'"
            )
