"""Row-level column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tableferry.functions.names import column, quoted

FIXED_VALUE_BYTES = 8


def truncate_to_month(column_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(column(column_name).cast("date"), "month")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns, so comparisons shuffle 8 bytes instead of whole rows.

    Spark's hash skips nulls, so (null, 5) and (5, null) would collide; each value is therefore
    prefixed with a null flag. Both sides of a comparison must use the same column types.
    """
    hash_args = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    return expr(f"xxhash64({seed}, {hash_args})")


def checksum(digest: Column) -> Column:
    """Sum row hashes into an order-independent checksum. Unlike XOR, duplicates don't cancel."""
    return F.sum(digest.cast("decimal(38,0)"))


def has_variable_width(field: StructField) -> bool:
    return isinstance(field.dataType, (StringType, BinaryType))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate in-memory row size: byte length for strings and binary, 0 for nulls, else 8."""
    size_exprs = [
        (
            f"coalesce(CAST(octet_length({quoted(field.name)}) AS BIGINT), 0)"
            if has_variable_width(field)
            else f"IF({quoted(field.name)} IS NULL, 0L, {FIXED_VALUE_BYTES}L)"
        )
        for field in schema
    ]
    return expr(" + ".join(size_exprs))
