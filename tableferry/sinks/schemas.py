"""Schema enforcement and evolution with lossless type widening."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from tableferry.errors import SchemaMismatch
from tableferry.functions.names import resolve_name, quoted

MAX_PRECISION = 38

# Minimum precision the Parquet reader requires to widen each integer type to a decimal.
_INTEGER_DIGITS = {ByteType(): 10, ShortType(): 10, IntegerType(): 10, LongType(): 20}
_INTEGERS = list(_INTEGER_DIGITS)
_EXACT_AS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}


def stored_schema(schema: StructType) -> StructType:
    """Keep only column names and types, dropping constraints and source-specific metadata."""
    return StructType([StructField(field.name, field.dataType) for field in schema])


def wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return a lossless common type that files of either type can be read as, or None."""
    if left.simpleString() == right.simpleString():
        return left
    if left in _INTEGERS and right in _INTEGERS:
        return max(left, right, key=_INTEGERS.index)
    if {left, right} <= _EXACT_AS_DOUBLE:
        return DoubleType()
    digit_counts = [_decimal_shape(left), _decimal_shape(right)]
    if None in digit_counts:
        return None
    int_digits, scale = map(max, zip(*digit_counts))
    return (
        DecimalType(int_digits + scale, scale)
        if int_digits + scale <= MAX_PRECISION
        else None
    )


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Merge schemas, preserving column order, widening types as needed and appending new ones."""
    fields = {field.name: field.dataType for field in existing}
    for field in incoming:
        name = resolve_name(field.name, existing.names) or field.name
        current_type = fields.get(name, field.dataType)
        fields[name] = wider_type(current_type, field.dataType)
        if fields[name] is None:
            type_names = (
                f"{current_type.simpleString()} and {field.dataType.simpleString()}"
            )
            raise SchemaMismatch(f"column {name!r}: no type holds both {type_names}")
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with null.

    Extra columns and wider types are rejected regardless of the data, so that a working load
    doesn't start failing when a value first exceeds what the target can hold.
    """
    incompatible_columns = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in evolve_schema(schema, df.schema)
        if field.name not in schema.names
        or field.dataType != schema[field.name].dataType
    ]
    if incompatible_columns:
        raise SchemaMismatch(
            f"the target has no room for {', '.join(incompatible_columns)}"
        )

    def build_select_expr(field: StructField) -> str:
        name = resolve_name(field.name, df.columns)
        expr = quoted(name) if name else "NULL"
        if name is None or df.schema[name].dataType != field.dataType:
            expr = f"CAST({expr} AS {field.dataType.simpleString()})"
        return f"{expr} AS {quoted(field.name)}"

    return df.selectExpr(*map(build_select_expr, schema))


def shared_schema(left: StructType, right: StructType) -> StructType:
    """Return the columns in both schemas, ordered as in ``left`` and widened to common types."""
    left_common = StructType(
        [field for field in left if resolve_name(field.name, right.names)]
    )
    right_common = StructType(
        [field for field in right if resolve_name(field.name, left.names)]
    )
    return evolve_schema(left_common, right_common)


def project_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``conform_to_schema``, but drop extra columns instead of rejecting them."""
    common_columns = [
        quoted(name) for name in df.columns if resolve_name(name, schema.names)
    ]
    return conform_to_schema(df.selectExpr(*common_columns), schema)


def _decimal_shape(data_type: DataType) -> tuple[int, int] | None:
    """Return (integer digits, scale) for an exact numeric type, or None for any other type."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return (_INTEGER_DIGITS[data_type], 0) if data_type in _INTEGERS else None
