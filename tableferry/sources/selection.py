"""Row filtering and column projection with collation-safe predicate pushdown.

Spark does not re-evaluate filters that it pushes down to a database, but many databases ignore
case or trailing spaces when comparing strings. The source therefore applies only predicates that
cannot drop a matching row under any collation, and Spark then compares strings exactly. The
result is equivalent to filtering a full copy of the table.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tableferry.functions.names import column
from tableferry.sources.base import SourceTable

FILTER_TRANSLATOR = "org.apache.spark.sql.execution.datasources.DataSourceStrategy$"
# SQL operators for the Spark data source filters that compare a column with literals.
COMPARISONS = {
    "In": "=",
    "EqualTo": "=",
    "EqualNullSafe": "=",
    "LessThan": "<",
    "LessThanOrEqual": "<=",
    "GreaterThan": ">",
    "GreaterThanOrEqual": ">=",
}
# Years that every database can represent as timestamps using the same calendar.
PORTABLE_YEAR_RANGE = range(1753, 9999)


def push_down_filters(
    table: SourceTable,
    equality_filters: Mapping[str, object] | None = None,
    where: str | None = None,
) -> SourceTable:
    """Filter the table at the source to a superset of the rows that ``select_rows`` returns.

    Pushes down string equality and IN predicates, comparisons on integral, decimal and
    TIMESTAMP_NTZ columns, and AND/OR combinations of these.
    """
    if not equality_filters and not where:
        return table
    predicates = [
        _build_pushdown_predicate(table, f)
        for f in _source_filters(table, equality_filters or {}, where)
    ]
    conditions = sorted(f"({predicate})" for predicate in predicates if predicate)
    return table.where(" AND ".join(conditions)) if conditions else table


def select_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    equality_filters: Mapping[str, object] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Filter rows by ``equality_filters`` and ``where``, then select ``columns``."""
    if equality_filters or where:
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        # The no-op concat blocks pushdown: filters on computed columns stay in Spark.
        df = df.withColumns(
            {name: concat(column(name), lit("")) for name in string_cols}
        )
        df = _apply_filters(df, equality_filters or {}, where)
    return df.select(*map(column, columns)) if columns else df


def _apply_filters(
    df: DataFrame, equality_filters: Mapping[str, object], where: str | None
) -> DataFrame:
    for name, value in equality_filters.items():
        df = df.where(column(name).isNull() if value is None else column(name) == value)
    return df.where(where) if where else df


def _source_filters(
    table: SourceTable, equality_filters: Mapping[str, object], where: str | None
) -> list[JavaObject]:
    """Translate the constraints inferred by Spark's optimizer into data source filters."""
    empty_df = _apply_filters(
        table.spark.createDataFrame([], table.schema), equality_filters, where
    )
    constraints = empty_df._jdf.queryExecution().optimizedPlan().constraints().toList()
    strategy = getattr(getattr(table.spark._jvm, FILTER_TRANSLATOR), "MODULE$")
    filters = (
        strategy.translateFilter(constraints.apply(i), False)
        for i in range(constraints.size())
    )
    return [filter_opt.get() for filter_opt in filters if filter_opt.isDefined()]


def _build_pushdown_predicate(
    table: SourceTable, source_filter: JavaObject
) -> str | None:
    """Build a source SQL predicate that keeps all rows matching the filter; None if unsupported."""
    filter_type = source_filter.productPrefix()
    if filter_type in ("And", "Or"):
        operands = [
            _build_pushdown_predicate(table, source_filter.left()),
            _build_pushdown_predicate(table, source_filter.right()),
        ]
        if filter_type == "Or" and not all(operands):
            return None
        return (
            f" {filter_type.upper()} ".join(
                f"({operand})" for operand in operands if operand
            )
            or None
        )
    if filter_type == "IsNull":
        return f"{table.dialect.quote(table.field(source_filter.attribute()).name)} IS NULL"
    if filter_type not in COMPARISONS:
        return None
    values = source_filter.values() if filter_type == "In" else [source_filter.value()]
    values = [value for value in values if value is not None]
    return _build_comparison_sql(
        table, table.field(source_filter.attribute()), COMPARISONS[filter_type], values
    )


def _build_comparison_sql(
    table: SourceTable, field: StructField, operator: str, values: list
) -> str | None:
    dialect = table.dialect
    quoted_col = table.dialect.quote(field.name)
    if not values:
        return None
    if isinstance(field.dataType, TimestampNTZType):
        if any(value.getYear() not in PORTABLE_YEAR_RANGE for value in values):
            return None
        # Widen the bounds to whole seconds so they hold at any source timestamp precision.
        timestamps = [
            datetime.fromisoformat(value.withNano(0).toString()) for value in values
        ]
        lower = f"{quoted_col} >= {dialect.literal(min(timestamps))}"
        upper = (
            f"{quoted_col} < {dialect.literal(max(timestamps) + timedelta(seconds=1))}"
        )
        return {">": lower, "<": upper, "=": f"{lower} AND {upper}"}[operator[0]]
    if isinstance(field.dataType, StringType):
        if not (
            operator == "="
            and _supports_string_comparison(field)
            and all(map(dialect.keeps_text, values))
        ):
            return None
    elif not isinstance(field.dataType, (IntegralType, DecimalType)):
        return None
    literals = ", ".join(sorted(map(dialect.literal, values)))
    return (
        f"{quoted_col} IN ({literals})"
        if len(values) > 1
        else f"{quoted_col} {operator} {literals}"
    )


def _supports_string_comparison(field: StructField) -> bool:
    """Return whether the column's source type supports string comparison.

    LOB, XML and GUID columns are also read as strings, but comparing them at the source can fail.
    """
    source_type = field.metadata.get("jdbcClientType", "varchar").lower()
    return "char" in source_type and "long" not in source_type
