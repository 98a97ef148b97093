"""Partition tables by calendar month so that changes rewrite only the affected partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import DateType, TimestampNTZType

from tableferry.errors import InvalidSpec
from tableferry.functions.names import column, quoted
from tableferry.functions.rows import truncate_to_month
from tableferry.plans.ranges import KeyRange
from tableferry.sources.base import SourceTable
from tableferry.sources.dialects import SPARK

Month = date | None

SLICES_PER_MONTH = 8


@dataclass(frozen=True)
class ByMonth:
    """A partition column ``name`` that holds ``date_column`` truncated to the first of the month.

    Rows with a null date go into a separate partition, represented by None.
    """

    date_column: str
    name: str

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, truncate_to_month(self.date_column))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Like ``add_to``, but also rebalance by month, for input that has been shuffled."""
        return gathered(self.add_to(df), self.name, [df.columns[0], self.date_column])

    def is_among(self, months: Collection[Month]) -> Column:
        # Use SQL literals because PySpark can't pass a date before the year 1000 to the JVM.
        literals = ", ".join(SPARK.literal(month) for month in months if month)
        predicate = (
            expr(f"{quoted(self.name)} IN ({literals})") if literals else lit(False)
        )
        return predicate | column(self.name).isNull() if None in months else predicate

    def narrow(self, table: SourceTable, months: Collection[Month]) -> SourceTable:
        """Filter a source table to the given months. The result may include additional rows."""
        field = table.field(self.date_column)
        if not isinstance(field.dataType, (DateType, TimestampNTZType)):
            raise InvalidSpec(
                f"the month of {field.name!r} needs a date or a zoneless timestamp"
            )
        if None in months:
            return table

        def to_bound(day: date) -> date:
            return (
                day
                if isinstance(field.dataType, DateType)
                else datetime.combine(day, time())
            )

        return table.within(
            [
                KeyRange(
                    field.name, to_bound(month), _next_month_start(to_bound(month))
                )
                for month in sorted(months)
            ]
        )


def gathered(
    df: DataFrame, partition_column: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Rebalance by partition column so that each task doesn't write a small file per partition.

    Each partition is salted into a few buckets so that a skewed one doesn't overload a single
    task. Spark coalesces small shuffle partitions and splits those that are still too large.
    """
    salt = pmod(xxhash64(*map(column, salt_columns)), lit(SLICES_PER_MONTH))
    salted_df = df.withColumn("_slice", salt)
    return salted_df.hint("rebalance", column(partition_column), "_slice").drop(
        "_slice"
    )


def partition_values(months: Collection[Month]) -> list[str | None]:
    """Format months as catalog partition values."""
    return [month.isoformat() if month else None for month in months]


def month_from(partition_value: str | None) -> Month:
    return date.fromisoformat(partition_value) if partition_value else None


def _next_month_start(month_start: date) -> date | None:
    """Return the start of the next month, or None for December 9999, a common sentinel value."""
    if (month_start.year, month_start.month) == (date.max.year, date.max.month):
        return None
    return (month_start + timedelta(days=31)).replace(day=1)
