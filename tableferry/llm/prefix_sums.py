"""Distributed prefix sums, global or per group, that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    from_json,
    get,
    isnotnull,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tableferry.llm.frames import checkpoint_df

ROWS_PER_RANGE = 50_000
RANGES_PER_TASK = 4
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 16


class PrefixSums:
    """Exclusive prefix sums of the ``values`` columns, with rows sorted by ``order``.

    Rows are range-partitioned using sampled keys as boundaries. Each range's total carries over
    to the next, and a window function adds the running sum within the range. If ``within`` is set,
    sums restart for each value of that column, and a large group simply spans multiple ranges.

    Range assignment depends only on a row's key, so it is deterministic across task retries. This
    also allows the sums to be computed on a narrow projection and then applied to the full rows.
    ``narrow_df`` is read three times and should be checkpointed. Nulls sort first, and the order
    of rows with equal keys is unspecified.
    """

    def __init__(
        self,
        narrow_df: DataFrame,
        order: Sequence[str],
        values: Sequence[str],
        within: str | None = None,
    ):
        self._order = list(order)
        self._values = list(values)
        self._groups = [within] if within else []
        self._key = struct(*self._groups, *order)
        self._range_no = self._cut(narrow_df)
        self._carries = checkpoint_df(self._carries_of(narrow_df))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``range_no`` and ``<value>_carry``, the sum carried over from preceding ranges."""
        # There is at most one carry per range, so at most MAX_RANGES rows are broadcast.
        df = df.withColumn("range_no", self._range_no)
        df = df.join(broadcast(self._carries), "range_no", "left")
        is_same_group = lit(True)
        for name in self._groups:
            is_same_group &= col(name).eqNullSafe(col("carried")[name])
        carries = {
            f"{name}_carry": coalesce(when(is_same_group, col("carried")[name]), lit(0))
            for name in self._values
        }
        return df.withColumns(carries).drop("carried")

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``<value>_before``, the sum over all preceding rows in the same group."""
        range_window = Window.partitionBy("range_no", *self._groups).orderBy(
            *self._order
        )
        range_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            f"{name}_before": col(f"{name}_carry")
            + F.sum(name).over(range_window)
            - col(name)
            for name in self._values
        }
        carry_columns = (f"{name}_carry" for name in self._values)
        return self.locate(df).withColumns(sums).drop("range_no", *carry_columns)

    def _cut(self, narrow_df: DataFrame) -> Column:
        """Build an expression that finds a row's range by binary search over sampled boundaries."""
        n_rows = narrow_df.count()
        n_partitions = int(
            narrow_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_ranges = min(
            max(RANGES_PER_TASK * n_partitions, n_rows // ROWS_PER_RANGE), MAX_RANGES
        )

        keys = narrow_df.select(self._key.alias("key"))
        sample = keys.sample(
            min(1.0, n_ranges * SAMPLES_PER_RANGE / max(n_rows, 1)), seed=0
        )
        sample = sample.agg(sort_array(collect_list("key")).alias("keys"))
        step = floor(size("keys") / n_ranges) + 1
        boundary_keys = F.filter("keys", lambda _, index: (index + 1) % step == 0)
        boundaries_json = sample.select(to_json(boundary_keys)).collect()[0][0]
        boundaries = from_json(
            lit(boundaries_json), ArrayType(keys.schema["key"].dataType)
        )

        strides = lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])
        return aggregate(
            strides,
            lit(0),
            lambda acc, stride: acc
            + when(get(boundaries, acc + stride - 1) <= self._key, stride).otherwise(0),
        )

    def _carries_of(self, narrow_df: DataFrame) -> DataFrame:
        """Compute the carry into each range after the first.

        A carry holds the last group of the previous range and that group's running totals.
        """
        totals = narrow_df.groupBy(self._range_no.alias("range_no"), *self._groups)
        totals = totals.agg(*(F.sum(name).alias(name) for name in self._values))
        last_group = F.max(struct(*self._groups, *self._values)).alias("last")
        # Only one row per range remains, regardless of group count, so one partition is enough.
        range_ends = totals.groupBy("range_no").agg(last_group).repartition(1)
        range_ends = range_ends.select("range_no", "last.*")

        group_window = Window.partitionBy(*self._groups).orderBy("range_no")
        sums = (F.sum(name).over(group_window).alias(name) for name in self._values)
        next_range = (
            lead("range_no").over(Window.orderBy("range_no")).alias("following")
        )
        carries = range_ends.select(
            next_range, struct(*self._groups, *sums).alias("carried")
        )
        return carries.where(isnotnull("following")).withColumnRenamed(
            "following", "range_no"
        )
