"""Validate constraints that are not enforced on copied tables: keys, foreign keys and totals.

Every check pre-aggregates before the shuffle, so a skewed key contributes one row per task
instead of overloading a single task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tableferry.functions.frames import create_local_df, union_all
from tableferry.functions.names import column
from tableferry.functions.rows import row_hash


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates. Nulls compare equal and strings compare exactly.

    The columns are ``row_count``, ``distinct_rows``, ``distinct_keys``, ``repeated_keys`` and
    ``most_rows_per_key``. Rows with the same key are distinguished by a 128-bit digest.
    """
    digest_cols = [
        row_hash(df.columns, seed).alias(f"_digest_{seed}") for seed in (1, 2)
    ]
    row_counts_df = df.groupBy(*map(column, keys), *digest_cols).agg(
        F.count("*").alias("_copies")
    )
    key_counts_df = row_counts_df.groupBy(*map(column, keys)).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_variants")
    )
    return key_counts_df.agg(
        _or_zero(F.sum("_rows")).alias("row_count"),
        _or_zero(F.sum("_variants")).alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
        _or_zero(F.max("_rows")).alias("most_rows_per_key"),
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count ``child_rows``, ``null_rows``, ``orphan_rows`` and ``orphan_keys`` per foreign key.

    Child and parent values for all foreign keys go through one aggregation per key type, so each
    table is scanned once per key type and there is no join for a hot key to skew.
    """
    key_structs: dict[tuple[str, str], list[Column]] = defaultdict(list)
    for index, fk in enumerate(foreign_keys):
        key_type = (
            tables[fk.parent_table].schema[fk.parent_column].dataType.simpleString()
        )
        for table, col_name, is_child in (
            (fk.child_table, fk.child_column, True),
            (fk.parent_table, fk.parent_column, False),
        ):
            key_struct = struct(
                lit(index).alias("link"),
                column(col_name).alias("key"),
                lit(is_child).alias("is_child"),
            )
            key_structs[key_type, table].append(key_struct)

    def count_orphans_for_type(target_type: str) -> DataFrame:
        values_df = union_all(
            tables[table].select(inline(array(*structs)))
            for (key_type, table), structs in key_structs.items()
            if key_type == target_type
        )
        key_counts_df = values_df.groupBy("link", "key").agg(
            count_if("is_child").alias("rows"), bool_and("is_child").alias("unknown")
        )
        is_orphan = col("key").isNotNull() & col("unknown")
        return key_counts_df.groupBy("link").agg(
            F.sum("rows").alias("child_rows"),
            F.sum(when(col("key").isNull(), col("rows"))).alias("null_rows"),
            F.sum(when(is_orphan, col("rows"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    counts_df = union_all(
        count_orphans_for_type(key_type)
        for key_type in sorted({key_type for key_type, _ in key_structs})
    )
    fk_names_df = create_local_df(
        counts_df.sparkSession,
        [
            (index, fk.child_table, fk.child_column)
            for index, fk in enumerate(foreign_keys)
        ],
        "link int, child_table string, child_column string",
    )
    return fk_names_df.join(counts_df, "link", "left").drop("link").fillna(0)


def find_mismatched_totals(
    headers_df: DataFrame,
    lines_df: DataFrame,
    key: str,
    total_col: str,
    amount_col: str,
    tolerance: Decimal,
) -> DataFrame:
    """Return the keys whose header total does not reconcile with their line items.

    Each row includes the header total, ``line_count`` and ``line_sum``. ``problem`` is the first of
    no_header, no_lines, no_total and mismatch that applies.
    """
    line_totals_df = lines_df.groupBy(column(key)).agg(
        F.count("*").alias("line_count"), F.sum(column(amount_col)).alias("line_sum")
    )
    header_totals_df = headers_df.select(
        column(key), column(total_col), lit(True).alias("has_header")
    )
    line_sum = coalesce(
        "line_sum", lit(0).cast(line_totals_df.schema["line_sum"].dataType)
    )
    problem = (
        when(col("has_header").isNull(), "no_header")
        .when(col("line_count").isNull(), "no_lines")
        .when(column(total_col).isNull(), "no_total")
        .when(F.abs(column(total_col) - line_sum) > lit(tolerance), "mismatch")
    )
    return (
        header_totals_df.join(line_totals_df, key, "full")
        .select(
            column(key),
            problem.alias("problem"),
            column(total_col),
            _or_zero(col("line_count")).alias("line_count"),
            line_sum.alias("line_sum"),
        )
        .where(col("problem").isNotNull())
    )


def _or_zero(count: Column) -> Column:
    return coalesce(count, lit(0))
