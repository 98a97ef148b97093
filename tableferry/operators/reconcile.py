"""Source-to-target reconciliation, from row counts down to column-level diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tableferry.functions.frames import add_label_columns, union_all
from tableferry.functions.names import column, resolve_name, quoted
from tableferry.functions.rows import truncate_to_month, row_hash
from tableferry.operators.load import open_table
from tableferry.plans.specs import LoadSpec
from tableferry.session import run_concurrently
from tableferry.sinks import Warehouse
from tableferry.sinks.schemas import project_to_schema, shared_schema
from tableferry.sources import FrameTable, Source


def compare_extents(
    source: Source, warehouse: Warehouse, specs: Sequence[LoadSpec], changed_at: str
) -> DataFrame:
    """Compare the row count and latest ``changed_at`` value of each target with its source.

    Aggregation is pushed down to the source, so no table rows are transferred. A missing target
    has null metrics and is never ``in_step``.
    """

    def compute_metrics(spec: LoadSpec) -> DataFrame:
        sides = {"source": open_table(source, spec)}
        if warehouse.exists(spec.target):
            sides["target"] = FrameTable(warehouse.read(spec.target))
        return union_all(
            add_label_columns(
                table.extent(changed_at), target=str(spec.target), side=side
            )
            for side, table in sides.items()
        )

    def pivot_metric(side: str, metric: str) -> Column:
        return F.max(when(col("side") == side, col(metric)))

    in_sync = expr("source_rows <=> target_rows AND source_newest <=> target_newest")
    return (
        union_all(run_concurrently(warehouse.spark, compute_metrics, specs))
        .groupBy("target")
        .agg(
            pivot_metric("source", "row_count").alias("source_rows"),
            pivot_metric("target", "row_count").alias("target_rows"),
            pivot_metric("source", "newest").alias("source_newest"),
            pivot_metric("target", "newest").alias("target_newest"),
        )
        .withColumn("in_step", in_sync)
    )


def compare_by_month(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    revision: str,
    date_column: str,
) -> DataFrame:
    """Count the total and unmatched rows in the source and target for each month.

    Compares only shared columns and the highest ``revision`` per key, which must be non-null.
    Rows are hashed before a single shuffle that both selects the latest revision and matches
    source to target. Returns ``month``, ``source_rows``, ``copy_rows``, ``source_only``,
    ``copy_only`` and ``in_sync``.
    """
    schema = shared_schema(source_df.schema, target_df.schema)
    sides = {"source": source_df, "copy": target_df}
    hashed_df = union_all(
        project_to_schema(df, schema).select(
            column(key).alias("key"),
            column(revision).alias(f"{side}_revision"),
            lit(None).alias(f"{other_side}_revision"),
            truncate_to_month(date_column).alias("month"),
            row_hash(schema.names).alias("digest"),
        )
        for (side, df), other_side in zip(sides.items(), reversed(sides))
    )
    paired_df = hashed_df.groupBy("key").agg(
        *(
            max_by(name, f"{side}_revision").alias(f"{side}_{name}")
            for side in sides
            for name in ("month", "digest")
        )
    )
    entries = [
        struct(
            lit(side).alias("side"),
            col(f"{side}_month").alias("month"),
            col(f"{side}_digest").isNotNull().alias("present"),
        )
        for side in sides
    ]
    is_mismatch = ~col("source_digest").eqNullSafe(col("copy_digest"))
    is_side = {side: col("side") == side for side in sides}
    return (
        paired_df.select(inline(array(*entries)), is_mismatch.alias("differs"))
        .where("present")
        .groupBy("month")
        .agg(
            *(count_if(is_side[side]).alias(f"{side}_rows") for side in sides),
            *(
                count_if(is_side[side] & col("differs")).alias(f"{side}_only")
                for side in sides
            ),
            bool_and(~col("differs")).alias("in_sync"),
        )
    )


def diff_rows(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Compute the changes a refresh would apply to a target with one row per key.

    Returns the key, ``change_type`` (insert, update or delete) and, for updates,
    ``changed_columns``: the shared columns that differ, in source order. Comparisons are
    null-safe; numbers are compared by value and strings exactly.
    """
    schema = shared_schema(source_df.schema, target_df.schema)
    source_side, target_side = (
        project_to_schema(df, schema).withColumn("_present", lit(True)).alias(side)
        for side, df in (("source", source_df), ("copy", target_df))
    )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(quoted("source", name)), col(quoted("copy", name))

    def get_name_if_changed(name: str) -> Column:
        source_col, target_col = get_column_pair(name)
        return when(~source_col.eqNullSafe(target_col), name)

    changed_columns = concat_ws(
        ",", *(get_name_if_changed(name) for name in schema.names if name != key)
    )
    in_source, in_target = get_column_pair("_present")
    change_type = (
        when(in_target.isNull(), "insert")
        .when(in_source.isNull(), "delete")
        .when(changed_columns != "", "update")
    )
    return (
        source_side.join(target_side, key, "full")
        .select(
            column(key),
            change_type.alias("change_type"),
            when(in_source & in_target, changed_columns).alias("changed_columns"),
        )
        .where(col("change_type").isNotNull())
    )


def schema_drift(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Report the schema changes an overwrite would cause, with non-null counts for both sides.

    Returns ``column_name``, ``drift`` (added, dropped, retyped or same), ``target_type``,
    ``source_type``, ``target_values`` and ``source_values``.
    """

    def summarize_columns(df: DataFrame, side: str) -> DataFrame:
        entries = [
            struct(
                lit(resolve_name(field.name, target_df.columns) or field.name).alias(
                    "column_name"
                ),
                lit(field.dataType.simpleString()).alias(f"{side}_type"),
                count(column(field.name)).alias(f"{side}_values"),
            )
            for field in df.schema
        ]
        return df.agg(array(*entries).alias("entries")).select(inline("entries"))

    drift = (
        when(col("target_type").isNull(), "added")
        .when(col("source_type").isNull(), "dropped")
        .when(col("target_type") != col("source_type"), "retyped")
        .otherwise("same")
    )
    joined_df = summarize_columns(target_df, "target").join(
        summarize_columns(source_df, "source"), "column_name", "full"
    )
    return joined_df.withColumn("drift", drift).select(
        "column_name",
        "drift",
        "target_type",
        "source_type",
        "target_values",
        "source_values",
    )
