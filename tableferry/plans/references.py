"""Infer foreign keys from the values of id columns, tolerating orphaned values.

Pairwise joins are avoided by grouping all ids by value once, which maps each value to the set of
columns that contain it. Values with the same set are counted together, and only these few sets are
exploded into column pairs (as in SINDY; Kruse, Papenbrock and Naumann, 2015).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tableferry.functions.frames import create_local_df, union_all
from tableferry.functions.names import column
from tableferry.operators.audit import ForeignKey
from tableferry.plans.discovery import read_schema
from tableferry.sources import Source


def rank_references(
    source: Source,
    schema: str,
    id_type: type[IntegralType] = IntegralType,
    concurrency: int = 5,
) -> DataFrame:
    """Rank foreign key candidates: overlapping pairs of id columns where the parent is a key.

    A key is unique and non-null. Each row has the table, column and distinct count of both child
    and parent, the ``shared_values`` count, and ``containment``, the fraction of the child's values
    found in the parent. ``choice_no`` ranks a child's parents by Jaccard similarity, since small
    ids are contained in every large dense key. ``child_is_key`` indicates whether the child column
    is also a key.
    """
    tables = read_schema(source, schema, concurrency)
    columns = sorted(
        (name, field.name)
        for name, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, id_type)
    )
    empty_df = create_local_df(source.spark, [], "column_no int, value bigint")
    pairs_df = _count_overlaps(union_all([empty_df, *_unpivot_ids(tables, columns)]))

    def lookup_names(side: str) -> list[Column]:
        parts = {
            "table": [table for table, _ in columns],
            "column": [name for _, name in columns],
        }
        return [
            get(lit(values).cast("array<string>"), side).alias(f"{side}_{part}")
            for part, values in parts.items()
        ]

    shared_count = col("shared_values")
    child_count = col("child_values")
    similarity = shared_count / (child_count + col("parent_values") - shared_count)
    rank_window = Window.partitionBy("child").orderBy(similarity.desc(), "parent")
    return pairs_df.where(
        (col("child") != col("parent")) & col("parent_is_key")
    ).select(
        *lookup_names("child"),
        *lookup_names("parent"),
        "child_values",
        "parent_values",
        "shared_values",
        (shared_count / child_count).alias("containment"),
        row_number().over(rank_window).alias("choice_no"),
        "child_is_key",
    )


def infer_foreign_keys(
    ranked_df: DataFrame, least_containment: float = 0.9
) -> list[ForeignKey]:
    """Return the top matches from ``rank_references`` as input for ``audit.count_orphans``.

    Child columns that are keys themselves are excluded, since sequential ids overlap by chance.
    """
    is_likely = (col("choice_no") == 1) & (col("containment") >= least_containment)
    matches_df = ranked_df.where(is_likely & ~col("child_is_key"))
    names_df = matches_df.select(
        "child_table", "child_column", "parent_table", "parent_column"
    )
    return [ForeignKey(*row) for row in sorted(names_df.collect())]


def _unpivot_ids(
    tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]
) -> list[DataFrame]:
    """Unpivot the id columns into ``column_no`` and ``value``, scanning each table once."""
    structs: dict[str, list[Column]] = {}
    for column_no, (table, name) in enumerate(columns):
        value = column(name).cast("bigint").alias("value")
        structs.setdefault(table, []).append(
            struct(lit(column_no).alias("column_no"), value)
        )
    return [tables[table].select(inline(array(*ids))) for table, ids in structs.items()]


def _count_overlaps(ids_df: DataFrame) -> DataFrame:
    """Count the distinct values shared by each ``child`` and ``parent`` column.

    Pairing a column with itself gives its own distinct count.
    """
    is_unique = col("value").isNotNull() & (count("*") == 1)
    # Map-side aggregation limits skew; after this step a hot value is one row per column.
    values_df = ids_df.groupBy("value", "column_no").agg(is_unique.alias("is_once"))
    column_set = sort_array(collect_list(struct("column_no", "is_once"))).alias(
        "holders"
    )
    sets_df = (
        values_df.groupBy("value")
        .agg(column_set)
        .groupBy("holders")
        .agg(count("value").alias("n"))
    )
    pairs_df = (
        sets_df.withColumn("one", explode("holders"))
        .withColumn("other", explode("holders"))
        .groupBy(
            col("one.column_no").alias("child"), col("other.column_no").alias("parent")
        )
        .agg(F.sum("n").alias("values"), bool_and("one.is_once").alias("is_key"))
    )

    def get_stat(side: str, stat: str) -> Column:
        value = when(col("child") == col("parent"), col(stat))
        return F.max(value).over(Window.partitionBy(side)).alias(f"{side}_{stat}")

    stats = (
        get_stat(side, stat)
        for side in ("parent", "child")
        for stat in ("values", "is_key")
    )
    pairs_df = pairs_df.select(
        "child", "parent", col("values").alias("shared_values"), *stats
    )
    return pairs_df.where(col("shared_values") > 0)
