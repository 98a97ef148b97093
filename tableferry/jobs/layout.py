"""Jobs that optimize the file layout of the order lines table for reads."""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    min_by,
    regexp_extract,
    substring_index,
    when,
)

from tableferry.functions.frames import add_label_columns
from tableferry.functions.rows import truncate_to_month
from tableferry.jobs.shop import CHANGED_AT, LINE_KEY, LINES, ORDER_KEY, ShopEnvironment
from tableferry.operators.clustered import load_clustered
from tableferry.operators.compaction import compact_files
from tableferry.operators.load import DEFAULT_CONCURRENCY, read_source
from tableferry.session import checkpoint_rows, run_concurrently
from tableferry.sinks import ByMonth
from tableferry.sinks.months import month_from
from tableferry.sinks.version import FILE_BYTES, FILE_PATH

LOOKUP_COLUMNS = (ORDER_KEY, "product_id")
CLUSTERED_FILES = 64
MEAN_FILES_PER_MERGED_FILE = 4


def load_clustered_for_data_skipping(spark: SparkSession, folder: str) -> DataFrame:
    """Load and cluster the lines so an order or product lookup scans about 1/8 of the files.

    Returns the ``file_no`` in which each line is stored.
    """
    shop = ShopEnvironment(spark, folder, single_pass=True)
    result = load_clustered(
        shop.source, shop.warehouse, LINES, LOOKUP_COLUMNS, CLUSTERED_FILES
    )
    result.raise_if_failed()
    file_no = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).cast("int")
    loaded_df = shop.warehouse.read(LINES.target)
    return loaded_df.select(LINE_KEY, *LOOKUP_COLUMNS, file_no.alias("file_no"))


def compact_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append the lines in monthly batches, then compact the files smaller than the mean size.

    One compacted month is appended again to simulate a scheduler retry, which is a no-op. Returns
    every non-empty file from before or after compaction, with its outcome in ``fate``.
    """
    shop = ShopEnvironment(spark, folder)
    partitioning = ByMonth(CHANGED_AT, "load_month")
    lines_df = shop.rows(LINES)
    shop.warehouse.create_if_missing(lines_df.schema, LINES.target)
    # The source files can't be pruned by month, so stage all month partitions in a single pass.
    staged = shop.warehouse.stage(
        partitioning.add_to(lines_df), LINES.target, partitioning.name
    )

    def append_month(month: date) -> None:
        month_df = spark.read.schema(lines_df.schema).parquet(
            staged.partitions[month.isoformat()]
        )
        shop.warehouse.append(
            month_df, LINES.target, f"month_{month.year}_{month.month}"
        )

    run_concurrently(
        spark, append_month, map(month_from, staged.partitions), DEFAULT_CONCURRENCY
    )
    before_df = checkpoint_rows(_get_file_stats(shop))
    agg_exprs = count("*"), F.sum("file_bytes"), min_by("month", "file_bytes")
    num_files, total_bytes, smallest_month = before_df.agg(*agg_exprs).collect()[0]
    if num_files:
        target_bytes = MEAN_FILES_PER_MERGED_FILE * total_bytes // num_files
        threshold_bytes = math.ceil(total_bytes / num_files)
        compact_files(
            shop.warehouse, LINES.target, threshold_bytes, target_bytes, least_files=1
        )
        append_month(smallest_month)
    shop.warehouse.discard(staged)

    combined_df = add_label_columns(before_df, was_held=True).union(
        add_label_columns(_get_file_stats(shop), was_held=False)
    )
    existed_before = bool_or("was_held")
    exists_after = ~bool_and("was_held")
    outcome = (
        when(~existed_before, "new").when(exists_after, "kept").otherwise("merged")
    )
    files_df = combined_df.groupBy(
        "file_name", "file_bytes", "row_count", "amount"
    ).agg(
        outcome.alias("fate"), when(existed_before, F.min("month")).alias("load_month")
    )
    return files_df.select(
        "file_name", "fate", "load_month", "file_bytes", "row_count", "amount"
    )


def compact_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines by product range, write them partitioned by month, then compact the files.

    Each read partition writes a file to every month. Returns each ``line_month`` with its file
    count before and after compaction, and its final row count and total amount.
    """
    shop = ShopEnvironment(spark, folder)
    partitioning = ByMonth(CHANGED_AT, "line_month")
    lines_df = read_source(shop.source, replace(LINES, partition_column="product_id"))
    shop.warehouse.overwrite(
        partitioning.add_to(lines_df), LINES.target, partitioning.name
    )

    def get_month_stats(file_count_column: str) -> DataFrame:
        df = shop.warehouse.read(LINES.target).withColumn("file", input_file_name())
        return df.groupBy(partitioning.name).agg(
            count_distinct("file").alias(file_count_column),
            count("*").alias("row_count"),
            _total_amount(),
        )

    before_df = checkpoint_rows(
        get_month_stats("files_before").select(partitioning.name, "files_before")
    )
    compact_files(shop.warehouse, LINES.target)
    return before_df.join(get_month_stats("files_after"), partitioning.name, "full")


def _total_amount() -> Column:
    return coalesce(F.sum("line_total"), lit(0)).cast("decimal(31,6)").alias("amount")


def _get_file_stats(shop: ShopEnvironment) -> DataFrame:
    df = shop.warehouse.current(LINES.target).rows_by_file(shop.spark)
    file_name = substring_index(FILE_PATH, "/", -2)
    file_bytes = col(FILE_BYTES)
    return df.groupBy(file_name.alias("file_name"), file_bytes.alias("file_bytes")).agg(
        F.min(truncate_to_month(CHANGED_AT)).alias("month"),
        count("*").alias("row_count"),
        _total_amount(),
    )
