"""Choose a fetch size based on a table's measured row sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least, lit

from tableferry.functions.rows import estimate_row_bytes
from tableferry.plans.specs import DEFAULT_FETCH_SIZE

BATCH_BYTES = 64 * 1024 * 1024


def measure_rows(
    df: DataFrame,
    batch_bytes: int = BATCH_BYTES,
    max_fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """Return one row with ``row_count``, ``total_bytes``, ``max_row_bytes`` and ``fetch_rows``.

    ``fetch_rows`` keeps a batch within ``batch_bytes`` even if every row has the maximum size,
    since large values tend to be stored together.
    """
    stats_df = df.select(estimate_row_bytes(df.schema).alias("bytes")).agg(
        count("*").alias("row_count"),
        coalesce(F.sum("bytes"), lit(0)).alias("total_bytes"),
        coalesce(F.max("bytes"), lit(0)).alias("max_row_bytes"),
    )
    rows_per_batch = expr(f"{batch_bytes} DIV greatest(max_row_bytes, 1)")
    fetch_rows = greatest(least(rows_per_batch, lit(max_fetch_size)), lit(1))
    return stats_df.withColumn("fetch_rows", fetch_rows.cast("int"))
