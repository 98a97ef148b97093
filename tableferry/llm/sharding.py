"""Split rows into contiguous shards of roughly equal size using prefix sums of row sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    least,
    length,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tableferry.llm.frames import to_utf8_bytes, checkpoint_df, pack_rows, unpack_rows
from tableferry.llm.prefix_sums import PrefixSums


def line_bytes(text: Column) -> Column:
    """Return the text's UTF-8 byte length plus one separator byte. Null text counts as 1 byte."""
    return length(to_utf8_bytes(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's consecutive index within its shard.

    Rows are sorted by ``order_by`` and split at equal intervals of cumulative size. Each row goes
    to the shard containing its midpoint, so a shard deviates from its target size by less than the
    largest row. A row larger than the target size can leave a shard empty. Rows are shuffled once.

    Null or negative sizes count as 0, and null keys sort first. Rows that tie on sort key and size,
    such as duplicates, get adjacent positions. Empty input produces empty output. Existing
    ``shard`` and ``slot`` columns are overwritten. ``df`` is read twice and must not change
    between reads.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keys = struct(*(key.alias(f"key_{index}") for index, key in enumerate(order_by)))
    packed = pack_rows(
        df, keys=keys, size=greatest(size.cast("long"), lit(0)), one=lit(1)
    )
    row_sizes = checkpoint_df(packed.drop("row"))
    sums = PrefixSums(row_sizes, order=["keys", "size"], values=["size", "one"])
    total_size = row_sizes.agg(F.sum("size")).collect()[0][0] or 1

    # Double the midpoint to keep it an integer, and use decimals so the product cannot overflow.
    doubled_midpoint = (2 * col("size_before") + col("size")).cast("decimal(20,0)")
    shard = call_function("div", doubled_midpoint * n_shards, lit(2 * total_size))
    shard = least(shard, lit(n_shards - 1)).cast("int")

    offsets = sums.add_to(row_sizes).groupBy(shard.alias("shard"))
    offsets = offsets.agg(F.min("one_before").alias("first_row"))
    sharded = (
        sums.add_to(packed).withColumn("shard", shard).join(broadcast(offsets), "shard")
    )
    return unpack_rows(
        sharded, shard=col("shard"), slot=col("one_before") - col("first_row")
    )


def assign_shuffled_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    id_columns: Sequence[Column],
    seed: int = 0,
) -> DataFrame:
    """Assign shards like ``assign_shards``, in a random order that is reproducible by seed.

    Rows with the same ``id_columns``, such as the few copies produced by mixing, are numbered
    first. This costs a second shuffle but spreads the copies apart, so a batch does not contain
    the same document back to back.
    """
    hashed = pack_rows(df, size=size, draw=xxhash64(lit(seed), *id_columns))
    copy_number = row_number().over(Window.partitionBy("draw").orderBy("size"))
    with_sort_key = hashed.withColumn("place", xxhash64("draw", copy_number))
    sharded = assign_shards(with_sort_key, n_shards, col("size"), [col("place")])
    return unpack_rows(sharded, shard=col("shard"), slot=col("slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned into ``shard=N`` directories, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
