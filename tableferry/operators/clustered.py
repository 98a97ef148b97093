"""Cluster a table on multiple columns so that a lookup on any of them can skip most files.

Rows are split into slabs of equal row count along the first column, each slab again along the
second, and so on (Sort-Tile-Recursive; Leutenegger, Lopez and Edgington, 1997). Each tile becomes a
file. With d columns and n files, a value falls into about one in ``n ** (1 / d)`` files.

Unlike Z-order ranges, tiles never overlap. Because every split point is a quantile within its own
slab, tiles stay evenly sized regardless of skew or correlation between columns.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tableferry.errors import InvalidSpec
from tableferry.functions.names import column
from tableferry.functions.rows import has_variable_width
from tableferry.operators.load import attempt_load, read_source
from tableferry.plans.specs import LoadResult, LoadSpec
from tableferry.session import checkpoint_rows
from tableferry.sinks import ParquetWarehouse
from tableferry.sources import Source

# This sample size keeps each slab within about 3% of its target row count.
SAMPLES_PER_SLAB = 1_000
# These two limits bound the size of the broadcast split points (about one per file).
MAX_FILES = 200_000
PREFIX_LENGTH = 64
# A single task sorts each slab's sample, so larger fanouts are applied in multiple steps.
MAX_FANOUT = 256
SAMPLING_RESOLUTION = 2**40


def load_clustered(
    source: Source,
    warehouse: ParquetWarehouse,
    spec: LoadSpec,
    lookup_columns: Sequence[str],
    n_files: int,
) -> LoadResult:
    """Load a table into at most ``n_files`` clustered files with roughly equal row counts.

    The source is read once into a working copy. Only its lookup columns are scanned to compute the
    split points, and the data is then shuffled once.
    """
    if not lookup_columns or not 1 <= n_files <= MAX_FILES:
        raise InvalidSpec(
            f"name at least one lookup column, and from 1 to {MAX_FILES} files"
        )

    def write(rows: DataFrame) -> None:
        with warehouse.working_copy(rows, spec.target) as working_df:
            warehouse.write(
                partition_by_tile(working_df, lookup_columns, n_files),
                spec.target,
                spec.mode,
            )

    read = partial(read_source, source, spec)
    return attempt_load(source, warehouse, spec.target, spec.mode, read, write)


def partition_by_tile(
    rows: DataFrame, col_names: Sequence[str], n_tiles: int
) -> DataFrame:
    """Repartition a file-backed DataFrame into one partition per tile, sorted by the last column.

    Ties, including nulls, are broken by a hash of the row's scan position, which is stable across
    task retries. Equal values can therefore be split, so a frequent value spans several tiles.
    """
    n_rows, n_slabs = rows.count(), 1
    tiled_df = rows.withColumns(
        {
            "_draw": xxhash64(monotonically_increasing_id()),
            "_first_tile": lit(0).cast("bigint"),
            "_n_tiles": lit(n_tiles).cast("bigint"),
        }
    )
    for level, col_name in enumerate(col_names):
        # Round first so that floating-point error does not push an exact root to the next integer.
        remaining_fanout = math.ceil(
            round(math.ceil(n_tiles / n_slabs) ** (1 / (len(col_names) - level)), 9)
        )
        while (fanout := min(remaining_fanout, MAX_FANOUT)) > 1:
            n_slabs = n_slabs * fanout
            remaining_fanout = math.ceil(remaining_fanout / fanout)
            sample_fraction = SAMPLES_PER_SLAB * n_slabs / max(n_rows, 1)
            tiled_df = _split_slabs(
                tiled_df.withColumn("_place", _place(rows, col_name)),
                fanout,
                sample_fraction,
            )
    return (
        tiled_df.repartitionById(n_tiles, col("_first_tile").cast("int"))
        .select(*map(column, rows.columns))
        .sortWithinPartitions(*map(column, reversed(col_names)))
    )


def _place(rows: DataFrame, col_name: str) -> Column:
    is_variable_width = has_variable_width(rows.select(column(col_name)).schema[0])
    value = (
        substring(column(col_name), 1, PREFIX_LENGTH)
        if is_variable_width
        else column(col_name)
    )
    return struct(value.alias("value"), "_draw")


def _split_slabs(tiled_df: DataFrame, fanout: int, share: float) -> DataFrame:
    """Split each slab and its tile range into ``fanout`` slabs at the quantiles of ``_place``.

    ``share`` is the fraction of rows sampled to estimate the quantiles.
    """
    n_tiles, slab = col("_n_tiles"), col("_slab")

    def get_tile_offset(slab_index: Column) -> Column:
        return floor(slab_index * n_tiles / fanout)

    def get_lower_bound(slab_index: Column) -> Column:
        return get(
            "_sample",
            (size("_sample") * get_tile_offset(slab_index) / n_tiles).cast("int"),
        )

    sample_df = tiled_df.where(
        pmod("_draw", lit(SAMPLING_RESOLUTION)) < share * SAMPLING_RESOLUTION
    )
    sample_df = sample_df.groupBy("_first_tile", "_n_tiles").agg(
        sort_array(collect_list("_place")).alias("_sample")
    )
    split_points = transform(sequence(lit(1), lit(fanout - 1)), get_lower_bound).alias(
        "_cuts"
    )
    split_points = broadcast(
        checkpoint_rows(sample_df.select("_first_tile", split_points))
    )

    # Binary search for the number of split points at or below the row's sort key.
    assigned_df = tiled_df.join(split_points, "_first_tile", "left").withColumn(
        "_slab", lit(0)
    )
    for step in (2**power for power in reversed(range((fanout - 1).bit_length()))):
        is_at_or_above = get("_cuts", slab + step - 1) <= col("_place")
        assigned_df = assigned_df.withColumn(
            "_slab", when(is_at_or_above, slab + step).otherwise(slab)
        )
    tile_range_cols = {
        "_first_tile": col("_first_tile") + get_tile_offset(slab),
        "_n_tiles": greatest(get_tile_offset(slab + 1) - get_tile_offset(slab), lit(1)),
    }
    return assigned_df.withColumns(tile_range_cols).drop("_cuts", "_slab", "_place")
