"""Detect drift between a source table and its copy using a hash tree over key ranges.

Both sides are first aggregated into row counts and checksums over wide key ranges. Only mismatched
ranges are aggregated again at a narrower width, and only those that still differ at the narrowest
width are compared row by row. Shuffle volume and repair writes scale with the amount of drift
rather than the table size.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, first, lit, struct, when
from pyspark.sql.types import IntegralType

from tableferry.errors import InvalidSpec, LoadFailed, SchemaMismatch
from tableferry.functions.frames import add_label_columns, union_all
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column, resolve_name, quoted
from tableferry.functions.rows import checksum, row_hash
from tableferry.operators.deferred import CompactionPolicy
from tableferry.operators.load import open_table, read_table
from tableferry.operators.merge import replace_keys
from tableferry.plans.ranges import KeyRange, covering_ranges
from tableferry.plans.specs import LoadSpec
from tableferry.session import checkpoint_rows
from tableferry.sinks import ByMonth, ParquetWarehouse
from tableferry.sinks.schemas import project_to_schema, shared_schema
from tableferry.sources import FrameTable, Source, SourceTable

RANGE_WIDTHS = (2**24, 2**18, 2**12)
# Up to LISTED_RANGES mismatched ranges are coalesced into at most PUSHED_RANGES source predicates.
LISTED_RANGES = 100_000
PUSHED_RANGES = 32


def locate_drift(
    source: Source,
    spec: LoadSpec,
    copy: DataFrame,
    key: str,
    widths: Sequence[int] = RANGE_WIDTHS,
) -> DataFrame:
    """Find the integer key ranges, at each width, where the source and its copy differ.

    Returns ``range_width``, ``range_no`` (the key floor-divided by the width), and the total
    ``source_rows`` and ``copy_rows`` in that range. The last width is always 1 and identifies the
    drifted keys. Only shared columns are compared, using null-safe equality. A different number
    of duplicates also counts as drift, and rows with a null key are ignored.

    Checksums are computed in Spark because it has no hash function in common with the databases.
    The source is therefore read in full once, and later reads only cover the mismatched ranges.
    """
    level_dfs, drifted_df = _drill_down(source, spec, copy, key, widths)
    return union_all([*level_dfs, _select_range_report(drifted_df, 1)])


def repair_drift(
    source: Source,
    warehouse: ParquetWarehouse,
    spec: LoadSpec,
    key: str,
    layout: ByMonth | None = None,
    folding: CompactionPolicy | None = CompactionPolicy(),
    widths: Sequence[int] = RANGE_WIDTHS,
) -> DataFrame:
    """Reconcile the target with its source, changing only the keys that have drifted.

    Returns each drifted ``key``, as a bigint, with its ``repair``: 'inserted', 'updated' or
    'deleted'. Replacement rows come from the detection scan, so this reads no more source data
    than ``locate_drift``. Changes are committed atomically; see ``upsert`` for ``layout`` and
    ``folding``. The target is not modified if there is no drift.

    Duplicate keys in the target are reduced to one row, rows with a null key are left as is, and
    source-only columns are ignored. Nothing is written if a drifted key is duplicated in the source
    (``LoadFailed``), or if the source has dropped or widened a target column (``SchemaMismatch``).
    """
    target_df = warehouse.read(spec.target)
    copy = target_df.drop(layout.name) if layout else target_df
    source_columns = spec.columns or open_table(source, spec).schema.names
    if dropped_columns := [
        name for name in copy.columns if not resolve_name(name, source_columns)
    ]:
        raise SchemaMismatch(
            f"repaired rows would lose their {', '.join(dropped_columns)}"
        )

    key_field = FrameTable(copy).field(key)
    _, drifted_df = _drill_down(source, spec, copy, key, widths)
    drifted_df = checkpoint_rows(drifted_df)
    if duplicate := drifted_df.where("source_rows > 1").select("range_no").first():
        raise LoadFailed(
            f"the source has several rows with {key_field.name} {duplicate.range_no}"
        )

    keys_df = drifted_df.select(col("range_no").cast(key_field.dataType))
    upserts_df = drifted_df.where("source_rows = 1").select("source_row.*")
    replace_keys(
        warehouse, spec.target, keys_df, upserts_df, key_field.name, layout, folding
    )
    repair_action = (
        when(col("copy_rows") == 0, "inserted")
        .when(col("source_rows") == 0, "deleted")
        .otherwise("updated")
    )
    return drifted_df.select(
        col("range_no").alias(key_field.name), repair_action.alias("repair")
    )


def _drill_down(
    source: Source, spec: LoadSpec, copy: DataFrame, key: str, widths: Sequence[int]
) -> tuple[list[DataFrame], DataFrame]:
    """Return the mismatched ranges at each width and the drifted keys within the narrowest."""
    table = open_table(source, spec)
    copy_table = FrameTable(copy)
    key = table.field(key).name
    if not isinstance(table.schema[key].dataType, IntegralType):
        raise InvalidSpec(f"ranges of {key!r} need an integer column")
    if any(wide % narrow or wide <= narrow for wide, narrow in pairwise([*widths, 1])):
        raise InvalidSpec(
            "each width must be a multiple of the next, and the last above 1"
        )

    rows = _union_source_and_copy(table, spec, copy_table, key)
    level_dfs = []
    for width in widths:
        mismatched_df = checkpoint_rows(_differing_ranges(rows, key, width))
        level_dfs.append(mismatched_df)
        if (scan_ranges := _get_covering_ranges(mismatched_df, key, width)) is not None:
            table = open_table(source, spec).within(scan_ranges)
            copy_table = FrameTable(copy).within(scan_ranges)
        rows = _union_source_and_copy(table, spec, copy_table, key).withColumn(
            "_range_no", _range_no(key, width)
        )
        rows = (
            KeySet(mismatched_df.select("range_no"))
            .narrow(rows, "_range_no")
            .drop("_range_no")
        )
    return level_dfs, _differing_keys(rows, key)


def _range_no(key: str, width: int) -> Column:
    """Floor-divide the key. DIV alone truncates toward zero; doubles lose precision on large ids."""
    return expr(f"{quoted(key)} DIV {width}L - IF({quoted(key)} % {width}L < 0, 1, 0)")


def _union_source_and_copy(
    table: SourceTable, spec: LoadSpec, copy_table: SourceTable, key: str
) -> DataFrame:
    """Union both sides on their shared columns, with ``_sign`` 1 for source and -1 for copy rows."""
    dfs_by_sign = {1: read_table(table, spec), -1: copy_table.read()}
    schema = shared_schema(dfs_by_sign[1].schema, dfs_by_sign[-1].schema)
    signed_dfs = (
        add_label_columns(project_to_schema(df, schema), _sign=sign)
        for sign, df in dfs_by_sign.items()
    )
    return union_all(signed_dfs).where(column(key).isNotNull())


def _differing_ranges(rows: DataFrame, key: str, width: int) -> DataFrame:
    signed_hash = row_hash(rows.columns[1:]).cast("decimal(19,0)") * col("_sign")
    range_stats_df = rows.groupBy(_range_no(key, width).alias("range_no")).agg(
        *_side_counts(), checksum(signed_hash).alias("gap")
    )
    is_mismatched = (col("source_rows") != col("copy_rows")) | (col("gap") != 0)
    return _select_range_report(range_stats_df.where(is_mismatched), width)


def _differing_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each drifted key as ``range_no``, with both row counts and its ``source_row``, if any.

    Column values are compared directly, so this step is unaffected by hash collisions.
    """
    row_struct = struct(*map(column, rows.columns[1:])).alias("row")
    row_counts_df = rows.groupBy(_range_no(key, 1).alias("range_no"), row_struct).agg(
        *_side_counts()
    )
    key_stats_df = row_counts_df.groupBy("range_no").agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("source_rows", "copy_rows")
        ),
        bool_or(col("source_rows") != col("copy_rows")).alias("differs"),
        first(when(col("source_rows") > 0, col("row")), True).alias("source_row"),
    )
    return key_stats_df.where("differs")


def _side_counts() -> tuple[Column, Column]:
    sign = col("_sign")
    return count_if(sign > 0).alias("source_rows"), count_if(sign < 0).alias(
        "copy_rows"
    )


def _select_range_report(ranges: DataFrame, width: int) -> DataFrame:
    range_width = lit(width).cast("bigint").alias("range_width")
    return ranges.select(range_width, "range_no", "source_rows", "copy_rows")


def _get_covering_ranges(
    mismatched_df: DataFrame, key: str, width: int
) -> list[KeyRange] | None:
    """Coalesce mismatched ranges for pushdown, or return None if there are too many to collect."""
    range_numbers = [
        number for (number,) in mismatched_df.select("range_no").take(LISTED_RANGES + 1)
    ]
    if len(range_numbers) > LISTED_RANGES:
        return None
    exact_ranges = [
        KeyRange(key, number * width, (number + 1) * width)
        for number in sorted(range_numbers)
    ]
    return covering_ranges(exact_ranges, PUSHED_RANGES)
