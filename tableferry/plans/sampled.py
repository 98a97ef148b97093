"""Sample-based range partitioning for string or composite keys, which have no equal-width split.

The cut points are quantiles of a sample. Sampling and sorting are pushed down to the source, so
the cut points follow its collation and only the sample is transferred.
"""

import math
from collections.abc import Sequence

from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tableferry.errors import InvalidSpec
from tableferry.plans.ranges import (
    KeyRange,
    as_key,
    is_splittable,
    ranges_from_sorted_cuts,
)
from tableferry.sources.base import SAMPLE_RANK, SourceTable

# Keeps a range within about 2.5% of its target size, so 20% skew is eight standard deviations.
SAMPLES_PER_RANGE = 1_600
FETCHED_PER_RANGE = 100
# The source verifies all cut points in a single query, with one column per cut point.
MAX_RANGES = 256


def sampled_ranges(
    table: SourceTable, key_columns: Sequence[str], n_ranges: int
) -> list[KeyRange]:
    """Return up to ``n_ranges`` ranges with similar row counts, covering every row exactly once.

    Keys compare lexicographically, nulls first. Rows whose keys compare equal in the source stay
    in the same range, so add another key column to split a hot key.
    """
    fields = [_key_field(table, name) for name in key_columns]
    key, n_ranges = tuple(field.name for field in fields), min(
        n_ranges, table.max_ranges, MAX_RANGES
    )
    sample = _sorted_sample(table, fields, n_ranges) if n_ranges > 1 else []
    cut_indices = sorted(
        {math.ceil(len(sample) * i / n_ranges) for i in range(1, n_ranges)}
    )
    cuts = list(
        dict.fromkeys(sample[index] for index in cut_indices if index < len(sample))
    )
    return ranges_from_sorted_cuts(key, _verify_cut_order(table, key, cuts))


def _key_field(table: SourceTable, name: str) -> StructField:
    field = table.field(name)
    is_orderable = is_splittable(field.dataType) or isinstance(
        field.dataType, StringType
    )
    if not is_orderable or isinstance(field.dataType, (FloatType, DoubleType)):
        dtype = field.dataType.simpleString()
        raise InvalidSpec(
            f"cannot sample {name!r}: {dtype} is no text, exact number, date or time"
        )
    return field


def _sorted_sample(
    table: SourceTable, fields: Sequence[StructField], n_ranges: int
) -> list[tuple]:
    n_rows = table.extent().collect()[0].row_count
    if n_rows == 0:
        return []
    n_sampled = min(n_rows, n_ranges * SAMPLES_PER_RANGE)
    step = max(n_sampled // (n_ranges * FETCHED_PER_RANGE), 1)
    ranked_df = table.ranked_sample(
        [field.name for field in fields], n_sampled / n_rows
    )
    sample_rows = ranked_df.where((col(SAMPLE_RANK) - 1) % step == 0).collect()
    return [tuple(map(as_key, fields, key)) for _, *key in sorted(sample_rows)]


def _verify_cut_order(
    table: SourceTable, key: tuple[str, ...], cuts: list[tuple]
) -> list[tuple]:
    """Order cut points by the number of source rows below each, dropping redundant ones.

    Ranges would overlap if the source compared two cut points differently from how it sorted them,
    which can happen because a literal may not have the column's type or collation. Counts from a
    single query give a reliable order: the cut point with more rows below it must be the greater.
    """
    if not cuts:
        return []
    count_exprs = {
        f"below_{i}": table.dialect.count_within(KeyRange(key, end=cut))
        for i, cut in enumerate(cuts)
    }
    cuts_by_row_count = dict(zip(table.evaluate(**count_exprs).collect()[0], cuts))
    return [
        cuts_by_row_count[n_rows] for n_rows in sorted(cuts_by_row_count) if n_rows > 0
    ]
