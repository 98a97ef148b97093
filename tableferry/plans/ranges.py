"""Key ranges used to partition a table for parallel reads."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone
from decimal import Context, Decimal
from itertools import pairwise
from typing import Any

from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

SPLITTABLE_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)

_MAX_PRECISION_CONTEXT = Context(prec=38)


@dataclass(frozen=True)
class KeyRange:
    """A half-open range matching the rows where ``start <= column < end``.

    None leaves a side unbounded, and a range with no lower bound also includes nulls.
    ``part`` narrows the range further with a range on another column.

    For a composite key, both bounds are tuples, compared lexicographically with nulls first.
    """

    column: str | tuple[str, ...]
    start: Any = None
    end: Any = None
    part: "KeyRange | None" = None

    def edges(self) -> tuple[list[tuple[str, Any]], ...]:
        """Return the start and end bounds as lists of (column, value), empty if unbounded."""
        if isinstance(self.column, tuple):
            return tuple(
                list(zip(self.column, bound or ())) for bound in (self.start, self.end)
            )
        return tuple(
            [] if bound is None else [(self.column, bound)]
            for bound in (self.start, self.end)
        )


def is_splittable(data_type: DataType) -> bool:
    return isinstance(data_type, SPLITTABLE_TYPES)


def as_key(field: StructField, value: object) -> object:
    """Normalize a collected value so that it round-trips to Spark or SQL unchanged.

    Spark returns zoned timestamps to Python in local time, which daylight saving makes ambiguous.
    """
    if isinstance(field.dataType, TimestampType) and isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def ranges_from_cuts(column: str, cuts: Iterable) -> list[KeyRange]:
    """Build ranges from arbitrary cut points. Every row falls in exactly one range."""
    return ranges_from_sorted_cuts(column, sorted(set(cuts)))


def ranges_from_sorted_cuts(
    column: str | tuple[str, ...], cuts: Sequence
) -> list[KeyRange]:
    """Like ``ranges_from_cuts``, for cut points already in the source's ascending sort order."""
    bounds = [None, *cuts, None]
    return [KeyRange(column, start, end) for start, end in zip(bounds, bounds[1:])]


def merge_adjacent_ranges(ranges: Sequence[KeyRange]) -> list[KeyRange]:
    """Merge adjacent ranges. The input must be on a single column and in ascending order."""
    merged: list[KeyRange] = []
    for current in ranges:
        previous = merged[-1] if merged else None
        is_adjacent = (
            previous and previous.end is not None and previous.end == current.start
        )
        if is_adjacent and previous.part == current.part:
            merged[-1] = replace(previous, end=current.end)
        else:
            merged.append(current)
    return merged


def covering_ranges(ranges: Sequence[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Return the tightest cover of sorted, bounded numeric ranges using at most ``max_ranges``."""
    ranges = merge_adjacent_ranges(ranges)
    if len(ranges) <= max_ranges:
        return ranges
    by_gap_desc = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1].end - ranges[i].start
    )
    offsets = [0, *sorted(by_gap_desc[: max_ranges - 1]), len(ranges)]
    return [
        replace(ranges[start], end=ranges[stop - 1].end)
        for start, stop in pairwise(offsets)
    ]


def integer_cuts(lo: int, hi: int, n_ranges: int) -> list[int]:
    """Return the starts of ranges 1 to ``n_ranges - 1`` in an equal-width split of [lo, hi].

    Value v falls in range ``floor(n_ranges * (v - lo) / (hi - lo + 1))``. With fewer values
    than ranges, cut points repeat and those above ``hi`` are dropped.
    """
    width = hi - lo + 1
    cuts = (lo + (i * width + n_ranges - 1) // n_ranges for i in range(1, n_ranges))
    return [cut for cut in cuts if cut <= hi]


def equal_width_cuts(lo: Any, hi: Any, n_ranges: int) -> list:
    """Return up to ``n_ranges - 1`` distinct cut points between two numbers, dates or timestamps.

    The list is empty if a bound is missing or infinite, resulting in one unpartitioned read.
    """
    if lo is None or hi is None or not lo < hi:
        return []
    if isinstance(lo, float) or isinstance(hi, float):
        lo, hi = float(lo), float(hi)
        cuts = [lo + (hi - lo) * i / n_ranges for i in range(1, n_ranges)]
        cuts = [cut for cut in cuts if math.isfinite(cut)]
    elif isinstance(lo, date):
        # Use whole seconds, which are valid literals at every database timestamp precision.
        step = timedelta(seconds=1) if isinstance(lo, datetime) else timedelta(days=1)
        origin = lo.replace(microsecond=0) if isinstance(lo, datetime) else lo
        cuts = [
            origin + steps * step
            for steps in integer_cuts(0, (hi - origin) // step, n_ranges)
        ]
    elif isinstance(lo, Decimal) or isinstance(hi, Decimal):
        scale = -min(Decimal(bound).as_tuple().exponent for bound in (lo, hi))
        lo_int, hi_int = (
            int(Decimal(bound).scaleb(scale, _MAX_PRECISION_CONTEXT))
            for bound in (lo, hi)
        )
        unscaled_cuts = integer_cuts(lo_int, hi_int, n_ranges)
        cuts = [
            Decimal(cut).scaleb(-scale, _MAX_PRECISION_CONTEXT) for cut in unscaled_cuts
        ]
    else:
        cuts = integer_cuts(lo, hi, n_ranges)
    return sorted(set(cuts))
