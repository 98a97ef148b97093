"""Bisect a key range until every subrange is small enough for a single read."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tableferry.functions.frames import create_local_df
from tableferry.functions.names import column
from tableferry.plans.splits import range_number

LEVELS_PER_PASS = 10


class Span(NamedTuple):
    """An inclusive integer key range from ``lo`` to ``hi``, produced by ``depth`` bisections."""

    lo: int
    hi: int
    depth: int
    row_count: int

    def exceeds(self, max_rows: int) -> bool:
        return self.row_count > max_rows and self.lo < self.hi


def bisect_ranges(df: DataFrame, key_column: str, num_partitions: int) -> DataFrame:
    """Bisect an integer key range until no subrange exceeds 1/``num_partitions`` of non-null keys.

    Only a single-value range can exceed the limit, which isolates hot keys. Empty ranges are
    omitted. Returns ``range_no`` (from 1; 0 for rows with a null key), ``lo``, ``hi``,
    ``depth`` and ``row_count``.

    Fewer than ``num_partitions`` ranges can be oversized at a time. Each pass counts their
    descendants ten levels down, so it collects at most 1024 counts per range regardless of table
    size, and 64-bit keys need at most seven passes.
    """
    keys = df.select(column(key_column).cast("bigint").alias("key"))
    stats_df = keys.agg(F.min("key"), F.max("key"), count("key"), count("*"))
    lo, hi, n_non_null, n_rows = stats_df.collect()[0]
    max_rows = (n_non_null + num_partitions - 1) // num_partitions

    spans = [Span(lo, hi, 0, n_non_null)] if n_non_null else []
    while oversized := [span for span in spans if span.exceeds(max_rows)]:
        buckets = _count_descendants(keys, oversized)
        spans = sorted(
            [*(set(spans) - set(oversized)), *_descend(oversized, buckets, max_rows)]
        )

    ranges = [(range_no, *span) for range_no, span in enumerate(spans, start=1)]
    null_ranges = (
        [(0, None, None, 0, n_rows - n_non_null)] if n_rows > n_non_null else []
    )
    return create_local_df(
        df.sparkSession,
        null_ranges + ranges,
        "range_no int, lo bigint, hi bigint, depth int, row_count bigint",
    )


def _count_descendants(keys: DataFrame, spans: Sequence[Span]) -> list[tuple[int, int]]:
    """Return sorted (lo, row count) pairs for non-empty subranges ``LEVELS_PER_PASS`` deep."""
    starts = ", ".join(f"{span.lo}L" for span in spans)
    ends = ", ".join(f"{span.hi}L" for span in spans)
    bucketed_df = (
        keys.withColumn("span", range_number("key", [span.lo for span in spans[1:]]))
        .selectExpr("key", f"array({starts})[span] AS lo", f"array({ends})[span] AS hi")
        .where("key BETWEEN lo AND hi")
    )
    # Compute floor((lo + hi) / 2) without 64-bit overflow.
    midpoint = "((lo & hi) + shiftright(lo ^ hi, 1))"
    for _ in range(LEVELS_PER_PASS):
        bucketed_df = bucketed_df.selectExpr(
            "key",
            f"IF(key > {midpoint}, {midpoint} + 1, lo) AS lo",
            f"IF(key > {midpoint}, hi, {midpoint}) AS hi",
        )
    return sorted(map(tuple, bucketed_df.groupBy("lo").count().collect()))


def _descend(
    spans: list[Span], buckets: list[tuple[int, int]], max_rows: int
) -> list[Span]:
    """Bisect spans that exceed ``max_rows``, down to the resolution of the bucket counts."""
    starts = [start for start, _ in buckets]
    prefix_sums = [0, *accumulate(row_count for _, row_count in buckets)]

    def build_span(lo: int, hi: int, depth: int) -> Span:
        row_count = (
            prefix_sums[bisect_right(starts, hi)] - prefix_sums[bisect_left(starts, lo)]
        )
        return Span(lo, hi, depth, row_count)

    def split_span(span: Span) -> list[Span]:
        if not span.exceeds(max_rows):
            return [span]
        midpoint = (span.lo + span.hi) // 2
        depth = span.depth + 1
        return [
            build_span(span.lo, midpoint, depth),
            build_span(midpoint + 1, span.hi, depth),
        ]

    for _ in range(LEVELS_PER_PASS):
        spans = [
            child for span in spans for child in split_span(span) if child.row_count
        ]
    return spans
