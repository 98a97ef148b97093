"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

Comparing all pairs of shards would be quadratic, so the corpus is partitioned by content and each
step is linear:

1. Split texts into passages whose windows share an anchor (see ``anchors``). Equal windows have
   equal anchors, so a passage with a unique anchor has no duplicates and is skipped.
2. Shard the remaining passages by anchor. Equal windows are adjacent in a shard's suffix array,
   and the longest common prefix (LCP) array gives the boundaries of each group.
3. Salt hot anchors, which are too frequent for one shard, across several. Each shard emits the
   first occurrences of their windows as sorted runs, which are merged by binary search.

Hashes are only used for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tableferry.functions.names import column
from tableferry.llm.anchors import HASH_MULTIPLIER, PASSAGE_SCHEMA, passages
from tableferry.llm.arrays import expand_ranges, to_byte_buffer, run_start_mask
from tableferry.llm.frames import to_utf8_bytes, checkpoint_df, let
from tableferry.llm.salting import salted_join
from tableferry.llm.suffix_array import (
    build_lcp_array,
    build_suffix_array,
    encode_with_sentinels,
)

SHARD_BYTES = 512 * 1024
MERGE_SHARDS = 32
# Passages are merged within 512-byte segments. Longer passages would need more sort passes.
SEGMENT_BITS = 9
# A row holds either duplicates (null bucket) or a sorted run of windows still to be merged.
SEARCH_RESULT_SCHEMA = "bucket long, windows binary, doc_ids array<long>, starts array<long>, n_windows array<long>"
SEARCH_RESULT_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "windows": pa.binary()}
    | dict.fromkeys(("doc_ids", "starts", "n_windows"), pa.list_(pa.int64()))
)


class SortedRun(NamedTuple):
    """Distinct windows in byte order, each with the location of its earliest known occurrence."""

    windows: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs earlier.

    Occurrences are ordered by integer document id, then by offset. Substrings are compared as
    UTF-8 bytes of the input, may overlap, and never cross documents. Each output row has
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``, exclusive
    ``end``), the ``kept`` bytes, and ``text``, which decodes those bytes with U+FFFD replacing
    any character split by a span.

    Null is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the
    same id are treated as one document, whose spans are removed from each. Rows with a null id
    cannot be ordered, so they are unchanged and do not affect other rows. Empty input produces an
    empty result, and other columns are ignored. Long texts are searched in full and must fit in
    one task's memory. ``docs`` is read several times and must not change between reads.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(column(text)).alias("bytes"),
    )
    texts_with_id = texts.where(isnotnull("doc_id"))
    candidates = checkpoint_df(_find_candidates(texts_with_id, min_bytes, shard_bytes))
    shard_results = checkpoint_df(
        _search_shards(texts_with_id, candidates, min_bytes, shard_bytes)
    )
    spans = _duplicate_spans(_merge_shards(shard_results, min_bytes), min_bytes)

    empty_spans = array().cast(spans.schema["spans"].dataType)
    result = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )
    result = result.withColumn("kept", _remove_spans(col("bytes"), col("spans")))
    return result.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        "kept",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def _find_candidates(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return each document's passages with a repeated anchor, each with a ``route`` shard key.

    Passages are routed by their anchor's canonical segment, one of the document segments that
    contain it. Adjacent anchors in duplicated text share a canonical segment, so their passages
    are merged and the overlapping bytes are shuffled only once.
    """
    all_passages = texts.mapInArrow(
        lambda batches: passages(batches, window), PASSAGE_SCHEMA
    )
    segment = shiftright("start", SEGMENT_BITS)
    segment_key = shiftleft(xxhash64("doc_id"), 31 - SEGMENT_BITS) + segment
    anchors = all_passages.groupBy("anchor").agg(
        F.sum("n_anchors").alias("n_rows"), F.min(segment_key).alias("home")
    )
    anchors = checkpoint_df(anchors.where(col("n_rows") > 1))
    candidates = salted_join(
        all_passages.drop("n_anchors"), anchors, "anchor", anchors, ["doc_id", "start"]
    )

    n_salts = ceil(col("n_rows") / max(shard_bytes // (window + 2**SEGMENT_BITS), 1))
    salt = pmod(xxhash64("doc_id", segment), n_salts)
    passage = struct(
        "start",
        (col("start") + col("n_windows")).alias("end"),
        F.hash("home", n_salts, salt).alias("route"),
        (n_salts > 1).alias("is_spread"),
    )

    def can_merge(left: Column, right: Column) -> Column:
        segments = [shiftright(side["start"], SEGMENT_BITS) for side in (left, right)]
        same_route = (left["route"] == right["route"]) & (
            left["is_spread"] == right["is_spread"]
        )
        return (
            (left["end"] == right["start"]) & same_route & (segments[0] == segments[1])
        )

    merged = _merge_spans(sort_array(collect_list(passage)), can_merge)
    return candidates.groupBy("doc_id").agg(merged.alias("passages"))


def _search_shards(
    texts: DataFrame, candidates: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    n_windows = col("end") - col("start")
    n_bytes, n_salted_windows = (
        candidates.select(inline("passages"))
        .agg(F.sum(n_windows + (window - 1)), F.sum(when(col("is_spread"), n_windows)))
        .collect()[0]
    )
    n_shards = (n_bytes or 0) // shard_bytes + 1
    n_buckets = (n_salted_windows or 0) * window // (MERGE_SHARDS * shard_bytes) + 1

    def extract_passage(data: Column, passage: Column) -> Column:
        length = passage["end"] - passage["start"] + (window - 1)
        return struct(
            pmod(passage["route"], lit(n_shards)).alias("shard"),
            passage["start"].alias("start"),
            passage["is_spread"].alias("is_spread"),
            substring(data, passage["start"] + 1, length).alias("bytes"),
        )

    extracted = let(
        col("bytes"),
        lambda data: transform("passages", lambda p: extract_passage(data, p)),
    )
    sharded = texts.join(candidates, "doc_id").select("doc_id", inline(extracted))
    # A passage can be shorter than a window only if its row shares an id with a longer text.
    sharded = sharded.where(F.length("bytes") >= window)
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window, n_buckets), SEARCH_RESULT_SCHEMA
    )


def _merge_shards(results: DataFrame, window: int) -> DataFrame:
    """Union the within-shard duplicates with the cross-shard duplicates found by merging runs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_bucket(batches, window)

    runs = results.where(isnotnull("bucket")).groupBy("bucket")
    return results.where(isnull("bucket")).union(
        runs.applyInArrow(merge, SEARCH_RESULT_SCHEMA)
    )


def _duplicate_spans(duplicates: DataFrame, window: int) -> DataFrame:
    """Return the maximal byte spans covered by duplicate windows in each document."""
    duplicates = duplicates.select(inline(arrays_zip("doc_ids", "starts", "n_windows")))
    end = col("starts") + col("n_windows") + (window - 1)
    span = struct(
        col("starts").cast("int").alias("start"), end.cast("int").alias("end")
    )
    spans = _merge_spans(
        sort_array(collect_list(span)), lambda a, b: a["end"] >= b["start"]
    )
    return duplicates.groupBy(col("doc_ids").alias("doc_id")).agg(spans.alias("spans"))


def _search_shard(shard: pa.Table, window: int, n_buckets: int) -> pa.Table:
    """Find duplicate windows within a shard, and emit sorted runs for its salted anchors."""
    data, offsets = to_byte_buffer(shard["bytes"].combine_chunks())
    doc_ids = shard["doc_id"].to_numpy()
    starts = shard["start"].to_numpy()
    symbols, ends = encode_with_sentinels(data, offsets)
    suffixes = build_suffix_array(symbols, ends)
    is_group_start = build_lcp_array(symbols, ends, suffixes) < window

    # Keep only the suffixes that start a full window, preserving suffix order.
    lengths = np.diff(offsets)
    passage_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
    is_window = np.zeros(len(symbols), bool)
    is_window[expand_ranges(ends - lengths, lengths - window + 1)] = True
    is_window = is_window[suffixes]
    suffixes = suffixes[is_window]
    is_group_start = is_group_start[is_window]

    def to_doc_offsets(positions: np.ndarray) -> np.ndarray:
        return positions + (starts + lengths - ends)[passage_idx[positions]]

    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    locations = doc_ranks[passage_idx[suffixes]] << 32 | to_doc_offsets(suffixes)
    group_ids = np.cumsum(is_group_start) - 1
    is_first = (
        locations
        == np.minimum.reduceat(locations, np.flatnonzero(is_group_start))[group_ids]
    )

    duplicates = np.sort(suffixes[~is_first])
    run_starts = np.flatnonzero(run_start_mask(duplicates - np.arange(len(duplicates))))
    duplicates, n_windows = duplicates[run_starts], np.diff(
        run_starts, append=len(duplicates)
    )
    rows = [
        _build_duplicates_row(
            doc_ids[passage_idx[duplicates]], to_doc_offsets(duplicates), n_windows
        )
    ]

    first_pos = suffixes[is_first][run_start_mask(group_ids[is_first])]
    first_pos = first_pos[shard["is_spread"].to_numpy()[passage_idx[first_pos]]]
    windows = sliding_window_view(data, window)[first_pos - passage_idx[first_pos]]
    rows += _partition_run(
        windows, doc_ids[passage_idx[first_pos]], to_doc_offsets(first_pos), n_buckets
    )
    return pa.Table.from_pylist(rows, SEARCH_RESULT_ARROW_SCHEMA)


def _build_duplicates_row(
    doc_ids: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> dict:
    return {"doc_ids": doc_ids, "starts": starts, "n_windows": n_windows}


def _partition_run(
    windows: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, n_buckets: int
) -> Iterator[dict]:
    """Hash-partition sorted windows by their bytes, preserving the order within each bucket."""
    weights = np.cumprod(np.full(windows.shape[1], HASH_MULTIPLIER))
    buckets = (windows @ weights >> np.uint64(24)) % np.uint64(n_buckets)
    order = np.argsort(buckets, kind="stable")
    for indices in np.split(order, np.flatnonzero(run_start_mask(buckets[order])))[1:]:
        yield {
            "bucket": int(buckets[indices[0]]),
            "windows": windows[indices].tobytes(),
            "doc_ids": doc_ids[indices],
            "starts": starts[indices],
        }


def _merge_bucket(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's runs incrementally, similar sizes first, storing only distinct windows."""
    runs: list[SortedRun] = []

    def merge_last_two() -> dict:
        merged, doc_ids, starts = _merge_runs(runs.pop(), runs.pop())
        runs.append(merged)
        return _build_duplicates_row(doc_ids, starts, np.ones_like(starts))

    for batch in batches:
        rows = []
        for windows, *locations in zip(
            batch["windows"], batch["doc_ids"], batch["starts"]
        ):
            sorted_windows = np.frombuffer(windows.as_py(), f"S{window}")
            runs.append(
                SortedRun(
                    sorted_windows, *(cell.values.to_numpy() for cell in locations)
                )
            )
            while len(runs) > 1 and len(runs[-2].starts) <= 2 * len(runs[-1].starts):
                rows.append(merge_last_two())
        yield pa.RecordBatch.from_pylist(rows, SEARCH_RESULT_ARROW_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [merge_last_two() for _ in runs[1:]], SEARCH_RESULT_ARROW_SCHEMA
    )


def _merge_runs(
    new: SortedRun, old: SortedRun
) -> tuple[SortedRun, np.ndarray, np.ndarray]:
    """Return the merged run and the later occurrence of each window present in both runs."""
    insert_idx = np.searchsorted(old.windows, new.windows)
    is_match = old.windows[np.minimum(insert_idx, len(old.windows) - 1)] == new.windows
    match_idx = insert_idx[is_match]
    old_locations = np.stack([old.doc_ids, old.starts])
    incoming = np.stack([new.doc_ids, new.starts])[:, is_match]
    existing = old_locations[:, match_idx]
    is_earlier = (incoming[0] < existing[0]) | (
        (incoming[0] == existing[0]) & (incoming[1] < existing[1])
    )
    old_locations[:, match_idx] = np.where(is_earlier, incoming, existing)
    duplicates = np.where(is_earlier, existing, incoming)[
        :, (incoming != existing).any(axis=0)
    ]

    columns = zip((old.windows, *old_locations), new)
    merged = SortedRun(
        *(
            np.insert(old_col, insert_idx[~is_match], new_col[~is_match])
            for old_col, new_col in columns
        )
    )
    return merged, *duplicates


def _merge_spans(
    spans: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent ``start``/``end`` structs in a sorted array wherever ``can_merge`` is true."""

    def merge(spans: Column) -> Column:
        def is_boundary(left: Column, right: Column) -> Column:
            return coalesce(~can_merge(left, right), lit(True))

        first_spans = F.filter(
            spans, lambda span, i: is_boundary(get(spans, i - 1), span)
        )
        last_spans = F.filter(
            spans, lambda span, i: is_boundary(span, get(spans, i + 1))
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(spans, merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the spans from ``data`` and concatenate the remaining bytes."""

    def extract_gaps(data: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"], lit(0))
            end = coalesce(get(spans, i)["start"], F.length(data))
            return substring(data, start + 1, end - start).cast("string")

        return transform(sequence(lit(0), size(spans)), extract_gap)

    return array_join(let(data, extract_gaps), "").cast("binary")
