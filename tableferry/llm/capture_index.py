"""Build a globally sorted index over web archives with an external merge of locally sorted runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from tableferry.llm.arrays import run_start_mask
from tableferry.llm.frames import checkpoint_df, let
from tableferry.llm.loser_tree import merge_runs
from tableferry.llm.prefix_sums import PrefixSums

SORT_COLUMNS = ("url_key", "timestamp", "tie")
URL_PARTS_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Convert a URL to the sortable SURT form of web archives, e.g. ``com,example)/path?a=1&b=2``.

    Ignores case, scheme, user info, ``www``, default ports, the fragment and query parameter order.
    Values that aren't URLs with a host are only lowercased, and null becomes an empty string.
    """

    def canonicalize(url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(url, URL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
        )
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        key = concat(
            array_join(reverse(split(host, r"\.")), ","),
            when(port.isin(":80", ":443"), "").otherwise(port),
            lit(")"),
            when(path == "", "/").otherwise(path),
            when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
        )
        return when(host == "", url).otherwise(key)

    return let(lower(coalesce(url, lit(""))), canonicalize)


def build_capture_index(records_df: DataFrame) -> DataFrame:
    """Build a single index of ``read_archives`` records, ordered by URL key and timestamp.

    Captures are range-partitioned on sampled keys, splitting hot URLs across ranges if needed.
    Each task sorts its captures into runs per range. Each range then merges its runs with a loser
    tree, so nothing is sorted twice.

    Adds ``url_key``, ``timestamp`` (digits only), ``capture_no`` (zero-based within each URL), and
    ``range_no`` and ``range_slot``, which together define the global order. Timestamp ties are
    broken by page ID, and duplicates get consecutive positions. Null URLs and timestamps sort
    first. Empty input gives an empty result, and existing columns with the same names as the added
    ones are replaced. Drop payloads beforehand, since every column is shuffled.
    """
    added_columns = ("url_key", "timestamp", "capture_no", "range_no", "range_slot")
    records_df = records_df.drop(*added_columns)
    timestamp_digits = regexp_replace(coalesce("captured_at", lit("")), r"\D", "")
    captures_df = checkpoint_df(
        records_df.select(
            url_key(col("url")).alias("url_key"),
            timestamp_digits.alias("timestamp"),
            coalesce("page_id", lit(-1)).alias("tie"),
            lit(1).alias("one"),
            struct("*").alias("record"),
        )
    )
    prefix_sums = PrefixSums(
        captures_df, order=SORT_COLUMNS[1:], values=["one"], within="url_key"
    )
    sorted_df = prefix_sums.locate(captures_df).sortWithinPartitions(
        "range_no", *SORT_COLUMNS
    )
    sorted_df = sorted_df.select(
        "range_no", struct(*SORT_COLUMNS, "one_carry", "record").alias("capture")
    )

    capture_type = sorted_df.schema["capture"].dataType
    run_schema = StructType([sorted_df.schema["range_no"]]).add(
        "run", ArrayType(capture_type)
    )
    entry_schema = (
        StructType(list(sorted_df.schema))
        .add("range_slot", LongType())
        .add("rank", LongType())
    )
    merged_df = (
        sorted_df.mapInArrow(_pack_sorted_runs, run_schema)
        .groupBy("range_no")
        .applyInArrow(_merge_sorted_runs, entry_schema)
    )
    return merged_df.select(
        "capture.record.*",
        "capture.url_key",
        "capture.timestamp",
        (col("capture.one_carry") + col("rank")).alias("capture_no"),
        "range_no",
        "range_slot",
    )


def _pack_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each range's sorted captures into one row to preserve their order across the shuffle."""
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["range_no"].to_numpy()))
        offsets = pa.array(np.append(starts, len(batch)), pa.int32())
        runs = pa.ListArray.from_arrays(offsets, batch["capture"])
        yield pa.record_batch(
            [batch["range_no"].take(starts), runs], ["range_no", "run"]
        )


def _merge_sorted_runs(key: tuple, group: pa.Table) -> pa.Table:
    runs = group["run"].combine_chunks()
    captures, offsets = (
        runs.flatten(),
        runs.offsets.to_numpy() - runs.offsets[0].as_py(),
    )
    sort_keys = list(
        zip(
            *(captures.field(name).to_pylist() for name in SORT_COLUMNS),
            range(len(captures))
        )
    )
    merged_keys = merge_runs(
        [sort_keys[start:end] for start, end in zip(offsets, offsets[1:])]
    )
    captures = captures.take([index for *_, index in merged_keys])

    positions = np.arange(len(captures))
    is_new_url = run_start_mask(
        captures.field("url_key").to_numpy(zero_copy_only=False)
    )
    ranks = positions - np.maximum.accumulate(positions * is_new_url)
    columns = [pa.repeat(key[0], len(positions)), captures, positions, ranks]
    return pa.table(columns, ["range_no", "capture", "range_slot", "rank"])
