import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import anchors
from tableferry.llm.arrays import to_byte_buffer
from tableferry.llm.queries import repeated_passage_removal
from tableferry.llm.substring_dedup import remove_duplicate_substrings
from tableferry.llm.suffix_array import (
    _sorted_pairs,
    build_lcp_array,
    build_suffix_array,
    encode_with_sentinels,
)
from tests.helpers import bag
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

SHORT_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=40).map(
    bytes
)


def brute_force_dedup(
    docs: dict[int, str | None], min_bytes: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and retained bytes, using a set of all previous windows."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def collect_dedup_results(spark, docs: dict, *args, **options) -> dict:
    rows = remove_duplicate_substrings(
        make_df(spark, docs.items()), *args, **options
    ).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(SHORT_STRINGS, min_size=1, max_size=8))
def test_suffix_and_lcp_arrays_match_naive_sort(passages):
    symbols, ends = encode_with_sentinels(*to_byte_buffer(pa.array(passages)))
    suffixes = [passage[i:] for passage in passages for i in range(len(passage) + 1)]
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)

    def common_prefix_length(left: bytes, right: bytes) -> int:
        mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
        return next(mismatches, min(len(left), len(right)))

    suffix_array = build_suffix_array(symbols, ends)
    assert suffix_array.tolist() == expected
    assert build_lcp_array(symbols, ends, suffix_array).tolist() == [
        0,
        *(
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in zip(expected, expected[1:])
        ),
    ]


def test_pairs_too_wide_to_pack_sort_like_packed_pairs():
    keys = np.array([5, 1, 5, 0])
    positions = np.array([3, 2, 1, 0])
    narrow = _sorted_pairs(keys, positions, 3, 2)
    wide = _sorted_pairs(keys, positions, 60, 9)
    assert np.array_equal(narrow, wide)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", max_size=120), min_size=1, max_size=6), st.integers(1, 50)
)
def test_passages_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window_size
):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "bytes": [t.encode() for t in texts]}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "STRETCH", 64)
        passages = [
            row
            for part in anchors.passages([batch], window_size)
            for row in part.to_pylist()
        ]

    positions, anchor_by_content = [], {}
    for row in passages:
        for start in range(row["start"], row["start"] + row["n_windows"]):
            positions.append((row["doc_id"], start))
            content = texts[row["doc_id"]][start : start + window_size]
            assert anchor_by_content.setdefault(content, row["anchor"]) == row["anchor"]
    assert positions == [
        (doc_id, i)
        for doc_id, t in enumerate(texts)
        for i in range(len(t) - window_size + 1)
    ]


def test_edge_case_documents_match_brute_force(spark):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 30_000)
    docs = {
        7: f"{generate_text(3, 30)} {passage} {generate_text(4, 30)}",
        -3: passage,
        2**62: f"{passage}!{passage}",
        8: None,
        9: "",
        10: "x" * 100,
        11: "x" * 5000,
        12: "again " * 900,
        13: passage[:99],
        14: long_text,
        15: long_text[:70_000] + "é" + long_text[70_001:],
        16: "é" * 80,
        17: "©" + "é" * 49 + "ê",
        18: "\0" * 130,
    }
    result = collect_dedup_results(spark, docs)
    assert result == brute_force_dedup(docs, 100)
    assert result[-3] == ([], passage.encode()) and result[13][0] == []


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(100, 600), (100, 9000), (12, 2000)]
)
def test_frequent_passages_are_merged_across_shards(spark, min_bytes, shard_bytes):
    rng = random.Random(5)
    common = generate_text(6, 30)
    line = generate_text(7, 14)
    docs = {
        doc_id: " ".join(
            rng.sample(
                [common, line, line[:60], "ab", "ba", generate_text(doc_id, 3)], 4
            )
        )
        for doc_id in rng.sample(range(10_000), 150)
    }
    assert collect_dedup_results(
        spark, docs, min_bytes, shard_bytes=shard_bytes
    ) == brute_force_dedup(docs, min_bytes)


def test_duplicate_rows_count_as_one_document_and_extra_columns_are_ignored(spark):
    text = generate_text(1, 40)
    docs = make_df(spark, [(1, text)] * 9 + [(1, "short"), (2, text), (None, text)])
    docs = with_clashing_columns(docs, "bytes", "spans", "start", "kept")
    result = remove_duplicate_substrings(docs, shard_bytes=1500).select(
        "doc_id", "text"
    )
    assert bag(result) == bag([(1, text)] * 9 + [(1, "short"), (2, ""), (None, text)])


def test_partial_utf8_character_is_retained_in_bytes_and_replaced_in_text(spark):
    passage = generate_text(1, 40)
    row = collect_by_id(
        remove_duplicate_substrings(
            make_df(spark, [(1, passage + "é"), (2, passage + "è")])
        )
    )[2]
    assert (bytes(row.kept), row.text) == ("è".encode()[1:], "�")


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    docs = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in docs.items()}
    assert bag(repeated_passage_removal(spark, corpus_dir)) == bag(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (spans, retained) in brute_force_dedup(docs, 100).items()
    )
