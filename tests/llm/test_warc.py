import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tableferry.llm.capture_index import build_capture_index, url_key
from tableferry.llm.loser_tree import merge_runs
from tableferry.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tableferry.llm.warc import read_archives, resolve_revisits, write_archives
from tableferry.llm.warc_format import decode_records, encode_record
from tests.helpers import bag
from tests.llm.corpus import make_df, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 7, 1, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages. Page 8 mimics a WARC record and page 9 attempts header injection.
ROWS = [
    *((page_id, f"http://a.example/{page_id}", LARGE) for page_id in (1, 3, 2, 2)),
    *((page_id, "http://a.example/small", SMALL) for page_id in (4, 5)),
    (6, None, None),
    (7, "", ""),
    (8, "http://é.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (9, "http://a.example/\r\nWARC-Type: revisit", generate_text(1, 9)),
    (10, "http://a.example/long", "long " * 3_500_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "archives")
    pages = with_clashing_columns(
        make_df(spark, ROWS, PAGES_SCHEMA), "payload", "original", "date"
    )
    write_archives(pages, archive_dir, lit(NOON))
    return archive_dir


def test_round_trip_deduplicates_large_payloads(spark, folder):
    records = resolve_revisits(read_archives(spark, folder))
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )

    def build_expected_row(page_id: int, payload: bytes) -> tuple:
        size_and_digest = len(payload), hashlib.sha1(payload).hexdigest()
        if page_id < 3:
            return page_id, "revisit", 3, *size_and_digest, None
        return page_id, "response", None, *size_and_digest, payload

    assert bag(records.select(*columns)) == bag(
        build_expected_row(n, (h or "").encode()) for n, _, h in ROWS
    )
    urls = dict(records.select("page_id", "url").collect())
    assert [urls[6], urls[9]] == [
        "urn:page:6",
        "http://a.example/%20%20WARC-Type:%20revisit",
    ]
    assert bag(records.select("captured_at").distinct()) == bag(
        [("2025-07-01T12:00:00Z",)]
    )


def test_skewed_payload_is_deduplicated_with_shuffle_join(spark, tmp_path):
    rows = [
        (n, "urn:page", (LARGE, LARGE, None, f"{LARGE}{n}")[n % 4]) for n in range(5000)
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        make_df(spark, rows, PAGES_SCHEMA), archive_dir, lit(NOON), broadcast_bytes=0
    )
    records = resolve_revisits(read_archives(spark, archive_dir, with_payload=False))
    assert bag(records.select("page_id", "refers_to", "payload_bytes")) == bag(
        (n, 4997 if html == LARGE and n < 4997 else None, len((html or "").encode()))
        for n, _, html in rows
    )


def test_revisit_without_matching_response_stays_unresolved(spark):
    rows = [("revisit", "a", "gone", 1, None), ("revisit", "b", None, 2, None)]
    rows += [("response", None, None, 3, 7), (None, "gone", None, 4, 8)]
    columns = "record_type string, record_id string, refers_to_id string"
    records = resolve_revisits(
        make_df(spark, rows, f"{columns}, page_id long, payload_bytes long")
    )
    assert bag(records) == bag((*row, None) for row in rows)


def test_archives_are_standard_gzip_and_support_random_access(spark, folder):
    archives = {path.name: path.read_bytes() for path in Path(folder).glob("*.warc.gz")}
    assert (
        sum(
            gzip.decompress(data).count(b"WARC-Record-ID") for data in archives.values()
        )
        == 11
    )
    for row in read_archives(spark, folder, with_payload=False).collect():
        member = archives[Path(row.archive).name][row.offset : row.offset + row.length]
        [record] = decode_records(gzip.decompress(member))
        assert record.fields["warc-record-id"] == row.record_id


def test_corrupt_archives_raise_errors(spark, tmp_path):
    # Deliberately corrupted archives.
    member = encode_record({"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"body", 6)
    uncompressed = gzip.decompress(member)
    for corrupted in (
        member[:-3],
        member + b"junk",
        uncompressed[:-1],
        uncompressed.replace(b": 4", b": 9"),
    ):
        with pytest.raises(ValueError):
            list(decode_records(corrupted))
    (tmp_path / "wrong.warc").write_bytes(uncompressed)
    with pytest.raises(
        Exception, match="wrong.warc: the payload at byte 0 contradicts"
    ):
        read_archives(spark, str(tmp_path)).collect()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merge_is_stable(runs):
    # Alternate ints and floats so that equal items can be traced to their source run.
    runs = [list(map(float if i % 2 else int, run)) for i, run in enumerate(runs)]
    expected = sorted(item for run in runs for item in run)
    assert list(map(repr, merge_runs(runs))) == list(map(repr, expected))


def test_url_keys(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "urn:page:6": "urn:page:6",
        None: "",
    }
    urls = make_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_capture_index_is_globally_sorted_and_hot_url_spans_range_partitions(spark):
    hosts = ["hot", "hot", "a", "é", "￿", "😀"]
    rows = [
        (n, f"http://{hosts[n % 6]}/", f"2025-01-{1 + n * 7 % 28:02}")
        for n in range(900)
    ]
    rows += [(None, None, None), rows[0]]
    records = make_df(
        spark, rows, "page_id long, url string, captured_at string"
    ).repartition(7)

    index = build_capture_index(
        with_clashing_columns(records, "url_key", "record", "rank")
    ).collect()
    index.sort(key=lambda row: (row.range_no, row.range_slot))
    assert bag(row[:3] for row in index) == bag(rows)
    sort_keys = [(row.url_key, row.timestamp, row.page_id) for row in index]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in index:
        assert row.capture_no == capture_counts[row.url_key]
        capture_counts[row.url_key] += 1
    assert len({row.range_no for row in index if row.url_key == "hot)/"}) > 5


def test_empty_table(spark, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"), lit(None))
    assert (
        build_capture_index(read_archives(spark, str(tmp_path / "none"))).collect()
        == []
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    result = archived_pages(spark, corpus_dir).drop("url_key", "capture_no")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        assert bag(result) == bag(connection.execute(ARCHIVED_PAGES_SQL).fetchall())
