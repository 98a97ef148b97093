"""Write pages to WARC archives with payload deduplication, and read archives back."""

import hashlib
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    count,
    count_if,
    date_format,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.folders import HadoopFileSystem
from tableferry.functions.joins import BROADCAST_BYTES
from tableferry.llm.arrays import iter_row_chunks
from tableferry.llm.frames import to_utf8_bytes, checkpoint_df
from tableferry.llm.salting import salted_join
from tableferry.llm.warc_format import GZIP_WBITS, Record, decode_records, encode_record
from tableferry.session import run_concurrently

RECORD_SCHEMA = """archive string, offset long, length long, record_type string, record_id string,
    url string, captured_at string, page_id long, refers_to_id string, payload_bytes long,
    payload_digest string"""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
EPOCH = "1970-01-01T00:00:00Z"
CHUNK_BYTES = 1024 * 1024
BATCH_BYTES = 8 * 1024 * 1024
RECORD_BYTES = 500


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: Column,
    min_revisit_bytes: int = 1000,
    archive_mib: int = 64,
    gzip_level: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    stored as a response and the others as revisits of it. Each archive is about ``archive_mib``
    MiB. Output uses Spark's own writer, so any file system works and task retries leave no
    duplicates. The duplicate payload lookup is broadcast if it fits in ``broadcast_bytes``.
    Otherwise pages are shuffled in a salted join that spreads frequent payloads across tasks.

    Null HTML becomes an empty payload, a null URL becomes ``urn:page:<id>``, and a null timestamp
    becomes the Unix epoch. Whitespace and control characters in a URL become ``%20``. Duplicate
    rows produce duplicate records, empty input produces none, and other columns are ignored. Large
    pages are never split across records. ``pages_df`` is read twice and must not change between
    reads.
    """
    url = regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    url = coalesce(url, concat_ws("", lit("urn:page:"), "page_id"))
    captured_at_utc = convert_timezone(
        None, lit("UTC"), captured_at.cast("timestamp_ntz")
    )
    date = coalesce(date_format(captured_at_utc, DATE_FORMAT), lit(EPOCH))
    captures_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        date.alias("date"),
        to_utf8_bytes(col("html")).alias("payload"),
    )
    is_large = length("payload") >= min_revisit_bytes
    content_hash = when(is_large, unhex(sha2("payload", 256)))
    captures_df = captures_df.withColumns(
        {"record_id": _record_id(), "content": content_hash}
    )

    duplicates_df = checkpoint_df(_find_duplicate_payloads(captures_df.where(is_large)))
    originals_df = duplicates_df.drop("n_rows")
    lookup_bytes = originals_df.agg(
        F.sum(octet_length("original.url") + RECORD_BYTES)
    ).collect()[0][0]
    if (lookup_bytes or 0) <= broadcast_bytes:
        joined_df = captures_df.join(broadcast(originals_df), "content", "left")
    else:
        joined_df = salted_join(
            captures_df, originals_df, "content", duplicates_df, ["record_id"], "left"
        )
    is_revisit = col("page_id") != col("original.page_id")
    joined_df = joined_df.withColumn(
        "original", when(is_revisit, col("original"))
    ).drop("content")

    chunks_df = joined_df.mapInArrow(
        lambda batches: _encode_chunks(batches, gzip_level), "chunk binary"
    )
    writer = chunks_df.select(col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", archive_mib).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_part_files(pages_df.sparkSession, output_dir)


def read_archives(
    spark: SparkSession, input_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a directory, returning one row per record.

    ``archive``, ``offset`` and ``length`` locate the record. ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) are computed from the stored payload; a revisit has a null size
    and the digest from its header. Each task holds one archive at a time. A corrupt record or a
    digest mismatch fails the read with an error that names the archive.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files_df.select("path", "content").mapInArrow(
        lambda batches: _rows(batches, arrow_schema), schema
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Add the referenced response's ``payload_bytes`` and page ID (``refers_to``) to each revisit.

    Both are null if the response is missing from the input. ``records_df`` is read three times.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    is_response = col("record_type") == "response"
    response_id = when(is_revisit, col("refers_to_id")).when(
        is_response, col("record_id")
    )
    responses_df = records_df.groupBy(response_id.alias("refers_to_id")).agg(
        F.max(when(is_response, col("page_id"))).alias("refers_to"),
        F.max(when(is_response, col("payload_bytes"))).alias("payload_bytes"),
        count_if(is_revisit).alias("n_rows"),
    )
    referenced_df = checkpoint_df(responses_df.where(col("n_rows") > 0))
    revisits_df = records_df.where(is_revisit).drop("payload_bytes")
    revisits_df = salted_join(
        revisits_df,
        referenced_df.drop("n_rows"),
        "refers_to_id",
        referenced_df,
        ["record_id"],
        "left",
    )
    return records_df.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _record_id() -> Column:
    """Build a name-based UUID, so task retries and revisit references produce the same ID."""
    digest = sha1(concat_ws(" ", "page_id", "url", "date"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _find_duplicate_payloads(captures_df: DataFrame) -> DataFrame:
    """Return each duplicate payload hash with its row count and the capture that stores it."""
    original = F.max(struct("page_id", "record_id", "url", "date")).alias("original")
    counts_df = captures_df.groupBy("content").agg(original, count("*").alias("n_rows"))
    return counts_df.where(col("n_rows") > 1)


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], gzip_level: int
) -> Iterator[pa.RecordBatch]:
    members, buffered_bytes = [], 0
    for capture in (
        row for batch in batches for rows in iter_row_chunks(batch) for row in rows
    ):
        members.append(_encode_capture(capture, gzip_level))
        buffered_bytes += len(members[-1])
        if buffered_bytes >= CHUNK_BYTES:
            yield _pack_as_text_line(members)
            members, buffered_bytes = [], 0
    if members:
        yield _pack_as_text_line(members)


def _pack_as_text_line(members: list[bytes]) -> pa.RecordBatch:
    """Pack gzip members into one line for Spark's text writer, omitting the final NUL byte.

    The line separator restores that byte. A gzip member ends with the high byte of its uncompressed
    size, which is 0 below 16 MiB. If the last member is larger, an empty one supplies the NUL.
    """
    padding = zlib.compress(b"", wbits=GZIP_WBITS) if members[-1][-1] else b""
    return pa.record_batch({"chunk": [b"".join([*members, padding])[:-1]]})


def _encode_capture(capture: dict, gzip_level: int) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": "sha1:"
        + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return encode_record(
        fields, HTTP_HEADER % len(payload) + (b"" if original else payload), gzip_level
    )


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    fs = HadoopFileSystem(spark, output_dir)
    part_files = [
        f"{output_dir}/{name}"
        for name in fs.children(output_dir)
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark, lambda path: fs.rename(path, f"{path[:-4]}.warc.gz"), part_files
    )


def _rows(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, buffered_bytes = [], 0
            try:
                for record in decode_records(content.as_py()):
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += RECORD_BYTES + len(record.block)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
            yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(path: str, record: Record) -> dict:
    fields = record.fields
    algorithm, _, header_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        b32decode(header_digest).hex()
        if algorithm == "sha1" and len(header_digest) == 32
        else None
    )
    payload = None if fields.get("warc-type") == "revisit" else record.payload
    if payload is not None:
        header_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        if header_digest not in (None, digest):
            raise ValueError(
                f"the payload at byte {record.offset} contradicts its digest"
            )
    return {
        "archive": path,
        "offset": record.offset,
        "length": record.length,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": digest,
        "payload": payload,
    }
