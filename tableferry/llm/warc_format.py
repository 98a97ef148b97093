"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

GZIP_WBITS = 31
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"
READ_CHUNK_BYTES = 16 * 1024
FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record and its byte range in the archive. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP header."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def encode_record(
    fields: Mapping[str, str | None], block: bytes, gzip_level: int
) -> bytes:
    """Encode a record as one gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]), gzip_level, GZIP_WBITS
    )


def decode_records(archive: bytes) -> Iterator[Record]:
    """Yield records from a gzipped or uncompressed archive. Raise ``ValueError`` if corrupt."""
    if not archive.startswith(GZIP_MAGIC):
        yield from _parse_uncompressed_records(archive)
        return
    for offset, length, content in _iter_gzip_members(archive):
        for record in _parse_uncompressed_records(content):
            yield record._replace(offset=offset, length=length)


def _iter_gzip_members(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    view, start = memoryview(archive), 0
    while start < len(archive):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        offset = start
        while not decompressor.eof:
            if offset == len(archive):
                raise ValueError(f"the gzip member at byte {start} is cut off")
            chunk = view[offset : offset + READ_CHUNK_BYTES]
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(
                    f"the gzip member at byte {start} is damaged"
                ) from error
            offset += len(chunk) - len(decompressor.unused_data)
        yield start, offset - start, b"".join(parts)
        start = offset


def _parse_uncompressed_records(data: bytes) -> Iterator[Record]:
    start = 0
    while start < len(data):
        header_end = data.find(BLANK_LINE, start)
        if header_end < 0 or not data.startswith(b"WARC/", start):
            raise ValueError(f"no record header at byte {start}")
        header = FOLDED_LINE.sub(" ", data[start:header_end].decode(errors="replace"))
        lines = (line.partition(":") for line in header.split("\r\n")[1:])
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        block_start = header_end + len(BLANK_LINE)
        length = fields.get("content-length", "")
        if not length.isdigit() or not data.startswith(
            BLANK_LINE, block_start + int(length)
        ):
            raise ValueError(
                f"the record at byte {start} doesn't end where its header says"
            )
        end = block_start + int(length) + len(BLANK_LINE)
        yield Record(
            start, end - start, fields, data[block_start : end - len(BLANK_LINE)]
        )
        start = end
