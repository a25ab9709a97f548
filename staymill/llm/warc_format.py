"""Serialisation and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import re
from base64 import b32decode
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
MEMBER_END = b"\0"

_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_BYTES = len(b"WARC/1.1\r\n")
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_INTEGER = re.compile("[0-9]{1,18}")
_BASE32_DIGEST = re.compile("sha1:[a-z2-7]{32}|sha256:[a-z2-7]{52}")
# A gzip member ends with its uncompressed size as a little-endian uint32. This limit keeps the last byte zero.
_MAX_MEMBER_BYTES = (1 << 24) - 1


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block (None if truncated or malformed)."""

    fields: dict[str, str]
    block: bytes | None

    def number(self, name: str) -> int | None:
        value = self.fields.get(name, "")
        return int(value) if _INTEGER.fullmatch(value) else None

    def digest(self, name: str) -> str | None:
        """Return a lowercased digest field. Base32 SHA-1 or SHA-256, as most crawlers write, is converted to hex."""
        if name not in self.fields:
            return None
        digest = self.fields[name].lower().replace("sha-", "sha", 1)
        if not _BASE32_DIGEST.fullmatch(unpadded := digest.rstrip("=")):
            return digest
        algorithm, value = unpadded.split(":")
        return f"{algorithm}:{b32decode(value + '=' * (-len(value) % 8), casefold=True).hex()}"


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in parts}


def build_http_response(
    body: bytes | None, content_type: str, chunk_bytes: int
) -> bytes:
    """Build an HTTP response with chunked transfer encoding. If `body` is None, return only the header."""
    header = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Transfer-Encoding": "chunked"},
    )
    if body is None:
        return header
    chunks = (
        body[start : start + chunk_bytes] for start in range(0, len(body), chunk_bytes)
    )
    return b"".join(
        [
            header,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0",
            BLANK_LINE,
        ]
    )


def parse_http_body(message: bytes) -> bytes:
    """Extract an HTTP message body, decoding any chunked transfer encoding. Raise ValueError on malformed framing."""
    header, separator, body = message.partition(BLANK_LINE)
    if not separator:
        raise ValueError("no end of the HTTP head")
    if not _fields(header).get("transfer-encoding", "").lower().endswith("chunked"):
        return body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = size_line.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    raise ValueError("broken chunked framing")


def segmented_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if `block` exceeds `segment_bytes`."""
    origin_id = fields["WARC-Record-ID"]
    starts = range(0, max(len(block), 1), segment_bytes)
    for segment_number, start in enumerate(starts, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"{origin_id.removesuffix('>')}#segment-{segment_number}>",
                "WARC-Date": fields["WARC-Date"],
                "WARC-Target-URI": fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(starts) else None
                ),
            }
        segment = block[start : start + segment_bytes]
        framing = {
            "WARC-Segment-Number": segment_number if len(starts) > 1 else None,
            "Content-Length": len(segment),
        }
        yield _format_headers("WARC/1.1", {**fields, **framing}) + segment + BLANK_LINE


def gzip_members(record: bytes) -> bytes:
    """Compress a record independently so readers can seek to it. The last byte is always `MEMBER_END`."""
    starts = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[start : start + _MAX_MEMBER_BYTES], 6, mtime=0)
        for start in starts
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse the records of one file from `chunks` of any size, buffering one record at a time.

    After a corrupt record, parsing resumes at the next WARC version line.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while not (start_match := _RECORD_START.search(buffer)):
            del buffer[:-_RECORD_START_BYTES]
            if not read_next_chunk():
                return
        del buffer[: start_match.start()]
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            if not read_next_chunk():
                yield Record(_fields(buffer), None)
                return

        record = Record(_fields(buffer[:header_end]), None)
        length = record.number("content-length")
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + (length or 0)
        while len(buffer) < block_end + len(BLANK_LINE) and read_next_chunk():
            pass
        is_valid = length is not None and buffer.startswith(BLANK_LINE, block_end)
        yield (
            record._replace(block=bytes(buffer[block_start:block_end]))
            if is_valid
            else record
        )
        del buffer[: block_end if is_valid else block_start]
