"""All pages and archives in these tests are synthetic, and any corruption is intentional."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1, sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymill.llm.warc_format import (
    MEMBER_END,
    gzip_members,
    parse_http_body,
    build_http_response,
    parse_records,
    segmented_records,
)
from staymill.llm.warc_reader import _read_file_chunks, describe_payloads, read_archives
from staymill.llm.warc_writer import write_archives
from tests.llm.support import generate_text, add_clashing_columns
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\n\r\x00é"


def build_warc_records(
    name: str, block: bytes, segment_bytes: int, **extra_fields
) -> list[bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": "2025-03-03T12:00:00Z",
        "WARC-Target-URI": "http://example.com/",
        "Content-Type": "application/http",
        **extra_fields,
    }
    return list(segmented_records(fields, block, segment_bytes))


@settings(deadline=None)
@given(
    st.binary() | st.just(WARC_LIKE_PAYLOAD.encode()),
    st.integers(1, 20),
    st.integers(10, 200),
    st.integers(1, 99),
)
def test_body_round_trips_for_any_chunk_segment_and_read_size(
    body, chunk_bytes, segment_bytes, read_bytes
):
    archive = b"".join(
        build_warc_records(
            "a", build_http_response(body, "text/html", chunk_bytes), segment_bytes
        )
    )
    records = parse_records(
        archive[start : start + read_bytes]
        for start in range(0, len(archive), read_bytes)
    )
    assert parse_http_body(b"".join(record.block for record in records)) == body


def test_payload_excludes_chunk_extensions_and_trailers():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    assert (
        parse_http_body(
            headers + b"A;note=1\r\n0123456789\r\n02\r\n\r\n\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789\r\n"
    )
    assert parse_http_body(b"HTTP/1.1 200 OK\r\n\r\n1\r\na") == b"1\r\na"
    for malformed_body in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"-1\r\n"):
        with pytest.raises(ValueError, match="broken chunked framing"):
            parse_http_body(headers + malformed_body)


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    archive_dir = tmp_path / "archive"
    pages = [
        (9, "http://example.com/a", duplicate_html),
        (3, None, duplicate_html),
        (3, None, duplicate_html),
        (None, "http://example.com/\r\nWARC-Type: forged", duplicate_html),
        (4, "", "x" * 99),
        (5, "", "x" * 99),
        (6, "http://example.com/é", None),
        (7, "http://example.com/", ""),
        (7, "http://example.com/", WARC_LIKE_PAYLOAD * 200),
        (8, "http://example.com/long", generate_text(1, 200_000)),
        (8, "http://example.com/long", generate_text(1, 200_000)),
    ]
    write_archives(
        add_clashing_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        str(archive_dir),
        segment_bytes=999,
    )
    assert b"\r\nWARC-Type: continuation\r\n" in b"".join(
        gzip.open(path).read() for path in archive_dir.glob("*.warc.gz")
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 3) if page_id in (9, None) else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                sha256(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
    assert_same_rows(
        describe_payloads(read_archives(spark, str(archive_dir))).drop("n_segments"),
        expected,
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    body = Random(0).randbytes(700)
    block = build_http_response(body, "image/png", 64)

    def build_segments(name: str) -> list[bytes]:
        return build_warc_records(name, block, 200)

    wrong_length_prefix = b"Total-Length: 1"
    cases = {
        "whole": (build_warc_records("whole", block, 10**6), None),
        "scattered": (build_segments("scattered"), None),
        "resent": (build_segments("resent") + build_segments("resent")[2:], None),
        "gap": (build_segments("gap")[::2], "segments missing or in conflict"),
        "headless": (build_segments("headless")[1:], "segments missing or in conflict"),
        "rival": (
            build_segments("rival")
            + build_warc_records("rival", block[::-1], 200)[1:2],
            "segments missing or in conflict",
        ),
        "unfinished": (build_segments("unfinished")[:-1], "last segment missing"),
        "length": (
            [
                segment.replace(b"Total-Length: ", wrong_length_prefix)
                for segment in build_segments("length")
            ],
            "wrong total length",
        ),
        "chunks": (
            build_warc_records("chunks", block[:-30], 200),
            "broken chunked framing",
        ),
        "misframed": (
            [build_warc_records("misframed", block, 10**6)[0][:-9] + b"and more" * 9],
            "damaged record",
        ),
    }
    records = [record for case_records, _ in cases.values() for record in case_records]
    Random(1).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(
        b"".join(records[0::3]) + build_warc_records("cut", block, 10**6)[0][:400]
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::3]))
    )
    (tmp_path / "stream.warc.gz").write_bytes(gzip.compress(b"".join(records[2::3])))

    expected_errors = {name: error for name, (_, error) in cases.items()} | {
        "cut": "damaged record"
    }
    actual_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert_same_rows(
        actual_df,
        (
            (f"<urn:{name}>", None if error else body, error)
            for name, error in expected_errors.items()
        ),
    )


def test_reports_digest_mismatches_and_missing_responses(spark, tmp_path):
    block = build_http_response(b"page", "text/html", 64)
    bad_digest_records = build_warc_records(
        "a", block, 999, **{"WARC-Payload-Digest": "sha256:" + "0" * 64}
    )
    orphan_records = build_warc_records(
        "b", b"", 999, **{"WARC-Type": "revisit", "WARC-Refers-To": "<urn:lost>"}
    )
    (tmp_path / "a.warc").write_bytes(b"".join(bad_digest_records + orphan_records))
    actual_df = describe_payloads(read_archives(spark, str(tmp_path))).select(
        "record_type", "problem"
    )
    assert_same_rows(
        actual_df, [("response", "wrong digest"), ("revisit", "response missing")]
    )


def test_empty_table_produces_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archive"))
    assert (
        describe_payloads(read_archives(spark, str(tmp_path / "archive"))).collect()
        == []
    )


def test_each_record_decompresses_independently(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(seed, None, generate_text(seed, 300)) for seed in range(5)], PAGE_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "archive"), segment_bytes=999)
    record_types = []
    for path in (tmp_path / "archive").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            (record,) = parse_records([decompressor.decompress(remaining)])
            assert decompressor.eof and record.block
            record_types.append(record.fields["warc-type"])
            remaining = decompressor.unused_data
    assert record_types.count("response") == 5 < record_types.count("continuation")


@pytest.mark.parametrize("size", [1, (1 << 24) - 1, 1 << 24])
def test_compressed_record_of_any_size_ends_with_separator(size):
    members = gzip_members(b"x" * size)
    assert members.endswith(MEMBER_END) and gzip.decompress(members) == b"x" * size


def test_validates_digests_in_other_crawlers_formats(spark, tmp_path):
    digest_formatters = [
        lambda body: f"sha1:{b32encode(sha1(body).digest()).decode()}",
        lambda body: f"SHA-1:{sha1(body).hexdigest().upper()}",
        lambda body: f"sha256:{b32encode(sha256(body).digest()).decode()}",
    ]
    expected_errors = {b"page": None, b"another page": "wrong digest"}
    cases = [
        (format_digest(body), error)
        for format_digest in digest_formatters
        for body, error in expected_errors.items()
    ]
    cases += [("unknown:ABC", None), ("", None)]
    block = build_http_response(b"page", "text/html", 3)
    records = (
        build_warc_records(
            str(page_id),
            block,
            999,
            **{"WARC-Payload-Digest": digest, "Page-ID": page_id},
        )[0]
        for page_id, (digest, _) in enumerate(cases)
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    actual_df = describe_payloads(read_archives(spark, str(tmp_path))).select(
        "page_id", "problem"
    )
    assert_same_rows(actual_df, enumerate(error for _, error in cases))


def test_uncompressed_file_streams_through_one_task(spark, tmp_path, tiny_rows):
    body = WARC_LIKE_PAYLOAD.encode() * 20
    block = build_http_response(body, "text/html", 64)
    (tmp_path / "a.warc").write_bytes(
        b"".join(build_warc_records(name, block, 10**6)[0] for name in "abc")
    )
    assert (
        max(len(row.piece) for row in _read_file_chunks(spark, str(tmp_path)).collect())
        < 200
    )
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("payload"), [(body,)] * 3
    )
