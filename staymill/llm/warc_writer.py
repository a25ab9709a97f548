"""Write web pages to WARC archives with one gzip member per record, as indexing and replay tools expect.

Records are written with Spark's built-in text writer, so any file system Spark supports can be used,
and failed or duplicate task attempts leave no partial files.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import chunks
from staymill.llm.frames import stored
from staymill.llm.warc_format import (
    MEMBER_END,
    gzip_members,
    build_http_response,
    segmented_records,
)
from staymill.operators.skew import lookup_join
from staymill.sources import storage

MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
PAGE_ID_FIELD = "Page-ID"
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response without looking up that record."""
    name = f"{page['page_id']} {page['content_hash']} {digest}"
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _page_records(
    row: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page, original = row["page"], row["original"]
    digest = hashlib.sha256(row["payload"]).hexdigest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or NO_URL, _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _record_id(original, digest),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    block = build_http_response(
        None if original else row["payload"], "text/html; charset=utf-8", chunk_bytes
    )
    return segmented_records(fields, block, segment_bytes)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each `page` with a duplicate payload to its `original`, the first page with that payload."""
    eligible = captures.filter(F.length("payload") >= min_bytes)
    digests = stored(
        eligible.select("page", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    originals = stored(groups.filter("copies > 1").drop("copies"))
    return stored(
        lookup_join(digests, originals, "digest", "inner")
        .filter("page <> original")
        .drop("digest")
        .distinct()
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML, split into HTTP chunks of `chunk_bytes`. Records larger than
    `segment_bytes` are segmented. Payloads of at least `min_revisit_bytes` are deduplicated: the lowest
    `page_id` is written as a response and the rest as revisits. Duplicates are detected by digest, so a
    large group's payloads are never shuffled to a single task. `captured_at` defaults to the current time.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and null ids sort last. Duplicate
    rows produce duplicate records. Empty input produces an empty archive. Other columns are ignored.
    """
    if segment_bytes < 1 or chunk_bytes < 1:
        raise ValueError("segment_bytes and chunk_bytes must be positive")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["payload"])
        ):
            page_records = (
                _page_records(row, date, segment_bytes, chunk_bytes)
                for row in chunk.to_pylist()
            )
            # The text writer always appends a line separator, so strip the last byte and let `lineSep` restore it.
            members = [
                gzip_members(record).removesuffix(MEMBER_END)
                for records in page_records
                for record in records
            ]
            yield pa.record_batch({"record": pa.array(members, pa.binary())})

    page_key = F.struct(
        F.isnull("page_id").alias("lacks_id"),
        F.col("page_id").cast("bigint").alias("page_id"),
        F.xxhash64("url", "html").alias("content_hash"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        page_key.alias("page"), F.col("url").cast("binary"), payload.alias("payload")
    )
    (
        captures.join(_find_revisits(captures, min_revisit_bytes), "page", "left")
        .mapInArrow(serialise, "record binary")
        .select(F.col("record").cast("string"))
        .write.text(output_dir, compression="none", lineSep=MEMBER_END.decode())
    )
    for path in storage.matches(pages.sparkSession, f"{output_dir}/part-*.txt"):
        storage.rename(pages.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz")
