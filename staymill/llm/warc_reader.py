"""Read WARC archives into logical records.

A record may be split into segments across multiple files. Segments are grouped by the id of the first
segment, sorted by segment number and validated against the declared total length. Chunked transfer
encoding is decoded after reassembly because a chunk may span segments. Unsegmented records are never
shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.llm.batches import CHUNK_BYTES, to_bytes_and_offsets
from staymill.llm.frames import stored
from staymill.llm.warc_format import Record, parse_http_body, parse_records
from staymill.llm.warc_writer import PAGE_ID_FIELD
from staymill.operators.skew import lookup_join
from staymill.sources import storage

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": PAGE_ID_FIELD.lower(),
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_PARSED_TYPES = {
    **dict.fromkeys([*_TEXT_FIELDS, "stated_digest"], "string"),
    **dict.fromkeys(_NUMBER_FIELDS, "long"),
    "block": "binary",
}
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_HEADER_COLUMNS = (
    "record_id",
    "record_type",
    "url",
    "date",
    "page_id",
    "refers_to",
    "stated_digest",
)
_BYTES_PER_HEADER = 500


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as ordered byte chunks within a single task. Chunks are streamed, so files can be any size."""
    compressed = spark.read.text(path, lineSep="\n", pathGlobFilter="*.warc.gz")
    # Stop Spark from splitting uncompressed files at arbitrary lines, where headers and payloads are indistinguishable.
    unsplit_reader = spark.read.options(**storage.get_raw_read_options(spark, ".warc"))
    uncompressed = unsplit_reader.text(path, lineSep="\n", pathGlobFilter="*.warc")
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    chunk = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("piece")
    return compressed.select(file_id, chunk).union(uncompressed.select(file_id, chunk))


def _parse_physical_records(
    file_chunks: DataFrame, predicate: Callable[[Record], bool]
) -> DataFrame:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _PARSED_TYPES.items()}
    )

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in filter(len, batches):
            file_ids = batch["file"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(file_ids)) + 1, len(file_ids)]
            ):
                yield file_ids[start], to_bytes_and_offsets(batch["piece"][start:end])[
                    0
                ].tobytes()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for _, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            for record in filter(predicate, parse_records(map(itemgetter(1), chunks))):
                text_fields = {
                    column: record.fields.get(name)
                    for column, name in _TEXT_FIELDS.items()
                }
                numeric_fields = {
                    column: record.number(name)
                    for column, name in _NUMBER_FIELDS.items()
                }
                digest = record.digest("warc-payload-digest")
                rows.append(
                    {
                        **text_fields,
                        **numeric_fields,
                        "stated_digest": digest,
                        "block": record.block,
                    }
                )
                batch_bytes += len(record.block or b"") + _BYTES_PER_HEADER
                if batch_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return file_chunks.mapInArrow(
        parse, ", ".join(f"{name} {dtype}" for name, dtype in _PARSED_TYPES.items())
    )


def _is_segment(record: Record) -> bool:
    return (
        "warc-segment-number" in record.fields
        or record.fields.get("warc-type") == "continuation"
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return the reassembled `block` or a `problem` for each first segment or group of orphaned continuations."""
    is_first = ~F.col("record_type").eqNullSafe("continuation")
    # Use a fallback key so that segments without an origin id are not all grouped under null.
    origin_key = F.coalesce(
        F.when(~is_first, F.col("origin_id")), "record_id", F.sha1("block")
    )
    groups = segments.groupBy(origin_key.alias("origin")).agg(
        F.min(F.when(is_first, F.struct(*_HEADER_COLUMNS[1:], "content_type"))).alias(
            "header"
        ),
        F.count_if(is_first).cast("int").alias("copies"),
        F.array_distinct(
            F.sort_array(F.collect_set(F.struct("segment_number", "block")))
        ).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    n_segments = F.size("parts")
    is_contiguous = F.col("parts.segment_number").eqNullSafe(
        F.sequence(F.lit(1), n_segments)
    )
    problem = (
        F.when(F.exists("parts.block", lambda part: part.isNull()), "damaged record")
        .when(~is_contiguous, "segments missing or in conflict")
        .when(F.isnull("total_length"), "last segment missing")
        .when(F.length("block") != F.col("total_length"), "wrong total length")
    )
    validated = groups.withColumn("block", block).withColumns(
        {"n_segments": n_segments, "problem": problem}
    )
    headers = F.inline_outer(F.array_repeat("header", F.col("copies")))
    return validated.select(
        F.col("origin").alias("record_id"), headers, "block", "n_segments", "problem"
    )


def _decode_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    def decode(
        block: bytes | None, has_http_header: bool
    ) -> tuple[bytes | None, str | None]:
        try:
            return (
                parse_http_body(block)
                if has_http_header and block is not None
                else block
            ), None
        except ValueError as error:
            return None, str(error)

    result_type = pa.struct({"payload": pa.binary(), "problem": pa.string()})
    decoded = (
        decode(block.as_py(), flag) for block, flag in zip(blocks, is_http.to_pylist())
    )
    return pa.array(decoded, result_type)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files at `path`. Each task buffers a few records, never an entire file.

    Returns one row per logical record: `record_id`, `record_type`, `url`, `date`, `page_id`, `refers_to`,
    `stated_digest`, `n_segments`, `payload` and `problem`. The payload is the decoded body for HTTP messages,
    null for revisits, and the content block otherwise. A record that is truncated, is missing segments,
    or has a total length mismatch or malformed chunks has a `problem` and a null payload.

    Duplicate records are preserved, but duplicate continuations count once. Missing fields are null,
    and empty archives produce no rows. A corrupt gzip stream fails the job unless
    `spark.sql.files.ignoreCorruptFiles` is set.
    """
    # Parsing twice is cheaper than materialising or shuffling all the unsegmented records.
    file_chunks = _read_file_chunks(spark, path)
    unsegmented = _parse_physical_records(
        file_chunks, lambda record: not _is_segment(record)
    ).withColumns(
        {"n_segments": F.lit(1), "problem": F.when(F.isnull("block"), "damaged record")}
    )
    reassembled = _reassemble_segments(
        _parse_physical_records(file_chunks, _is_segment)
    )
    has_payload = F.isnull("problem") & ~F.col("record_type").eqNullSafe("revisit")
    decoded = F.arrow_udf(
        _decode_payloads, "payload binary, problem string"
    ).asNondeterministic()(
        F.when(has_payload, F.col("block")),
        F.lower("content_type").startswith("application/http"),
    )
    return (
        unsegmented.select(reassembled.columns)
        .union(reassembled)
        .withColumns(
            {"decoded": decoded, "page_id": F.col("page_id").try_cast("bigint")}
        )
        .select(
            *_HEADER_COLUMNS,
            "n_segments",
            "decoded.payload",
            F.coalesce("problem", "decoded.problem").alias("problem"),
        )
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute the payload size and SHA-256 for each record from `read_archives`, resolving revisits.

    Returns one row per record: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the
    page id of the response a revisit references), `n_segments` and `problem`. A problem is reported if the
    payload does not match its declared SHA-1 or SHA-256, or if a revisit has no valid response.
    """
    payload_metadata = F.struct(
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
        F.when(F.col("stated_digest").startswith("sha1:"), F.sha1("payload")).alias(
            "sha1"
        ),
    )
    metadata_df = stored(
        records.withColumn("own", payload_metadata).drop("payload", "url", "date")
    )
    responses = metadata_df.filter("own.payload_bytes is not null").groupBy(
        F.col("record_id").alias("refers_to")
    )
    joined = lookup_join(
        metadata_df, stored(responses.agg(F.min("own").alias("revisited"))), "refers_to"
    )

    def get_stated_digest(algorithm: str) -> Column:
        return F.nullif(
            F.regexp_extract("stated_digest", f"^{algorithm}:([0-9a-f]+)$", 1),
            F.lit(""),
        )

    sha256, sha1 = (
        F.coalesce(f"own.{name}", f"revisited.{name}")
        for name in ("payload_digest", "sha1")
    )
    has_digest_mismatch = (sha256 != get_stated_digest("sha256")) | (
        sha1 != get_stated_digest("sha1")
    )
    validation_error = F.when(F.isnull(sha256), "response missing").when(
        has_digest_mismatch, "wrong digest"
    )
    return joined.select(
        "page_id",
        F.coalesce("own.payload_bytes", "revisited.payload_bytes").alias(
            "payload_bytes"
        ),
        sha256.alias("payload_digest"),
        "record_type",
        F.col("revisited.page_id").alias("refers_to"),
        "n_segments",
        F.coalesce("problem", validation_error).alias("problem"),
    )
