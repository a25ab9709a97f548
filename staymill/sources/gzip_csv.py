"""Decompress and parse gzip CSV files inside Spark tasks.

Spark's CSV reader applies one file's column order to all files and returns partial data for a truncated
file, so it cannot read a heterogeneous batch of files. Here each file arrives as consecutive rows of
`file_id`, `size` and `piece` (a chunk of its bytes), with the line feed between chunks stripped.
Each file is decompressed in a single streaming pass.

This module is pickled by value for the executors, so it imports nothing from the rest of the package.
"""

import csv
import gzip
import hashlib
import io
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

RECORDS_PER_BATCH = 20_000
CHARACTERS_PER_BATCH = 1 << 24
LONGEST_FIELD = 2**31 - 1

_READ_SIZE = 1 << 20


class DownloadStream(io.RawIOBase):
    """A byte stream that reassembles one file from its chunks.

    Spark's text reader also strips the file's trailing line feed and byte-order mark (BOM), if
    present. Both are inferred from the known file size.
    """

    def __init__(self, size: int, chunks: Iterable[bytes]):
        self.size, self._has_mark = size, False
        self._digests = hashlib.sha256(), hashlib.sha256(BOM_UTF8)
        self._unread = memoryview(b"")
        self.parts = map(self._digest, filter(None, self._with_line_feeds(chunks)))

    def _with_line_feeds(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        remaining_bytes, separator = self.size, b""
        for chunk in chunks:
            yield separator + chunk
            remaining_bytes = remaining_bytes - len(separator) - len(chunk)
            separator = b"\n"
        self._has_mark = remaining_bytes >= len(BOM_UTF8)
        yield b"\n" * (remaining_bytes % len(BOM_UTF8))

    def _digest(self, part: bytes) -> bytes:
        for digest in self._digests:
            digest.update(part)
        return part

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._unread = self._unread or memoryview(next(self.parts, b""))
        count = min(len(buffer), len(self._unread))
        buffer[:count], self._unread = self._unread[:count], self._unread[count:]
        return count

    def finish(self) -> tuple[str, bool]:
        """Drain the stream and return the file's SHA-256 and whether it starts with a BOM."""
        for _ in self.parts:
            pass
        return self._digests[self._has_mark].hexdigest(), self._has_mark


def _iter_downloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, DownloadStream]]:
    def iter_merged_chunks() -> Iterator[tuple[int, int, bytes]]:
        for batch in filter(len, batches):
            file_ids = batch["file_id"].to_numpy()
            sizes = batch["size"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(file_ids)) + 1, len(file_ids)]
            ):
                yield int(file_ids[start]), int(sizes[start]), b"\n".join(
                    batch["piece"][start:end].to_pylist()
                )

    for (file_id, size), file_chunks in groupby(iter_merged_chunks(), itemgetter(0, 1)):
        yield file_id, DownloadStream(size, map(itemgetter(2), file_chunks))


def read_records(
    stream: DownloadStream,
    fields: Sequence[str],
    required: Sequence[str],
    file_result: dict,
) -> Iterator[tuple[str, ...]]:
    """Yield `fields` from each record as strings, then store the file's validation result in `file_result`.

    Corruption is only detected while reading, so the caller must drop any records yielded from a corrupt file.
    """
    csv.field_size_limit(LONGEST_FIELD)
    text_stream = gzip.open(
        io.BufferedReader(stream), "rt", encoding="utf-8", newline=""
    )
    try:
        rows = filter(None, csv.reader(text_stream))
        header = next(rows, [])
        if missing_fields := sorted(set(required).difference(header)):
            while text_stream.read(_READ_SIZE):
                pass
        else:
            select_fields = itemgetter(
                *(header.index(name) if name in header else -1 for name in fields)
            )
            for row in rows:
                row += [""] * max(len(header) - len(row), 1)
                yield select_fields(row)
        is_intact = stream.size > 0
    except (EOFError, gzip.BadGzipFile, zlib.error, UnicodeDecodeError):
        is_intact, missing_fields = False, []
    sha256, has_bom = stream.finish()
    status = (
        "corrupt"
        if has_bom or not is_intact
        else "missing_column" if missing_fields else None
    )
    missing_columns = ",".join(missing_fields) if status == "missing_column" else None
    file_result.update(sha256=sha256, status=status, missing_columns=missing_columns)


def _record_batch(
    records: list[tuple], fields: Sequence[str], schema: pa.Schema
) -> pa.RecordBatch:
    columns = dict(zip(("file_id", "record_no", *fields), zip(*records)))
    arrays = [
        (
            pa.array(columns[name], data_type)
            if name in columns
            else pa.nulls(len(records), data_type)
        )
        for name, data_type in zip(schema.names, schema.types)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
    fields: Sequence[str],
    required: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Parse file chunks into one row per record, plus one validation row per file with a null `record_no`."""
    records, char_count, file_results = [], 0, []
    for file_id, stream in _iter_downloads(batches):
        file_result = {"file_id": file_id}
        for record_no, values in enumerate(
            read_records(stream, fields, required, file_result), start=1
        ):
            records.append((file_id, record_no, *values))
            char_count += sum(map(len, values))
            if len(records) == RECORDS_PER_BATCH or char_count >= CHARACTERS_PER_BATCH:
                yield _record_batch(records, fields, schema)
                records, char_count = [], 0
        file_results.append(file_result)
        if len(file_results) == RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(file_results, schema)
            file_results = []
    yield _record_batch(records, fields, schema)
    yield pa.RecordBatch.from_pylist(file_results, schema)


def copy_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert file chunks into parts whose `gz_bytes`, concatenated in `part_no` order, reproduce each file."""

    def build_part_batch(file_id: int, part_no: int, content: bytes) -> pa.RecordBatch:
        return pa.record_batch(
            {"file_id": [file_id], "part_no": [part_no], "gz_bytes": [content]}
        )

    for file_id, stream in _iter_downloads(batches):
        yield from (
            build_part_batch(file_id, *indexed_part)
            for indexed_part in enumerate(stream.parts, start=1)
        )
        if stream.finish()[1]:
            yield build_part_batch(file_id, 0, BOM_UTF8)
