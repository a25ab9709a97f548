"""Helpers for building snapshot files."""

import csv
import gzip
import io
import os
from collections.abc import Iterable, Sequence
from datetime import timedelta
from pathlib import Path

from staymill.schema import CORE_FIELDS
from tests.support.tables import NOON, week


def to_gzip_csv(
    records: Iterable[dict], header: Sequence[str] = tuple(CORE_FIELDS), **csv_options
) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **csv_options)
    writer.writeheader()
    writer.writerows(records)
    return gzip.compress(buffer.getvalue().encode(), mtime=0)


def make_file_rows(*contents: bytes) -> list[dict]:
    """Build `snapshot_files` rows with `received_at` timestamps one hour apart."""
    return [
        {
            "file_id": file_id,
            "file_name": f"feed-{file_id % 3}/{file_id}.csv.gz",
            "snapshot_date": week(0),
            "received_at": NOON + timedelta(hours=file_id),
            "gz_bytes": content,
        }
        for file_id, content in enumerate(contents, start=1)
    ]


def write_snapshot_files(output_dir: Path, files: Iterable[dict]) -> str:
    """Write `snapshot_files` rows as files, using `received_at` as the modification time."""
    for file in files:
        path = output_dir / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["gz_bytes"])
        os.utime(path, (file["received_at"].timestamp(),) * 2)
    return str(output_dir)
