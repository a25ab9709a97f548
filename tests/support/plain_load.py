"""Plain Python reference implementation that applies the load rules row by row, one load at a time."""

import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from staymill.rules import MISSING_TOKENS, ROOM_TYPES
from staymill.schema import CORE_FIELDS


class Listing(NamedTuple):
    listing_id: int
    host_id: int | None
    neighbourhood_name: str | None
    room_type: str | None
    minimum_nights: int | Decimal | None
    review_scores_rating: float | Decimal | None


def _is_missing(value) -> bool:
    return value is None or value in MISSING_TOKENS


def _parse_number(value) -> Decimal | None:
    is_number = re.fullmatch(r" *[+-]?[0-9]{1,19}(\.[0-9]{1,18})? *", str(value))
    return Decimal(str(value)) if is_number else None


def _round(number: Decimal, step: str = "1") -> Decimal:
    return number.quantize(Decimal(step), ROUND_HALF_UP)


def is_malformed(row: dict) -> bool:
    def is_valid_id(number: Decimal) -> bool:
        return number == int(number) and -(2**63) <= number < 2**63

    validators = {
        "id": is_valid_id,
        "host_id": is_valid_id,
        "minimum_nights": lambda number: -(2**31) <= _round(number) < 2**31,
        "review_scores_rating": lambda number: True,
    }
    numbers = {
        name: _parse_number(row[name])
        for name in validators
        if not _is_missing(row[name])
    }
    has_invalid_number = any(
        number is None or not validators[name](number)
        for name, number in numbers.items()
    )
    return has_invalid_number or len(row["neighbourhood_cleansed"] or "") > 100


def exact_values(row: dict) -> Listing | None:
    """Return the row's unrounded core values, or None if the row is invalid."""
    if is_malformed(row) or any(_is_missing(row[name]) for name in CORE_FIELDS):
        return None
    listing_id, host_id, name, room_type, nights, rating = (
        row[name] for name in CORE_FIELDS
    )
    if (
        room_type not in ROOM_TYPES
        or _parse_number(nights) == 0
        or not 1 <= _parse_number(rating) <= 5
    ):
        return None
    return Listing(
        int(_parse_number(listing_id)),
        int(_parse_number(host_id)),
        name,
        room_type,
        _parse_number(nights),
        _parse_number(rating),
    )


def winners(load_rows: Iterable[dict]) -> dict[int, Listing]:
    deduplicated_rows = dict.fromkeys(filter(None, map(exact_values, load_rows)))
    return {
        row.listing_id: row._replace(
            minimum_nights=int(_round(row.minimum_nights)),
            review_scores_rating=float(_round(row.review_scores_rating, "0.01")),
        )
        for row in deduplicated_rows
    }


def split_loads(raw_rows: Iterable[dict]) -> list[list[dict]]:
    sorted_rows = sorted(raw_rows, key=itemgetter("load_no", "line_id"))
    return [list(rows) for _, rows in groupby(sorted_rows, itemgetter("load_no"))]


def parse_snapshot_file(gz_bytes: bytes) -> tuple[str, list[dict] | None]:
    """Return the file's status and records. Records are None if it is corrupt or missing a core column."""
    try:
        reader = csv.DictReader(
            io.StringIO(gzip.decompress(gz_bytes or b"-").decode(), newline="")
        )
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return "corrupt", None
    if not set(CORE_FIELDS) <= set(reader.fieldnames or ()):
        return "missing_column", None
    records = [
        {name: record[name] or None for name in CORE_FIELDS} for record in reader
    ]
    return "malformed" if any(map(is_malformed, records)) else "ok", records


@dataclass
class PlainWarehouse:
    """In-memory staging and fact tables. Facts hold real host IDs and neighbourhood names."""

    staged: dict[int, Listing] = field(default_factory=dict)
    facts: dict[int, Listing] = field(default_factory=dict)
    hosts: set[int] = field(default_factory=set)
    names: set[str] = field(default_factory=set)
    loads_of_listing: dict[int, list] = field(default_factory=dict)

    def apply(self, load_rows: Iterable[dict], load_no: int | None = None) -> None:
        for listing_id, listing in winners(load_rows).items():
            self.staged[listing_id] = listing
            self.loads_of_listing.setdefault(listing_id, []).append(load_no)
        self.hosts |= {row.host_id for row in self.staged.values()} - {None}
        self.names |= {row.neighbourhood_name for row in self.staged.values()} - {None}
        for listing_id, row in self.staged.items():
            if row.host_id is not None and row.neighbourhood_name is not None:
                self.facts[listing_id] = row._replace(
                    host_id=self.facts.get(listing_id, row).host_id
                )

    @classmethod
    def from_files(cls, files: Iterable[dict]) -> "PlainWarehouse":
        warehouse = cls()
        for file in sorted(files, key=itemgetter("file_id")):
            status, records = parse_snapshot_file(file["gz_bytes"])
            if status == "ok":
                warehouse.apply(records, file["file_id"])
        return warehouse
