"""Generate random tables with a high rate of edge-case values and collisions.

All data is synthetic, and any file corruption is intentional.
"""

import gzip
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from staymill.rules import ENTIRE_HOME, ROOM_TYPES
from staymill.schema import CORE_FIELDS
from tests.support.files import make_file_rows, to_gzip_csv
from tests.support.tables import week

LISTING_IDS = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(100, 160)]
HOST_IDS = [-(2**63), -7, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(10, 70)]
NEIGHBOURHOOD_NAMES = [
    *(
        "Harbour",
        "HARBOUR",
        " Harbour ",
        "Old  Town",
        "old town",
        "Café",
        "Café",
        "None",
        " ",
    ),
    *(
        'The "Steps", east',
        "two\r\nlines",
        "back\\slash\\",
        "#1",
        "￮",
        "\U0001f3e0" * 100,
    ),
]
NEIGHBOURHOOD_IDS = [-3, 0, 1, 5, 38, 39, 48, 56, 61, 76, 500, 2**40]
DATES = [week(0) + timedelta(days=days) for days in (0, 1, 8, 27, 28, 35, 62, 63)]
NO_VALID_ROWS_DATE = week(7)
DESCRIPTION = 'Calm,\n"light" \\'

VALID_VALUES = {
    "room_type": [ENTIRE_HOME, ENTIRE_HOME, *ROOM_TYPES],
    "minimum_nights": [
        "3",
        "3.0",
        " +3 ",
        "2.5",
        "-2.5",
        "0.4",
        "29",
        "29.5",
        "30",
        "90",
        "2147483647.4",
    ],
    "review_scores_rating": [
        "1",
        "5",
        "5.000",
        "4.725",
        "4.73",
        "04.5",
        "4.5",
        "1.005",
        "4." + "9" * 18,
    ],
}
REJECTED_VALUES = {
    "id": [None],
    "host_id": [None],
    "neighbourhood_cleansed": [None, "", "N/A"],
    "room_type": [None, "nan", "Castle", "private room", "Private room ", "x" * 101],
    "minimum_nights": [None, "", "NA", "0", "-0", "0.000"],
    "review_scores_rating": [
        None,
        None,
        "",
        "NaN",
        "0.996",
        f"5.{1:018d}",
        "99.994",
        "99.995",
        "250",
    ],
}
MALFORMED_VALUES = {
    "neighbourhood_cleansed": ["\U0001f3e0" * 101],
    "minimum_nights": [
        "abc",
        " ",
        "3.",
        ".5",
        "1e2",
        "3\n",
        "\t3",
        "٣",
        "2147483647.5",
        "9" * 19,
        "9" * 20,
    ],
    "review_scores_rating": ["4,7", "None", "4." + "1" * 19],
}


def _record(rng: Random, listing_id: int, malformed_share: float) -> dict:
    """Generate a record, mostly from the listing's baseline values, to produce duplicates and stable states."""
    baseline_rng = Random(listing_id)
    choices = {
        "host_id": HOST_IDS[:-10],
        "neighbourhood_cleansed": NEIGHBOURHOOD_NAMES,
        **VALID_VALUES,
    }
    record = {
        "id": listing_id,
        "title": f"Flat {listing_id % 7}",
        "description": DESCRIPTION,
        "price": "$80.00",
    }
    for field, values in choices.items():
        baseline_value = baseline_rng.choice(values)
        change_share = 0.02 if field == "host_id" else 0.15
        record[field] = (
            rng.choice(values) if rng.random() < change_share else baseline_value
        )
    for invalid_values, share in (
        (REJECTED_VALUES, 0.04),
        (MALFORMED_VALUES, malformed_share),
    ):
        for field, values in invalid_values.items():
            if rng.random() < share:
                record[field] = rng.choice(values)
    return record


def _generate_raw_rows(rng: Random) -> list[dict]:
    rows = []
    monday = datetime(2025, 3, 3, tzinfo=UTC)
    for load_no in (-(2**31), 0, 1, 2, 4, 5, 6, 9, 10, 11, 2**31 - 1):
        dates = rng.sample(DATES, rng.choice((1, 1, 2)))
        for listing_id in rng.choices(
            LISTING_IDS[:-10], k=rng.choice((20, 100, 120, 140))
        ):
            received_at = monday + timedelta(
                weeks=rng.randrange(6), microseconds=rng.choice((-1, 0))
            )
            load_metadata = {
                "load_no": load_no,
                "snapshot_date": rng.choice(dates),
                "received_at": received_at,
            }
            rows.append(_record(rng, listing_id, malformed_share=0.02) | load_metadata)
    invalid_load_overrides = {
        "load_no": 3,
        "snapshot_date": NO_VALID_ROWS_DATE,
        "review_scores_rating": "",
    }
    rows += [row | invalid_load_overrides for row in rows[:5]]
    return [
        row | {"line_id": line_id}
        for row, line_id in zip(rows, rng.sample(range(-50, 10**6), len(rows)))
    ]


def _generate_snapshot_files(rng: Random) -> list[dict]:
    def generate_file(malformed_share: float = 0) -> bytes:
        header = rng.sample([*CORE_FIELDS, "description"], 7)
        listing_ids = rng.choices(LISTING_IDS[:30], k=40)
        records = (
            _record(rng, listing_id, malformed_share) for listing_id in listing_ids
        )
        return to_gzip_csv(records, header, lineterminator=rng.choice(("\n", "\r\n")))

    valid_files = [generate_file() for _ in range(8)]
    contents = [
        *valid_files,
        *valid_files[:2],
        generate_file(malformed_share=0.1),
        generate_file()[:-9],
        b"",
        b"not gzip",
        gzip.compress(b""),
        gzip.compress(gzip.decompress(generate_file()) + b"\xff"),
        to_gzip_csv([]),
        to_gzip_csv([{"id": 1}], ["id", "Host_id", "room_type"]),
    ]
    rng.shuffle(contents)
    return [
        row | {"file_id": row["file_id"] * 2**33} for row in make_file_rows(*contents)
    ]


def _generate_stored_values(rng: Random) -> dict:
    rating = rng.choice((None, "0", "1", "4.5", "4.5", "4.73", "5", "99.99", "-3.25"))
    return {
        "room_type": rng.choice(
            (*VALID_VALUES["room_type"], ENTIRE_HOME, None, "", "NULL")
        ),
        "minimum_nights": rng.choice(
            (None, -(2**31), -1, 0, 3, 3, 3, 29, 30, 2**31 - 1)
        ),
        "review_scores_rating": rating and Decimal(rating),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pseudonyms = ["", " ", "A" * 32, "a" * 32, "a" * 32 + "\n", "￮", "\U0001f3e0"]
    pseudonyms += [f"{rng.getrandbits(128):032x}" for _ in range(50)]
    names = [None, None, *rng.sample(NEIGHBOURHOOD_NAMES, 8)]
    return {
        "raw_listings": _generate_raw_rows(rng),
        "snapshot_files": _generate_snapshot_files(rng),
        "staged_listings": [
            _generate_stored_values(rng)
            | {
                "listing_id": listing_id,
                "host_id": rng.choice((*HOST_IDS, *[None] * 8)),
                "neighbourhood_name": rng.choice(
                    (*NEIGHBOURHOOD_NAMES, None, "", "Only staged")
                ),
            }
            for listing_id in rng.sample(LISTING_IDS, 45)
        ],
        "listing_facts": [
            _generate_stored_values(rng)
            | {
                "listing_id": listing_id,
                "pseudo_host_id": rng.choice(pseudonyms[: rng.choice((3, 10, 57))]),
                "neighbourhood_id": rng.choice(
                    NEIGHBOURHOOD_IDS[: rng.choice((2, 12))]
                ),
            }
            for listing_id in (*rng.sample(LISTING_IDS, 45), *range(1000, 1250))
        ],
        "neighbourhoods": [
            {"neighbourhood_id": key, "neighbourhood_name": name}
            for key, name in zip(rng.sample([*NEIGHBOURHOOD_IDS[:-1], 7], 10), names)
        ],
        "real_hosts": [{"host_id": host_id} for host_id in rng.sample(HOST_IDS, 45)],
        "host_mappings": [
            {"pseudo_host_id": pseudonym, "host_id": host_id}
            for pseudonym, host_id in zip(
                rng.sample(pseudonyms, 47), (None, None, *rng.sample(HOST_IDS, 45))
            )
        ],
        "pseudo_hosts": [
            {"pseudo_host_id": pseudonym} for pseudonym in rng.sample(pseudonyms, 50)
        ],
    }
