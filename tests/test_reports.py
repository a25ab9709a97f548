import csv
from decimal import Decimal

from staymill.plans import reports
from staymill.plans.delivery_checks import flag_suspect_loads
from tests.support.compare import assert_same_rows
from tests.support.tables import make_raw_row, make_stored_row

SPECIAL_CHARS_NAME = 'The "Steps",\neast'

NEIGHBOURHOOD_ROWS = [
    {"neighbourhood_id": 1, "neighbourhood_name": SPECIAL_CHARS_NAME},
    {"neighbourhood_id": 2},
]
FACTS = [
    make_stored_row(
        neighbourhood_id=1, minimum_nights=29, review_scores_rating=Decimal(5)
    ),
    make_stored_row(
        neighbourhood_id=1, minimum_nights=30, review_scores_rating=Decimal(5)
    ),
    make_stored_row(neighbourhood_id=1, minimum_nights=None, review_scores_rating=None),
    make_stored_row(neighbourhood_id=2, room_type=None, review_scores_rating=None),
    make_stored_row(neighbourhood_id=3),
]


def read_reports(output_dir) -> dict[str, list[list[str]]]:
    contents = {}
    for path in output_dir.glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            contents[path.stem] = list(csv.reader(file))
    return contents


def test_reports_are_sorted_and_preserve_decimal_precision(spark, tables, tmp_path):
    data_dir = tables(listing_facts=FACTS, neighbourhoods=NEIGHBOURHOOD_ROWS)
    reports.publish_reports(spark, data_dir, output_dir=str(tmp_path))
    assert {name: rows[1:] for name, rows in read_reports(tmp_path).items()} == {
        "listings_per_host": [
            ["1", "3", "1", "3.00000", "5", "1.80000"],
            ["2", "1", "1", "1.00000", "5", "0.20000"],
            ["3", "1", "1", "1.00000", "5", "0.20000"],
        ],
        "review_scores": [
            ["2", "1", "", "", "5", ""],
            ["3", "1", "4.50", "4.50000", "5", "0.90000"],
            ["1", "3", "10.00", "3.33333", "5", "2.00000"],
        ],
        "top_neighbourhoods": [
            [SPECIAL_CHARS_NAME, "1", "1.80000", "2.00000"],
            ["", "2", "0.20000", ""],
        ],
        "stay_share": [
            [
                SPECIAL_CHARS_NAME,
                "1",
                "Entire home/apt",
                "long-term",
                "2",
                "3",
                "66.66667",
            ],
            [
                SPECIAL_CHARS_NAME,
                "1",
                "Entire home/apt",
                "short-term",
                "1",
                "3",
                "33.33333",
            ],
            ["", "2", "", "short-term", "1", "1", "100.00000"],
        ],
    }


def test_rerun_overwrites_reports_even_with_empty_results(
    spark, small_dir, empty_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's file")
    for data_dir in (small_dir, empty_dir):
        reports.publish_reports(spark, data_dir, output_dir=str(tmp_path))
    column_counts = {
        name: list(map(len, rows)) for name, rows in read_reports(tmp_path).items()
    }
    assert column_counts == {
        "listings_per_host": [6],
        "review_scores": [6],
        "top_neighbourhoods": [4],
        "stay_share": [7],
    }
    assert (tmp_path / "notes.txt").exists()


def test_top_count_and_night_limit_are_configurable(spark, tables):
    shares_df = reports.stay_share(
        spark,
        tables(listing_facts=FACTS, neighbourhoods=NEIGHBOURHOOD_ROWS),
        top_count=1,
        night_limit=31,
    )
    counts_df = shares_df.select("neighbourhood_id", "stay_period", "stay_period_count")
    assert_same_rows(counts_df, [(1, "short-term", 2), (1, "long-term", 1)])


def test_load_exactly_at_thresholds_is_not_flagged(spark, tables):
    def make_load_rows(load_no: int, row_count: int, valid_count: int) -> list[dict]:
        return [
            make_raw_row(load_no=load_no, minimum_nights=str(int(i < valid_count)))
            for i in range(row_count)
        ]

    for row_count, valid_count, flags in (
        (240, 68, (False, False)),
        (239, 67, (True, True)),
    ):
        result = flag_suspect_loads(
            spark,
            tables(
                raw_listings=make_load_rows(1, 300, 100)
                + make_load_rows(2, row_count, valid_count)
            ),
        )
        assert_same_rows(
            result.select("load_no", "too_small", "too_dirty"),
            [(1, False, False), (2, *flags)],
        )
