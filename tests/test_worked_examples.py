"""Small test cases with hand-calculated results, covering nulls, duplicates and ties."""

from decimal import Decimal

import pytest

from staymill.catalog import JOBS
from staymill.rules import ENTIRE_HOME
from tests.support.compare import assert_same_rows
from tests.support.tables import make_raw_row, make_stored_row, week


@pytest.fixture
def run(spark, tables):
    return lambda job_name, options=(), **rows_by_table: JOBS[job_name](
        spark, tables(**rows_by_table), **dict(options)
    )


def facts(*listing_counts: tuple[str, int, int], **overrides) -> list[dict]:
    """Build `count` fact rows for each (pseudo_host_id, neighbourhood_id, count) tuple."""
    return [
        make_stored_row(
            pseudo_host_id=pseudo_host_id,
            neighbourhood_id=neighbourhood_id,
            **overrides
        )
        for pseudo_host_id, neighbourhood_id, count in listing_counts
        for _ in range(count)
    ]


def make_snapshot_row(
    listing_id: int, week_no: int, neighbourhood: str, nights: int = 2, **overrides
) -> dict:
    snapshot_fields = {
        "snapshot_date": week(week_no),
        "neighbourhood_cleansed": neighbourhood,
        "minimum_nights": str(nights),
    }
    return make_raw_row(id=listing_id, **snapshot_fields, **overrides)


# Snapshots for weeks 0, 1 and 4: listing 1 moves from A to B and becomes long-term, 2 has only an
# invalid row in week 1, 3 is corrected and then delisted, and 4 first appears in week 1.
WEEKLY_SNAPSHOTS = [
    *(
        make_snapshot_row(1, 0, "A"),
        make_snapshot_row(1, 1, "B"),
        make_snapshot_row(1, 4, "B", 30),
    ),
    *(
        make_snapshot_row(2, 0, "A"),
        make_snapshot_row(2, 1, "A", review_scores_rating=None),
        make_snapshot_row(2, 4, "A"),
    ),
    *(make_snapshot_row(3, 0, "A"), make_snapshot_row(3, 0, "B", 30)),
    *(make_snapshot_row(4, 1, "A", 29), make_snapshot_row(None, 1, "A")),
]


def test_check_keys(run):
    report_df = run(
        "check_keys",
        real_hosts=[{"host_id": host_id} for host_id in (1, 1, 1, 2, 2, 3)],
        pseudo_hosts=[{"pseudo_host_id": pseudonym} for pseudonym in ("a", "A", None)],
        neighbourhoods=[{}, {}],
        raw_listings=[
            make_raw_row(),
            make_raw_row(room_type="Castle"),
            make_raw_row(load_no=2),
            make_raw_row(id=None),
            make_raw_row(id=None),
        ],
    )
    expected = [
        ("staged_listings", "listing_id", 0, 0, 0, 0, True),
        ("listing_facts", "listing_id", 0, 0, 0, 0, True),
        ("host_mappings", "pseudo_host_id", 0, 0, 0, 0, True),
        ("host_mappings", "host_id", 0, 0, 0, 0, True),
        ("real_hosts", "host_id", 6, 0, 2, 3, False),
        ("pseudo_hosts", "pseudo_host_id", 3, 1, 0, 0, False),
        ("neighbourhoods", "neighbourhood_id", 2, 0, 0, 0, True),
        ("neighbourhoods", "neighbourhood_name", 2, 2, 0, 0, True),
        ("raw_listings", "id", 5, 2, 1, 1, False),
    ]
    assert_same_rows(report_df, expected)


def test_check_references(run):
    orphan_keys_df = run(
        "check_references",
        listing_facts=facts(("a", 1, 1), ("A", -5, 2)),
        neighbourhoods=[{}, {}],
        pseudo_hosts=[{"pseudo_host_id": "a"}, {"pseudo_host_id": "b"}],
        host_mappings=[
            {"pseudo_host_id": "a", "host_id": None},
            {"pseudo_host_id": "c", "host_id": 7},
        ],
    )
    expected = [
        ("listing_facts", "pseudo_host_id", "pseudo_hosts", "A", 2),
        ("listing_facts", "neighbourhood_id", "neighbourhoods", "-5", 2),
        ("host_mappings", "host_id", "real_hosts", "7", 1),
        ("pseudo_hosts", "pseudo_host_id", "host_mappings", "b", 1),
    ]
    assert_same_rows(orphan_keys_df, expected)


def test_check_stored_values(run):
    rows = [
        make_stored_row(
            neighbourhood_name="é" * 100,
            minimum_nights=-1,
            review_scores_rating=Decimal("5.00"),
        ),
        make_stored_row(
            neighbourhood_name="é" * 101,
            pseudo_host_id="A" * 32,
            room_type="NULL",
            minimum_nights=0,
        ),
        make_stored_row(
            host_id=None,
            neighbourhood_id=None,
            room_type=None,
            review_scores_rating=Decimal("0.99"),
        ),
    ]
    shared_column_results = [
        ("listing_id", 3, 0, 0, True, True),
        ("room_type", 3, 1, 1, False, False),
        ("minimum_nights", 3, 0, 1, False, False),
        ("review_scores_rating", 3, 0, 1, False, False),
    ]
    expected = [
        *(
            (table, *result)
            for table in ("staged_listings", "listing_facts")
            for result in shared_column_results
        ),
        ("staged_listings", "host_id", 3, 1, 0, False, True),
        ("staged_listings", "neighbourhood_name", 3, 0, 1, False, False),
        ("listing_facts", "pseudo_host_id", 3, 0, 1, True, False),
        ("listing_facts", "neighbourhood_id", 3, 1, 0, True, False),
    ]
    assert_same_rows(
        run("check_stored_values", staged_listings=rows, listing_facts=rows), expected
    )


def test_check_functional_dependencies(run):
    host_neighbourhoods = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (2, "B"),
        (2, "b"),
        (3, None),
        (None, "A"),
    ]
    rows = [
        make_stored_row(host_id=host_id, neighbourhood_name=name, minimum_nights=None)
        for host_id, name in host_neighbourhoods
    ]
    report = {
        row[:2]: row[2:]
        for row in run("check_dependencies", staged_listings=rows).collect()
    }
    assert len(report) == 30
    assert report["host_id", "neighbourhood_name"] == (5, 2, 2, 2, False)
    assert report["neighbourhood_name", "host_id"] == (5, 3, 1, 1, False)
    assert report["listing_id", "host_id"] == (6, 6, 0, 0, True)
    assert report["room_type", "listing_id"] == (7, 1, 1, 6, False)
    assert report["host_id", "minimum_nights"] == (0, 0, 0, 0, True)


def test_listing_churn(run):
    expected = [
        (week(0), "A", 2, 2, 0, 0, 0, 0),
        (week(0), "B", 1, 1, 0, 0, 0, 0),
        (week(1), "A", 1, 1, 0, 0, 1, 1),
        (week(1), "B", 1, 0, 0, 1, 0, 1),
        (week(4), "A", 1, 0, 1, 0, 0, 1),
        (week(4), "B", 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(run("listing_churn", raw_listings=WEEKLY_SNAPSHOTS), expected)


def test_cohort_retention(run):
    expected = [
        (week(0), "short-term", week(0), 2, 2, 2, 100.0),
        (week(0), "short-term", week(1), 2, 1, 1, 50.0),
        (week(0), "short-term", week(4), 2, 2, 1, 100.0),
        (week(0), "long-term", week(0), 1, 1, 1, 100.0),
        (week(0), "long-term", week(1), 1, 0, 0, 0.0),
        (week(0), "long-term", week(4), 1, 0, 0, 0.0),
        (week(1), "short-term", week(1), 1, 1, 1, 100.0),
        (week(1), "short-term", week(4), 1, 0, 0, 0.0),
    ]
    assert_same_rows(run("cohort_retention", raw_listings=WEEKLY_SNAPSHOTS), expected)


def test_ranking_trend(run):
    expected = [
        (week(0), "A", 2, 1, 1.33333, 3.0, 1, None),
        (week(0), "B", 1, 1, 0.33333, 1.5, 2, None),
        (week(1), "A", 1, 1, 0.5, 2.25, 1, 1),
        (week(1), "B", 1, 1, 0.5, 2.25, 2, 2),
        (week(4), "C", 1, 1, 0.33333, 1.66667, 1, None),
        (week(4), "A", 1, 1, 0.33333, 1.5, 2, 1),
        (week(4), "B", 1, 1, 0.33333, 1.5, 3, 2),
    ]
    rows = [*WEEKLY_SNAPSHOTS, make_snapshot_row(5, 4, "C", review_scores_rating="5")]
    assert_same_rows(run("neighbourhood_ranking_trend", raw_listings=rows), expected)


def test_short_term_trend(run):
    # Week 0 is 28 days before week 4, so it falls just outside the rolling window for week 4's share.
    expected = [
        (week(0), "A", ENTIRE_HOME, 2, 2, 100.0, None, 100.0),
        (week(0), "B", ENTIRE_HOME, 1, 0, 0.0, None, 0.0),
        (week(1), "A", ENTIRE_HOME, 1, 1, 100.0, -1, 100.0),
        (week(1), "B", ENTIRE_HOME, 1, 1, 100.0, 1, 50.0),
        (week(4), "A", ENTIRE_HOME, 1, 1, 100.0, 0, 100.0),
        (week(4), "B", ENTIRE_HOME, 1, 0, 0.0, -1, 50.0),
    ]
    assert_same_rows(run("short_term_trend", raw_listings=WEEKLY_SNAPSHOTS), expected)


def test_stale_listings(run):
    fact_rows = facts(("a", 1, 1), minimum_nights=None) + facts(
        ("a", 1, 1), ("b", 1, 2), ("a", 2, 1)
    )
    raw_rows = [
        make_snapshot_row(1, 1, "A", 0),
        make_snapshot_row(1, 1, "A", 0),
        make_snapshot_row(None, 1, "A"),
        make_snapshot_row(3, 0, "A"),
    ]
    expected = [(1, 4, 3, 1, 75.0, 0.0), (2, 1, 1, 1, 100.0, None)]
    assert_same_rows(
        run("stale_listings", listing_facts=fact_rows, raw_listings=raw_rows), expected
    )


def test_host_concentration(run):
    fact_rows = facts(
        ("a", 1, 4), ("b", 1, 1), ("c", 1, 1), ("b", 2, 1), ("d", 2, 1), room_type=None
    )
    expected = [
        (1, 6, 3, 83.33333, 66.66667, 0.5, 0.33333),
        (2, 2, 2, 50.0, 50.0, 0.5, 0.0),
    ]
    assert_same_rows(run("host_concentration", listing_facts=fact_rows), expected)


def test_host_cap_impact(run):
    # Host a must delist two of four homes: at least one of three in neighbourhood 1, and possibly the one in 2.
    fact_rows = facts(("a", 1, 3), ("a", 2, 1), ("b", 1, 2)) + facts(
        ("b", 1, 5), minimum_nights=None
    )
    impact_df = run("host_cap_impact", {"caps": [2]}, listing_facts=fact_rows)
    assert_same_rows(impact_df, [(1, 2, 5, 1, 1, 2), (2, 2, 1, 1, 0, 1)])


def test_ranking_without_largest_hosts(run):
    fact_rows = facts(
        ("a", 1, 4),
        ("b", 1, 1),
        ("c", 2, 2),
        ("d", 2, 2),
        ("e", 3, 1),
        review_scores_rating=None,
    )
    expected = [
        (1, 1, 1.25, 4, 0.33333, 2),
        (2, 2, 0.8, 2, 1.33333, 1),
        (3, 3, 0.1, 1, 0.0, 3),
    ]
    assert_same_rows(
        run("ranking_without_largest_hosts", listing_facts=fact_rows), expected
    )
