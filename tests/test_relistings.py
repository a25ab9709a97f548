"""Tests for relisting detection. All dwellings and hosts are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from staymill.plans.history import match_relisted_listings, relisting_bias
from staymill.schema import RAW_LISTINGS
from tests.support.compare import assert_same_rows
from tests.support.tables import make_raw_row, read_rows, week


def make_listing_snapshots(
    listing: int, weeks, dwelling_id: int, **overrides
) -> list[dict]:
    attrs = {
        "host_id": dwelling_id,
        "title": f"Flat {dwelling_id}",
        "description": f"No. {dwelling_id}",
    }
    attrs |= {"price": "$9", **overrides}
    return [
        make_raw_row(id=listing, snapshot_date=week(week_no), **attrs)
        for week_no in weeks
    ]


def test_matches_listings_of_same_dwelling(spark, tables):
    long_text = "Quiet and bright. " * 5000
    scenarios = {
        "comes back twice": make_listing_snapshots(1, [0, 1], 1)
        + make_listing_snapshots(2, [3], 1)
        + make_listing_snapshots(3, [4, 20], 1, title=" FLAT 1"),
        "under another account": make_listing_snapshots(4, [0], 2)
        + make_listing_snapshots(5, [2, 20], 2, host_id=99),
        "last row has gaps": make_listing_snapshots(6, [0], 3)
        + make_listing_snapshots(6, [1], 3, host_id=None, price="")
        + make_listing_snapshots(7, [2, 20], 3),
        "exact beats near": make_listing_snapshots(8, [0], 4)
        + make_listing_snapshots(9, [1, 20], 4, price="$1")
        + make_listing_snapshots(10, [3, 20], 4),
        "two changes": make_listing_snapshots(11, [0], 5)
        + make_listing_snapshots(12, [2, 20], 5, price="$1", title="Loft"),
        "on offer together": make_listing_snapshots(13, [0, 2], 6)
        + make_listing_snapshots(14, [2, 20], 6),
        "only a pause": make_listing_snapshots(15, [0, 4, 20], 7)
        + make_listing_snapshots(16, [2, 20], 7),
        "long away": make_listing_snapshots(17, [0], 8)
        + make_listing_snapshots(18, [20], 8),
        "too little known": make_listing_snapshots(
            19, [0], 9, title=None, description=None
        )
        + make_listing_snapshots(20, [2, 20], 9, title=None, description=None),
        "texts differ at the very end": make_listing_snapshots(
            21, [0], 10, description=long_text + "A"
        )
        + make_listing_snapshots(22, [2, 20], 10, description=long_text + "B"),
    }
    data_dir = tables(raw_listings=sum(scenarios.values(), []))
    expected = [
        (1, 2, week(1), week(3), None, 14),
        (2, 3, week(3), week(4), None, 7),
        (4, 5, week(0), week(2), "host_id", 14),
        (6, 7, week(1), week(2), None, 7),
        (8, 10, week(0), week(3), None, 21),
        (21, 22, week(0), week(2), "description", 14),
    ]
    assert_same_rows(
        match_relisted_listings(spark, data_dir, most_days_away=56), expected
    )
    assert_same_rows(
        match_relisted_listings(spark, data_dir),
        [*expected, (17, 18, week(0), week(20), None, 140)],
    )


@pytest.mark.parametrize("size", [2_000, 60_000])
def test_similar_unrelated_listings_are_not_linked_at_any_scale(spark, tables, size):
    rng = Random(0)

    def sample_common_attrs() -> dict:
        cardinalities = {
            "title": 300,
            "description": 40,
            "price": 30,
            "neighbourhood_cleansed": 10,
        }
        return {
            attr: f"{attr} {rng.randrange(cardinality)}"
            for attr, cardinality in cardinalities.items()
        }

    rows = [
        row
        for key in range(1, size)
        for row in make_listing_snapshots(
            key, [key % 2 * 2], key, **sample_common_attrs()
        )
    ]
    edits = [
        {"price": "$1"},
        {"title": "Renamed"},
        {"description": "Redone"},
        {"room_type": "Hotel room"},
    ]
    relisted_ids = range(size, size + 50)
    for key in relisted_ids:
        attrs = sample_common_attrs()
        edit = edits[key % 4]
        if key % 5 == 0:
            attrs["description"], edit = f"In its owner's words, no. {key}", {
                "host_id": -key
            }
        rows += make_listing_snapshots(key, [0], key, **attrs) + make_listing_snapshots(
            -key, [2], key, **attrs | edit
        )

    links = {
        link[:2]
        for link in match_relisted_listings(spark, tables(raw_listings=rows)).collect()
    }
    assert links >= {(key, -key) for key in relisted_ids}
    assert len(links) <= len(relisted_ids) + 2


@pytest.mark.parametrize("size", [4_000, 40_000])
def test_host_changes_with_common_descriptions_are_detected_at_any_scale(
    spark, tables, size
):
    rng = Random(0)
    cardinalities = {
        "title": 300,
        "description": 100,
        "price": 30,
        "neighbourhood_cleansed": 10,
    }
    rows, expected_links = [], set()
    for key in range(1, size):
        attrs = {
            attr: f"{attr} {rng.randrange(cardinality)}"
            for attr, cardinality in cardinalities.items()
        }
        week_no = rng.randrange(8)
        rows += make_listing_snapshots(key, [week_no], key, **attrs)
        if key % 50 == 0 and week_no < 6:
            rows += make_listing_snapshots(
                -key, [week_no + 2], key, **attrs, host_id=-key
            )
            expected_links.add((key, -key))

    links = {
        link[:2]
        for link in match_relisted_listings(spark, tables(raw_listings=rows)).collect()
    }
    assert len(links & expected_links) >= 0.99 * len(expected_links)
    assert len(links - expected_links) <= 0.05 * len(links)


def test_low_confidence_matches_are_scored_and_do_not_displace_links(spark, tables):
    similar_rows = [
        row
        for key in range(1, 41)
        for row in make_listing_snapshots(key, [key % 2 * 2], 0, host_id=key)
    ]
    new_room_type_rows = make_listing_snapshots(
        41, [3], 0, host_id=2, room_type="Hotel room"
    )
    null_description_rows = make_listing_snapshots(
        50, [0], 50, description=None
    ) + make_listing_snapshots(51, [2], 50, description=None, host_id=99)
    null_host_rows = make_listing_snapshots(
        60, [0], 60, host_id=None
    ) + make_listing_snapshots(61, [2], 60, host_id=None)
    data_dir = tables(
        raw_listings=similar_rows
        + new_room_type_rows
        + null_description_rows
        + null_host_rows
    )
    matches = match_relisted_listings(spark, data_dir, with_doubtful=True).collect()
    links = [
        (*match[:2], match.changed_trait, match.false_share)
        for match in matches
        if match.linked
    ]
    assert sorted(links) == [
        (2, 41, "room_type", 0),
        (50, 51, "host_id", 0),
        (60, 61, None, 0),
    ]
    low_confidence_matches = [match for match in matches if not match.linked]
    assert sorted(
        match.vanished_listing_id for match in low_confidence_matches
    ) == list(range(4, 41, 2))
    assert {match.false_share for match in low_confidence_matches} == {1}


def test_identical_listings_are_matched_one_to_one(spark, tables):
    delisted_rows = [
        row
        for listing_id in range(3000)
        for row in make_listing_snapshots(listing_id, {0, listing_id % 2}, 1)
    ]
    new_rows = [
        row
        for listing_id in range(5000, 7500)
        for row in make_listing_snapshots(listing_id, [2], 1)
    ]
    links = match_relisted_listings(
        spark, tables(raw_listings=delisted_rows + new_rows)
    ).collect()
    assert sorted(link.new_listing_id for link in links) == list(range(5000, 7500))
    assert len({link.vanished_listing_id for link in links}) == 2500


def test_relisting_bias_counts_each_dwelling_once_in_its_latest_state(spark, tables):
    scenarios = {
        "three ids, one unrated": make_listing_snapshots(1, [0], 1, minimum_nights="30")
        + make_listing_snapshots(2, [1], 1, review_scores_rating=None)
        + make_listing_snapshots(3, [2, 3], 1),
        "the new id is unrated": make_listing_snapshots(4, [0], 2)
        + make_listing_snapshots(5, [2, 3], 2, review_scores_rating="N/A"),
        "never relisted": make_listing_snapshots(6, [0, 3], 3, minimum_nights="30"),
        "redrawn border": make_listing_snapshots(
            7, [0], 4, neighbourhood_cleansed="Hill"
        )
        + make_listing_snapshots(8, [3], 4),
        "no id": make_listing_snapshots(None, [0], 5),
    }
    bias_df = relisting_bias(spark, tables(raw_listings=sum(scenarios.values(), [])))
    expected = [
        ("Harbour", 5, 4, 1.25, 1.0, 60.0, 75.0),
        ("Hill", 1, 0, 1.0, None, 100.0, None),
    ]
    assert_same_rows(bias_df, expected)


def test_injected_relistings_are_detected(spark, medium_dir, tables):
    """Simulate relistings by dropping one week from long-lived listings and giving later rows a new ID."""
    histories = defaultdict(list)
    for row in read_rows(medium_dir, RAW_LISTINGS):
        histories[row["id"]].append(row)
    dates = sorted(
        {row["snapshot_date"] for rows in histories.values() for row in rows}
    )
    full_history_ids = [
        key
        for key, rows in histories.items()
        if key and {r["snapshot_date"] for r in rows} == set(dates)
    ]
    rng = Random(0)
    relisted_ids = set(rng.sample(sorted(full_history_ids), 300))
    for listing_id in relisted_ids:
        gap_date = rng.choice(dates[1:-1])
        before = [
            row for row in histories[listing_id] if row["snapshot_date"] < gap_date
        ]
        after = [
            row for row in histories[listing_id] if row["snapshot_date"] > gap_date
        ]
        histories[listing_id] = before + [row | {"id": -listing_id} for row in after]

    data_dir = tables(raw_listings=[row for rows in histories.values() for row in rows])
    links = (
        match_relisted_listings(spark, data_dir)
        .select("vanished_listing_id", "new_listing_id")
        .collect()
    )
    is_correct = [
        old_id == -new_id
        for old_id, new_id in links
        if old_id in relisted_ids or -new_id in relisted_ids
    ]
    assert sum(is_correct) >= 0.97 * len(relisted_ids)
    assert sum(is_correct) >= 0.99 * len(is_correct)
