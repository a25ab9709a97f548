"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from staymill.analysis import measures
from staymill.catalog import JOBS
from staymill.operators.backlog import find_pending_rows
from staymill.schema import LISTING_FACTS, NEIGHBOURHOODS, SNAPSHOT_FILES
from staymill.sources.tables import read_table, read_tables
from tests.support.awkward import NO_VALID_ROWS_DATE, DATES
from tests.support.compare import assert_same_rows, get_executed_plan


@pytest.fixture
def plan(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_executed_plan(JOBS[name](spark, small_dir))


def extract_scan_details(plan_text: str, field: str) -> str:
    return " ".join(
        re.findall(rf"{field}: (\[.*?\], ReadSchema|struct<.*?>)", plan_text)
    )


def test_both_measures_use_single_scan(spark, small_dir):
    facts_df, neighbourhoods_df = read_tables(
        spark, small_dir, LISTING_FACTS, NEIGHBOURHOODS
    )
    top_df = measures.top_neighbourhoods(
        measures.neighbourhood_measures(facts_df), neighbourhoods_df
    )
    assert (
        len(re.findall(r"FileScan parquet \[pseudo_host_id", get_executed_plan(top_df)))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["snapshot_changes", "reject_report", "late_loads", "preview_new_keys"]
)
def test_free_text_columns_are_pruned(plan, name):
    read_schema = extract_scan_details(plan(name), "ReadSchema")
    assert "minimum_nights" in read_schema
    assert not re.search("title|description|host_name|price", read_schema)


@pytest.mark.parametrize(
    ("name", "pushed_filter"),
    [
        ("stay_share_listed_ids", "In(neighbourhood_id"),
        ("top_hosts_per_neighbourhood", "LessThan(minimum_nights,30)"),
        ("stay_threshold_curve", "EqualTo(room_type,Entire home/apt)"),
        ("snapshot_changes", "In(room_type"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed_filter):
    assert pushed_filter in extract_scan_details(plan(name), "PushedFilters")


def test_pending_rows_use_filter_pushdown_instead_of_join(spark, small_dir):
    files_df = read_table(spark, small_dir, SNAPSHOT_FILES)
    max_id = max(row.file_id for row in files_df.select("file_id").collect())
    pending_df, first_pending_id = find_pending_rows(
        files_df, files_df.filter(f"file_id < {max_id}"), "file_id"
    )
    assert (first_pending_id, pending_df.count()) == (max_id, 1)
    assert f"GreaterThanOrEqual(file_id,{max_id})" in extract_scan_details(
        get_executed_plan(pending_df), "PushedFilters"
    )
    assert "Join" not in get_executed_plan(pending_df)


@pytest.mark.parametrize("name", ["reject_report", "profile_raw_columns"])
def test_from_load_filter_is_pushed_down(spark, awkward_dir, name):
    recent_df = JOBS[name](spark, awkward_dir, from_load=10)
    assert "GreaterThanOrEqual(load_no,10)" in extract_scan_details(
        get_executed_plan(recent_df), "PushedFilters"
    )
    assert_same_rows(
        recent_df,
        (row for row in JOBS[name](spark, awkward_dir).collect() if row.load_no >= 10),
    )


def test_latest_changes_scan_only_latest_snapshots(spark, awkward_dir):
    recent_df = JOBS["snapshot_changes"](spark, awkward_dir, latest=2)
    assert (
        f"GreaterThanOrEqual(snapshot_date,{NO_VALID_ROWS_DATE})"
        in get_executed_plan(recent_df)
    )
    all_changes = JOBS["snapshot_changes"](spark, awkward_dir).collect()
    assert_same_rows(
        recent_df, (row for row in all_changes if row.snapshot_date in DATES[-2:])
    )


def test_change_feed_parses_and_shuffles_each_row_once(plan):
    plan_text = plan("snapshot_changes")
    assert (plan_text.count("RLIKE"), plan_text.count("Exchange")) == (2, 1)


@pytest.mark.parametrize(
    "name",
    ["top_hosts_per_neighbourhood", "inspection_sample", "reidentification_risk"],
)
def test_window_group_limit_applies_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))
