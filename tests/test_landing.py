"""Tests for landing snapshot files. All files are synthetic, and some are deliberately corrupted."""

import pytest

from staymill.loading.landing import LANDED_FILES, MALFORMED_IDS
from staymill.plans.delivery_checks import reject_report
from staymill.plans.history import snapshot_changes
from staymill.plans.intake import land_snapshot_files
from staymill.schema import CORE_FIELDS, RAW_LISTINGS, SNAPSHOT_FILES
from staymill.sources.warehouse import Warehouse
from staymill.streaming.jobs import stream_clean_listings
from tests.support.compare import assert_same_rows, bag
from tests.support.files import write_snapshot_files, make_file_rows, to_gzip_csv
from tests.support.plain_load import parse_snapshot_file
from tests.support.tables import NOON, make_raw_row, read_rows, week


def test_lands_all_records_from_readable_files(spark, tables, warehouse_dir):
    dirty = [
        make_raw_row(id=" 7.0", title=' A "loft",\nhigh up', price=""),
        make_raw_row(id="1.5", host_id="N/A", title="N/A"),
    ]
    files = make_file_rows(
        to_gzip_csv([]),
        to_gzip_csv([make_raw_row()])[:-4],
        to_gzip_csv(dirty, ["title", *CORE_FIELDS, "price"]),
    )
    landed_df = land_snapshot_files(
        spark, tables(snapshot_files=files), warehouse_dir=warehouse_dir
    )
    expected = [
        (3, 1, 2, 7, 1, ' A "loft",\nhigh up', None, None),
        (3, 2, 2, None, None, "N/A", None, None),
    ]
    columns = (
        "file_id",
        "record_no",
        "load_no",
        "id",
        "host_id",
        "title",
        "description",
        "price",
    )
    assert_same_rows(landed_df.select(*columns), expected)

    published = Warehouse(spark, warehouse_dir).current()
    assert (
        dict(spark.read.parquet(*published.paths(RAW_LISTINGS)).dtypes)
        == RAW_LISTINGS.columns
    )
    assert_same_rows(published.read(MALFORMED_IDS).drop("line_id"), [(2, "1.5", "N/A")])
    log_df = published.read(LANDED_FILES).select("file_id", "load_no", "status")
    assert_same_rows(log_df, [(1, 1, None), (2, None, "corrupt"), (3, 2, None)])


def test_lands_each_file_once_across_runs(spark, medium_dir, tables, warehouse_dir):
    files = sorted(
        read_rows(medium_dir, SNAPSHOT_FILES), key=lambda file: file["file_id"]
    )
    first_df, second_df, third_df = (
        land_snapshot_files(
            spark, tables(snapshot_files=batch), warehouse_dir=warehouse_dir
        )
        for batch in (files[:30], files, files)
    )
    assert bag(first_df) < bag(second_df) == bag(third_df)
    assert second_df.select("line_id").distinct().count() == second_df.count()

    parsed_files = ((file, parse_snapshot_file(file["gz_bytes"])[1]) for file in files)
    readable_files = [
        (file, records) for file, records in parsed_files if records is not None
    ]
    expected = [
        (
            file["file_id"],
            record_no,
            load_no,
            file["snapshot_date"],
            *list(record.values())[2:],
        )
        for load_no, (file, records) in enumerate(readable_files, start=1)
        for record_no, record in enumerate(records, start=1)
    ]
    columns = (
        "file_id",
        "record_no",
        "load_no",
        "snapshot_date",
        *list(CORE_FIELDS)[2:],
    )
    assert_same_rows(third_df.select(*columns), expected)


def test_landed_files_feed_checks_history_and_streaming_end_to_end(
    spark, tmp_path, warehouse_dir
):
    files = make_file_rows(
        to_gzip_csv([make_raw_row(id=1), make_raw_row(id=2, minimum_nights=0)]),
        to_gzip_csv([make_raw_row(id=3)]),
    )
    files[0]["file_name"] = f"{week(0)}/listings.csv.gz"
    for count in (1, 2):
        land_snapshot_files(
            spark,
            write_snapshot_files(tmp_path / "in", files[:count]),
            warehouse_dir=warehouse_dir,
        )
        assert (
            stream_clean_listings(
                spark, warehouse_dir, warehouse_dir=warehouse_dir
            ).count()
            == count
        )

    rejects_df = reject_report(spark, warehouse_dir).select(
        "load_no", "zero_nights", "kept"
    )
    assert_same_rows(rejects_df, [(1, 1, 1), (2, 0, 1)])
    changes_df = snapshot_changes(spark, warehouse_dir).filter(
        f"snapshot_date = '{NOON.date()}'"
    )
    assert_same_rows(
        changes_df.select("listing_id", "change_type"), [(1, "removed"), (3, "added")]
    )
    with pytest.raises(ValueError, match="start it after each landing"):
        stream_clean_listings(spark, warehouse_dir, poll_seconds=1)
