"""Test that jobs sharing a warehouse preserve its integrity and keep host IDs in its restricted area."""

import pytest

from staymill.catalog import JOBS
from staymill.quality.constraints import find_violations
from staymill.schema import HOST_MAPPINGS, NEIGHBOURHOODS, WAREHOUSE_TABLES
from staymill.sources import storage
from staymill.sources.tables import open_warehouse
from staymill.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, bag
from tests.support.tables import make_raw_row, make_stored_row


def test_sequential_write_jobs_add_no_violations_and_reuse_no_ids(
    spark, awkward_dir, warehouse_dir
):
    warehouse = open_warehouse(spark, warehouse_dir, awkward_dir, *WAREHOUSE_TABLES)
    initial_version = warehouse.current()
    violations = bag(find_violations(initial_version))
    for name in (
        "stream_pseudonymise",
        "register_neighbourhoods",
        "load_warehouse",
        "repair_references",
    ):
        JOBS[name](spark, awkward_dir, warehouse_dir=warehouse_dir)
        previous_violations = violations
        violations = bag(find_violations(warehouse.current()))
        assert violations <= previous_violations, name
    assert not violations
    for table in (HOST_MAPPINGS, NEIGHBOURHOODS):
        assert bag(initial_version.read(table)) < bag(warehouse.current().read(table))


def test_new_neighbourhood_does_not_reuse_orphaned_id(spark, tables):
    data_dir = tables(
        neighbourhoods=[make_stored_row()],
        listing_facts=[make_stored_row(neighbourhood_id=2)],
        raw_listings=[make_raw_row(neighbourhood_cleansed="Hill")],
    )
    neighbourhoods_df = JOBS["register_neighbourhoods"](spark, data_dir).select(
        "neighbourhood_name", "neighbourhood_id"
    )
    assert_same_rows(neighbourhoods_df, [("Harbour", 1), ("Hill", 3)])


@pytest.mark.parametrize(
    "name",
    [
        "extract_snapshot_files",
        "upsert_staging",
        "merge_delete_missing",
        "host_transfer_networks",
    ],
)
def test_results_with_host_ids_are_stored_in_restricted_area(
    spark, awkward_dir, warehouse_dir, name
):
    scratch_glob = f"{spark.conf.get('spark.checkpoint.dir')}/restricted/*/*"
    scratch_before = storage.matches(spark, scratch_glob)
    files = JOBS[name](spark, awkward_dir, warehouse_dir=warehouse_dir).inputFiles()
    assert files and all(f"{warehouse_dir}/restricted/" in path for path in files)
    assert (
        storage.matches(spark, scratch_glob) == scratch_before
        and Warehouse(spark, warehouse_dir).current().number
    )


def test_both_jobs_write_identical_reports_that_survive_a_failed_publish(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(
        raw_listings=[make_raw_row()],
        listing_facts=[make_stored_row()],
        neighbourhoods=[make_stored_row()],
    )

    def read_reports(subdir: str) -> dict[str, str]:
        return {
            path.name: path.read_text() for path in (tmp_path / subdir).glob("*.csv")
        }

    for name in ("publish_reports", "raw_to_stay_share"):
        JOBS[name](spark, data_dir, output_dir=str(tmp_path / name))
    assert len(read_reports("publish_reports")) == 4

    allowed_copy_calls = iter([storage.copy_file] * 2)
    monkeypatch.setattr(
        storage, "copy_file", lambda *args: next(allowed_copy_calls)(*args)
    )
    with pytest.raises(StopIteration):
        JOBS["publish_reports"](
            spark, tables(), output_dir=str(tmp_path / "publish_reports")
        )
    assert read_reports("publish_reports") == read_reports("raw_to_stay_share")
