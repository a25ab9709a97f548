from pathlib import Path
from urllib.parse import urlparse

import pytest

from staymill.plans.loads import create_warehouse_tables
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_FACTS,
    PSEUDO_HOSTS,
    REAL_HOSTS,
    STAR_TABLES,
)
from staymill.sources.scratch import materialise, scratch_folder, temporary_results
from staymill.sources.tables import open_warehouse, read_table
from staymill.sources.warehouse import ConcurrentUpdateError, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.tables import to_dataframe


def hosts(spark, *host_ids: int):
    return to_dataframe(
        spark, REAL_HOSTS, ({"host_id": host_id} for host_id in host_ids)
    )


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_draft_changes_are_invisible_to_readers_until_published(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.save(REAL_HOSTS, hosts(spark, 1))
    initial_version = warehouse.current()

    draft = warehouse.draft()
    draft.append(REAL_HOSTS, hosts(spark, 2))
    draft.replace(
        PSEUDO_HOSTS, to_dataframe(spark, PSEUDO_HOSTS, [{"pseudo_host_id": "p"}])
    )
    assert_same_rows(draft.read_added(REAL_HOSTS), [(2,)])
    assert_same_rows(read_table(spark, warehouse_dir, REAL_HOSTS), [(1,)])
    assert not warehouse.current().holds(PSEUDO_HOSTS)

    draft.publish()
    assert_same_rows(read_table(spark, warehouse_dir, REAL_HOSTS), [(1,), (2,)])
    assert_same_rows(read_table(spark, warehouse_dir, PSEUDO_HOSTS), [("p",)])
    assert_same_rows(initial_version.read(REAL_HOSTS), [(1,)])


def test_second_concurrent_publish_is_rejected(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.replace(REAL_HOSTS, hosts(spark, 1))
    second_draft.replace(REAL_HOSTS, hosts(spark, 2))
    first_draft.publish()
    with pytest.raises(ConcurrentUpdateError):
        second_draft.publish()
    assert_same_rows(warehouse.current().read(REAL_HOSTS), [(1,)])
    assert warehouse.superseded_folders() == second_draft.paths(REAL_HOSTS)


def test_setup_creates_only_missing_tables(spark, awkward_dir, warehouse_dir):
    schema_report = create_warehouse_tables(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    ).collect()
    published = Warehouse(spark, warehouse_dir).current()

    assert len(schema_report) == 12
    assert (
        "host_mappings",
        "host_id",
        2,
        "bigint",
        False,
        True,
        False,
        None,
        47,
    ) in schema_report
    assert (
        "listing_facts",
        "listing_id",
        1,
        "bigint",
        True,
        True,
        True,
        None,
        0,
    ) in schema_report
    assert (
        "listing_facts",
        "pseudo_host_id",
        2,
        "string",
        False,
        False,
        True,
        "pseudo_hosts",
        0,
    ) in schema_report
    for table in STAR_TABLES:
        assert dict(spark.read.parquet(*published.paths(table)).dtypes) == table.columns
    assert_same_rows(
        published.read(HOST_MAPPINGS), read_table(spark, awkward_dir, HOST_MAPPINGS)
    )
    assert "/restricted/" in published.paths(REAL_HOSTS)[0]
    assert "/shared/" in published.paths(LISTING_FACTS)[0]

    assert_same_rows(
        create_warehouse_tables(spark, awkward_dir, warehouse_dir=warehouse_dir),
        schema_report,
    )
    assert Warehouse(spark, warehouse_dir).current().number == published.number


def test_only_temporary_results_are_deleted(spark):
    retained_df = materialise(spark.range(3))
    with temporary_results(spark):
        temp_file = local(materialise(spark.range(3)).inputFiles()[0])
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    scratch_dir = local(scratch_folder(spark))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.is_relative_to(local(checkpoint_dir))


def test_partition_overwrite_preserves_other_partitions_in_external_files(
    spark, awkward_dir, warehouse_dir
):
    draft = open_warehouse(spark, warehouse_dir, awkward_dir, LISTING_FACTS).draft()
    unaffected_rows = draft.read(LISTING_FACTS, range(2, 8)).collect()
    assert 0 < len(unaffected_rows) < draft.read(LISTING_FACTS).count()
    draft.replace(LISTING_FACTS, to_dataframe(spark, LISTING_FACTS, []), [0, 1])
    assert_same_rows(draft.publish().read(LISTING_FACTS), unaffected_rows)
