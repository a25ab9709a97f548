import pytest
from pyspark.errors import AnalysisException

from staymill.loading.files import EXTRACTED_BACKUP
from staymill.plans.loads import create_warehouse_tables
from staymill.plans.upkeep import compact_tables, run_sql, superseded_folders
from staymill.schema import NEIGHBOURHOODS, REAL_HOSTS
from staymill.sources.literals import literal_rows
from staymill.sources.tables import register_views
from staymill.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.tables import make_raw_row, to_dataframe


@pytest.fixture
def session(spark):
    """Return a Spark session whose temporary views are isolated from other tests."""
    return spark.newSession()


def test_sql_reads_requested_version(session, warehouse_dir):
    for name in ("Harbour", "Hill"):
        df = to_dataframe(session, NEIGHBOURHOODS, [{"neighbourhood_name": name}])
        Warehouse(session, warehouse_dir).save(NEIGHBOURHOODS, df)
    statement = "select neighbourhood_name from neighbourhoods"
    assert_same_rows(run_sql(session, warehouse_dir, statement=statement), [("Hill",)])
    assert_same_rows(
        run_sql(session, warehouse_dir, statement=statement, version=1), [("Harbour",)]
    )


def test_restricted_tables_are_registered_as_views_only_on_request(
    session, awkward_dir
):
    assert register_views(session, awkward_dir) == [
        "neighbourhoods",
        "pseudo_hosts",
        "listing_facts",
    ]
    statement = "select count(*) from host_mappings"
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(session, awkward_dir, statement=statement)
    assert_same_rows(
        run_sql(session, awkward_dir, statement=statement, with_restricted=True),
        [(47,)],
    )


def test_compaction_merges_folders_and_preserves_rows(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    draft = warehouse.draft()
    record = make_raw_row(
        file_id=1, record_no=1, neighbourhood_cleansed='The "Steps",\neast'
    )
    for host_id in range(3):
        draft.append(
            REAL_HOSTS, to_dataframe(spark, REAL_HOSTS, [{"host_id": host_id}])
        )
        draft.append(EXTRACTED_BACKUP, literal_rows(spark, [record]))
    draft.append(NEIGHBOURHOODS, to_dataframe(spark, NEIGHBOURHOODS, [{}]))
    before = draft.publish()

    report_df = compact_tables(spark, warehouse_dir, least_folders=3)
    assert_same_rows(report_df, [("real_hosts", 3), ("extracted_backup", 3)])
    after = warehouse.current()
    for table in (REAL_HOSTS, EXTRACTED_BACKUP, NEIGHBOURHOODS):
        assert len(after.paths(table)) == 1
        assert_same_rows(after.read(table), before.read(table))
    superseded_paths = before.paths(REAL_HOSTS) + before.paths(EXTRACTED_BACKUP)
    assert_same_rows(superseded_folders(spark, warehouse_dir), zip(superseded_paths))

    assert compact_tables(spark, warehouse_dir, least_folders=3).isEmpty()
    assert warehouse.current().number == after.number


def test_compaction_copies_external_files_into_warehouse(
    spark, awkward_dir, warehouse_dir
):
    schema_report_df = create_warehouse_tables(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    )
    compact_tables(spark, warehouse_dir, least_folders=1)
    after = Warehouse(spark, warehouse_dir).current()
    for table in after.definitions().values():
        assert all(path.startswith(after.root) for path in after.paths(table))
    assert_same_rows(
        create_warehouse_tables(spark, awkward_dir, warehouse_dir=warehouse_dir),
        schema_report_df,
    )
