"""Jobs that create, load and export the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.analysis.reports import build_reports, write_reports
from staymill.functions.numbers import decimals_as_doubles
from staymill.loading.export import read_export, write_export
from staymill.loading.files import find_files, load_files
from staymill.loading.merge import create_tables
from staymill.loading.rows import LOAD_LOG, load_rows, write_loads
from staymill.operators.resolving import RESOLUTION_TABLES, resolve_facts
from staymill.quality.layout import describe_tables
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_DETAILS,
    LISTING_FACTS,
    NEIGHBOURHOODS,
    RAW_LISTINGS,
    STAGED_LISTINGS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from staymill.sources.tables import open_warehouse, read_table, read_tables
from staymill.sources.warehouse import Warehouse


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the five star schema tables if they do not exist, and describe them.

    Surrogate keys and pseudonyms cannot be recomputed, so `neighbourhoods` and `host_mappings` are
    seeded from `data_dir` when available. The other tables stay empty until the first job that needs
    them populates or seeds them. Existing tables are left unchanged, so the job is idempotent.
    """
    draft = open_warehouse(
        spark, warehouse_dir, data_dir, NEIGHBOURHOODS, HOST_MAPPINGS
    ).draft()
    create_tables(draft, STAR_TABLES)
    return describe_tables(draft.publish(), STAR_TABLES)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Atomically merge the pending loads of `raw_listings` into all six tables.

    Returns the facts with their real host ids and neighbourhood names. Previously merged loads are
    skipped. Malformed rows are written to `quarantined_rows`; with `strict`, any malformed row fails
    the run. See `staymill.loading.merge` for the merge rules.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, *WAREHOUSE_TABLES)
    published = load_rows(
        warehouse, read_table(spark, data_dir, RAW_LISTINGS), rules, strict
    )
    return decimals_as_doubles(resolve_facts(*map(published.read, RESOLUTION_TABLES)))


def weekly_etl_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Load new gzip CSV snapshots into the warehouse. This is the entry point for scheduled runs.

    `data_dir` contains `*.gz` files or the table `snapshot_files`. An invalid file is rejected in full,
    with the reason recorded in `file_log`. Returns the facts with their original and current host ids.
    """
    draft = Warehouse(spark, warehouse_dir).draft()
    load_files(draft, find_files(draft, data_dir), rules)
    published = draft.publish()
    facts = resolve_facts(*map(published.read, RESOLUTION_TABLES)).withColumnRenamed(
        "host_id", "fact_host_id"
    )
    staged = published.read(STAGED_LISTINGS).selectExpr(
        "listing_id", "host_id as staged_host_id"
    )
    columns = ("listing_id", "fact_host_id", "staged_host_id", *LISTING_DETAILS)
    return decimals_as_doubles(facts.join(staged, "listing_id").select(*columns))


def resume_interrupted_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate failure recovery by interrupting a run before its last load is published, then rerunning it.

    Returns the load log, which matches that of an uninterrupted run. To recover from a real failure,
    just rerun `load_warehouse`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    last_load_no = raw.agg(F.max("load_no")).first()[0]
    load_rows(warehouse, raw.filter(F.col("load_no") < last_load_no), rules)

    unpublished_draft = warehouse.draft()
    write_loads(unpublished_draft, raw, rules)

    return load_rows(warehouse, raw, rules).read(LOAD_LOG)


def raw_to_stay_share(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the pipeline end to end: create a warehouse, load `raw_listings` and write the four reports.

    Returns the stay shares and ranks of the top ten neighbourhoods. Ties are broken by name, so that
    the result does not depend on the surrogate keys generated by this run.
    """
    published = load_rows(
        Warehouse(spark, warehouse_dir),
        read_table(spark, data_dir, RAW_LISTINGS),
        rules,
    )
    facts = published.read(LISTING_FACTS)
    neighbourhoods = published.read(NEIGHBOURHOODS)
    reports = build_reports(facts, neighbourhoods, tie_break="neighbourhood_name")
    written_reports = write_reports(reports, output_dir, with_places=False)
    ranks = reports["top_neighbourhoods"].select("neighbourhood_id", "place")
    shares = ranks.join(written_reports["stay_share"], "neighbourhood_id")
    return decimals_as_doubles(shares.drop("neighbourhood_id"))


def export_for_database(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export a consistent version of the six tables as CSV, with a script to create and load them in a database.

    Rows that would violate a constraint are quarantined with the reason. Returns every row as read back
    from the files. Does not connect to a database; see `staymill.loading.export` for the layout.
    """
    tables = dict(
        zip(WAREHOUSE_TABLES, read_tables(spark, data_dir, *WAREHOUSE_TABLES))
    )
    export_rows = read_export(write_export(tables, Warehouse(spark, output_dir)))
    key_columns = ("listing_id", "host_id", "pseudo_host_id", "neighbourhood_id")
    return decimals_as_doubles(
        export_rows.select(
            "table_name", "row_key", "outcome", *key_columns, *LISTING_DETAILS
        )
    )
