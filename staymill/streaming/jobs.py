"""Entry points for the streaming jobs.

Each job processes the files added to `data_dir` since its last run against the same `warehouse_dir`,
at most `files_per_batch` per micro-batch, and returns its result table. If `poll_seconds` is set, the
job keeps running. Results are independent of arrival order, batch size and restarts, and late rows
are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staymill.functions.numbers import decimals_as_doubles
from staymill.loading.files import FILE_LOG, load_files, assign_file_ids
from staymill.loading.merge import LISTING_LOADS
from staymill.operators.resolving import RESOLUTION_TABLES, resolve_facts
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import (
    HOST_TABLES,
    NEIGHBOURHOODS,
    RAW_LISTINGS,
    SNAPSHOT_FILES,
    STAGED_LISTINGS,
)
from staymill.sources.snapshot_files import stream_folder
from staymill.sources.tables import has_table, open_warehouse, stream_table
from staymill.sources.warehouse import Draft, Warehouse
from staymill.streaming import alerts, monitoring, observations, pseudonyms, shares
from staymill.streaming.runner import run_stream


def _stream_raw_listings(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None,
    poll_seconds: int | None,
) -> DataFrame:
    return stream_table(
        spark, data_dir, RAW_LISTINGS, files_per_batch, polling=poll_seconds is not None
    )


def _load_downloads(draft: Draft, downloads: DataFrame, rules: CleaningRules) -> None:
    load_files(draft, assign_file_ids(draft.read(FILE_LOG), downloads), rules)


def stream_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest gzip CSV snapshots as they arrive, with the same result as `weekly_etl_run`.

    Returns each fact with its first host, its latest source file and its source file count.
    """
    if has_table(spark, data_dir, SNAPSHOT_FILES):
        files_df = stream_table(spark, data_dir, SNAPSHOT_FILES, files_per_batch)
        load_fn = load_files
    else:
        files_df = stream_folder(spark, data_dir, files_per_batch)
        load_fn = _load_downloads
    warehouse = Warehouse(spark, warehouse_dir)
    version = run_stream(
        warehouse,
        "snapshot_files",
        files_df,
        partial(load_fn, rules=rules),
        poll_seconds,
    )

    facts_df = resolve_facts(*map(version.read, RESOLUTION_TABLES)).withColumnRenamed(
        "host_id", "fact_host_id"
    )
    lineage_df = version.read(LISTING_LOADS).selectExpr(
        "listing_id", "last_load_no as last_file_id", "load_count as file_count"
    )
    return decimals_as_doubles(facts_df.join(lineage_df, "listing_id"))


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean incoming rows and append deduplicated observations, however late a duplicate arrives.

    Malformed rows go to `quarantined_rows`.
    """
    table = observations.OBSERVATIONS
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = observations.validate_rows(
        _stream_raw_listings(spark, data_dir, files_per_batch, poll_seconds), rules
    )
    version = run_stream(
        warehouse,
        table.name,
        validated_df,
        observations.append_observations,
        poll_seconds,
    )
    return decimals_as_doubles(version.read(table))


def stream_stay_share(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain short-term and long-term stay shares by neighbourhood and room type.

    Each listing is counted once, using its latest available snapshot state, and never expires.
    """
    table = shares.STAY_SHARES
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _stream_raw_listings(spark, data_dir, files_per_batch, poll_seconds)
    updates_df = shares.build_group_updates(raw_df, night_limit, rules)
    version = run_stream(
        warehouse, table.name, updates_df, shares.update_shares, poll_seconds
    )
    return decimals_as_doubles(version.read(table))


def stream_load_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Monitor the weekly volume, validity and lateness of incoming rows.

    Weeks start on Monday in UTC. A row is late if it arrives more than seven days after its snapshot.
    """
    table = monitoring.WEEKLY_QUALITY
    warehouse = Warehouse(spark, warehouse_dir)
    metrics_df = monitoring.weekly_quality(
        _stream_raw_listings(spark, data_dir, files_per_batch, poll_seconds), rules
    )
    options = {"output_mode": "complete", "settings": monitoring.STREAM_SETTINGS}
    version = run_stream(
        warehouse,
        table.name,
        metrics_df,
        monitoring.replace_quality,
        poll_seconds,
        **options,
    )
    return version.read(table)


def stream_pseudonymise(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Emit valid rows without host identifiers, assigning persistent random pseudonyms to new hosts.

    `known_host` indicates whether the host already had a pseudonym when it first appeared in the stream.
    """
    table = pseudonyms.PSEUDONYMISED_ROWS
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, *HOST_TABLES, NEIGHBOURHOODS
    )
    valid_df = pseudonyms.get_valid_rows_with_line_id(
        _stream_raw_listings(spark, data_dir, files_per_batch, poll_seconds), rules
    )
    version = run_stream(
        warehouse, table.name, valid_df, pseudonyms.append_pseudonymised, poll_seconds
    )
    return decimals_as_doubles(version.read(table))


def stream_conversion_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Alert when an entire home converts from long-term to short-term rental; late rows correct alerts.

    A listing's first state is compared with its staged row from before the stream first ran.
    """
    table = alerts.CONVERSION_ALERTS
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, STAGED_LISTINGS)
    current = warehouse.current()
    if not current.holds(alerts.STARTING_NIGHTS):
        warehouse.save(alerts.STARTING_NIGHTS, current.read(STAGED_LISTINGS))
    updates_df = alerts.build_state_updates(
        _stream_raw_listings(spark, data_dir, files_per_batch, poll_seconds), rules
    )
    update_fn = partial(alerts.update_alerts, night_limit=night_limit)
    return run_stream(warehouse, table.name, updates_df, update_fn, poll_seconds).read(
        table
    )
