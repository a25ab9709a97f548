"""Jobs for individual load steps and alternative merge strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.functions.numbers import decimals_as_doubles
from staymill.loading.registration import register_names, find_new_keys
from staymill.loading.staging import (
    DATED_LISTINGS,
    STAGING_OUTCOMES,
    merge_by_arrival,
    merge_by_date,
    mirror_latest_snapshot,
)
from staymill.operators.parsing import valid_rows
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import (
    LISTING_FACTS,
    NEIGHBOURHOODS,
    RAW_LISTINGS,
    REAL_HOSTS,
    STAGED_LISTINGS,
)
from staymill.sources.scratch import materialise
from staymill.sources.tables import open_warehouse, read_table, read_tables


def upsert_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert all loads into `staged_listings`, taking every column from each listing's last clean row.

    Returns every listing with its `outcome`: 'inserted', 'updated', 'unchanged' or 'absent'.
    """
    draft = open_warehouse(spark, warehouse_dir, data_dir, STAGED_LISTINGS).draft()
    staged = draft.read(STAGED_LISTINGS)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    merged = draft.replace(STAGING_OUTCOMES, merge_by_arrival(staged, raw, rules))
    draft.share(STAGED_LISTINGS, STAGING_OUTCOMES)
    draft.publish()
    return decimals_as_doubles(merged)


def merge_in_snapshot_order(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge loads by snapshot date, so that late-arriving data never overwrites newer values.

    Writes and returns `dated_listings`, which is seeded from staging and stores each row's snapshot
    date for the next run.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, STAGED_LISTINGS)
    current_version = warehouse.current()
    existing = current_version.read(
        DATED_LISTINGS if current_version.holds(DATED_LISTINGS) else STAGED_LISTINGS
    )
    merged = merge_by_date(existing, read_table(spark, data_dir, RAW_LISTINGS), rules)
    return decimals_as_doubles(warehouse.save(DATED_LISTINGS, merged))


def merge_delete_missing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Sync `staged_listings` with the latest snapshot, deleting listings missing from that snapshot.

    Returns every listing with its `outcome`: 'inserted', 'updated', 'unchanged', 'kept' or 'deleted'.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, STAGED_LISTINGS)
    staged = warehouse.current().read(STAGED_LISTINGS)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    with warehouse.restricted_scratch():
        merged = materialise(mirror_latest_snapshot(staged, raw, rules))
    warehouse.save(STAGED_LISTINGS, merged.filter(F.col("outcome") != "deleted"))
    return decimals_as_doubles(merged)


def register_neighbourhoods(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert new names from valid rows into `neighbourhoods`, assigning ids above the highest in use.

    Returns every name with its id, its `previous_id` and the first load it appears in.
    """
    name_column = "neighbourhood_name"
    draft = open_warehouse(
        spark, warehouse_dir, data_dir, NEIGHBOURHOODS, LISTING_FACTS
    ).draft()
    valid = valid_rows(read_table(spark, data_dir, RAW_LISTINGS), rules)
    incoming_names = materialise(
        valid.groupBy(name_column).agg(F.min("load_no").alias("first_load_no"))
    )
    register_names(draft, incoming_names)
    registered = draft.publish().read(NEIGHBOURHOODS).filter(F.isnotnull(name_column))
    previous = draft.base.read(NEIGHBOURHOODS).withColumnRenamed(
        "neighbourhood_id", "previous_id"
    )
    return registered.join(previous, name_column, "left").join(
        incoming_names, name_column, "left"
    )


def preview_new_keys(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the listing, host and neighbourhood keys in valid rows that are not yet in the warehouse."""
    raw, *existing_tables = read_tables(
        spark, data_dir, RAW_LISTINGS, LISTING_FACTS, REAL_HOSTS, NEIGHBOURHOODS
    )
    return find_new_keys(valid_rows(raw, rules), *existing_tables)
