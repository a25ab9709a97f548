"""Privacy jobs that keep host identities out of analyst-facing data."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.analysis import privacy
from staymill.functions.numbers import decimals_as_doubles
from staymill.loading import hosts
from staymill.loading.registration import register_mapped_hosts, map_hosts
from staymill.operators.parsing import valid_rows
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import (
    HOST_MAPPINGS,
    HOST_TABLES,
    LISTING_FACTS,
    RAW_LISTINGS,
    STAGED_LISTINGS,
)
from staymill.sources.tables import open_warehouse, read_table, read_tables

# Spark redacts config values in its logs when the key contains "secret".
SECRET_SETTING = "spark.staymill.pseudonym.secret"
SECRET_VARIABLE = "STAYMILL_PSEUDONYM_SECRET"


def pseudonymise_new_hosts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a persistent random pseudonym to each unmapped host and append to the three host tables.

    Returns the full mapping, with `is_new` flagging the rows added by this run.
    """
    draft = open_warehouse(spark, warehouse_dir, data_dir, *HOST_TABLES).draft()
    map_hosts(draft, valid_rows(read_table(spark, data_dir, RAW_LISTINGS), rules))
    register_mapped_hosts(draft)
    draft.publish()

    def build_report(mappings: DataFrame, is_new: bool) -> DataFrame:
        previous_id = F.when(F.lit(not is_new), F.col("pseudo_host_id")).alias(
            "previous_pseudo_host_id"
        )
        return mappings.select(
            "host_id", "pseudo_host_id", previous_id, F.lit(is_new).alias("is_new")
        )

    existing = draft.base.read(HOST_MAPPINGS).filter(F.isnotnull("host_id"))
    return build_report(existing, is_new=False).union(
        build_report(draft.read_added(HOST_MAPPINGS), is_new=True)
    )


def pseudonymise_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace staged host IDs with keyed-hash pseudonyms, so no mapping table needs to be shared.

    The secret is read from the Spark config `spark.staymill.pseudonym.secret`, falling back to the
    STAYMILL_PSEUDONYM_SECRET environment variable. The job fails if no secret is set.
    """
    secret = spark.conf.get(SECRET_SETTING, os.environ.get(SECRET_VARIABLE, ""))
    staged = read_table(spark, data_dir, STAGED_LISTINGS)
    return decimals_as_doubles(hosts.pseudonymise_with_secret(staged, secret))


def reassign_transferred_listings(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update fact rows for transferred listings with the current host's pseudonym.

    Regular loads preserve a fact row's original host; this job overrides it. Returns the reassignments.
    """
    draft = open_warehouse(
        spark, warehouse_dir, data_dir, *hosts.REASSIGNMENT_TABLES
    ).draft()
    reassignments = hosts.reassign_facts(draft)
    draft.publish()
    return reassignments


def purge_departed_hosts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the real IDs of hosts absent from the raw data, leaving facts and reports unchanged.

    Returns an audit record of the purged hosts. Earlier warehouse versions retain the IDs until
    their directories are deleted; use `superseded_folders` to list them.
    """
    draft = open_warehouse(spark, warehouse_dir, data_dir, *hosts.PURGE_TABLES).draft()
    purged_hosts = hosts.purge_hosts(draft, read_table(spark, data_dir, RAW_LISTINGS))
    draft.publish()
    return purged_hosts


def reidentify_large_hosts(
    spark: SparkSession,
    data_dir: str,
    *,
    least_homes: int = 3,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Look up real IDs only for hosts with at least `least_homes` short-term entire-home listings."""
    facts, mappings = read_tables(spark, data_dir, LISTING_FACTS, HOST_MAPPINGS)
    return privacy.find_large_hosts(facts, mappings, least_homes, night_limit)


def reidentification_risk(
    spark: SparkSession, data_dir: str, *, safe_crowd: int = 5
) -> DataFrame:
    """Count fact rows whose host could be re-identified from quasi-identifiers alone.

    Rows with the same neighbourhood, room type, minimum nights and rating form an equivalence class.
    A class counts as small if it has fewer than `safe_crowd` distinct hosts.
    """
    return privacy.reidentification_risk(
        read_table(spark, data_dir, LISTING_FACTS), safe_crowd
    )


def anonymous_release(
    spark: SparkSession,
    data_dir: str,
    *,
    safe_crowd: int = 5,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Return k-anonymous listing counts for publication, with at least `safe_crowd` hosts per group.

    Rows are grouped by neighbourhood, room type, stay period and half-point rating band. Undersized groups
    are generalised by dropping the rating band, then the neighbourhood, and suppressed if still too small.
    """
    return privacy.k_anonymous_counts(
        read_table(spark, data_dir, LISTING_FACTS), safe_crowd, night_limit
    )
