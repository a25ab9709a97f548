"""Host maintenance: keyed pseudonymisation, listing reassignment and host id erasure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.pseudonyms import keyed_pseudonym
from staymill.operators.merging import sum_counts_by_key
from staymill.operators.skew import lookup_join
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_FACTS,
    REAL_HOSTS,
    STAGED_LISTINGS,
    Table,
)
from staymill.sources.literals import redacted_literal
from staymill.sources.warehouse import Draft, Version

REASSIGNMENT_TABLES = (LISTING_FACTS, STAGED_LISTINGS, HOST_MAPPINGS)
PURGE_TABLES = (*REASSIGNMENT_TABLES, REAL_HOSTS)

REASSIGNMENTS = Table(
    "reassignments",
    {
        "listing_id": "bigint",
        "neighbourhood_id": "bigint",
        "old_pseudo_host_id": "string",
        "new_pseudo_host_id": "string",
    },
)
PURGED_HOSTS = Table(
    "purged_hosts",
    {
        "host_id": "bigint",
        "in_real_hosts": "boolean",
        "was_mapped": "boolean",
        "staged_rows": "bigint",
        "unlinked_facts": "bigint",
    },
    key="host_id",
    restricted=True,
)


def pseudonymise_with_secret(listings: DataFrame, secret: str) -> DataFrame:
    """Replace `host_id` with a `pseudo_host_id` derived using `secret`."""
    if not secret:
        raise ValueError(
            "without a secret, anyone can reverse the pseudonyms by trying all host ids"
        )
    redacted_secret = redacted_literal(listings.sparkSession, secret)
    pseudonymised = listings.withColumn(
        "host_id", keyed_pseudonym(F.col("host_id"), redacted_secret)
    )
    return pseudonymised.withColumnRenamed("host_id", "pseudo_host_id")


def reassign_facts(draft: Draft) -> DataFrame:
    """Update each fact to its staged host's pseudonym, if one exists, and return the reassignments."""
    draft.require(*REASSIGNMENT_TABLES)
    facts, staged, mappings = map(draft.read, REASSIGNMENT_TABLES)
    old_col = "old_pseudo_host_id"
    new_col = "new_pseudo_host_id"
    staged_hosts = lookup_join(
        staged.select("listing_id", "host_id"), mappings, "host_id", "inner"
    )
    compared = facts.withColumnRenamed("pseudo_host_id", old_col).join(
        staged_hosts.withColumnRenamed("pseudo_host_id", new_col), "listing_id"
    )
    reassignments = draft.append(
        REASSIGNMENTS, compared.filter(F.col(old_col) != F.col(new_col))
    )
    joined = lookup_join(
        facts, reassignments.select("listing_id", new_col), "listing_id"
    )
    draft.replace(
        LISTING_FACTS,
        joined.withColumn("pseudo_host_id", F.coalesce(new_col, "pseudo_host_id")),
    )
    return reassignments


def _departed_hosts(version: Version, raw: DataFrame) -> DataFrame:
    def to_unit_counts(df: DataFrame, count_col: str) -> DataFrame:
        return df.select("host_id", F.lit(1).alias(count_col))

    mappings = version.read(HOST_MAPPINGS)
    fact_counts = (
        version.read(LISTING_FACTS)
        .groupBy("pseudo_host_id")
        .agg(F.count("*").alias("facts"))
    )
    host_counts = sum_counts_by_key(
        ["host_id"],
        to_unit_counts(raw, "raw_rows"),
        to_unit_counts(version.read(REAL_HOSTS), "real_rows"),
        to_unit_counts(version.read(STAGED_LISTINGS), "staged_rows"),
        to_unit_counts(mappings, "mapped_rows"),
        mappings.join(fact_counts, "pseudo_host_id").select("host_id", "facts"),
    )
    return host_counts.filter(F.isnotnull("host_id") & (F.col("raw_rows") == 0)).select(
        "host_id",
        (F.col("real_rows") > 0).alias("in_real_hosts"),
        (F.col("mapped_rows") > 0).alias("was_mapped"),
        "staged_rows",
        F.col("facts").alias("unlinked_facts"),
    )


def purge_hosts(draft: Draft, raw: DataFrame) -> DataFrame:
    """Erase the ids of hosts that do not appear in `raw`, and return an audit record of them.

    Their facts keep their pseudonyms, which no longer map to a host. The audit record overwrites that
    of the previous purge, so that it does not accumulate every id ever erased.
    """
    draft.require(*PURGE_TABLES)
    purged = draft.replace(PURGED_HOSTS, _departed_hosts(draft, raw))
    purge_flags = purged.select("host_id", F.lit(True).alias("has_departed"))

    def delete_from(table: Table) -> None:
        draft.replace(
            table, lookup_join(draft.read(table), purge_flags, "host_id", "left_anti")
        )

    def nullify_staged_host_ids() -> None:
        staged = lookup_join(draft.read(STAGED_LISTINGS), purge_flags, "host_id")
        retained_host_id = F.when(F.isnull("has_departed"), F.col("host_id"))
        draft.replace(STAGED_LISTINGS, staged.withColumn("host_id", retained_host_id))

    run_concurrently(
        draft.spark,
        lambda: delete_from(REAL_HOSTS),
        lambda: delete_from(HOST_MAPPINGS),
        nullify_staged_host_ids,
    )
    return purged
