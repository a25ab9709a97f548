"""Register new neighbourhoods and hosts. Ids and pseudonyms never change once assigned."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.pseudonyms import random_pseudonym
from staymill.operators.merging import find_unmatched_values, stack
from staymill.operators.numbering import hash_bucket, number_rows
from staymill.operators.skew import lookup_join
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_FACTS,
    NEIGHBOURHOODS,
    PSEUDO_HOSTS,
    REAL_HOSTS,
)
from staymill.sources.literals import redacted_literal
from staymill.sources.scratch import materialise
from staymill.sources.warehouse import Draft

# Maps each kind of key that a load can introduce to its column.
KEY_COLUMNS = {
    "listing": "listing_id",
    "host": "host_id",
    "neighbourhood": "neighbourhood_name",
}


def register_names(draft: Draft, df: DataFrame) -> None:
    """Assign the next surrogate key to each new `neighbourhood_name` in `df`.

    New ids also start above those in the fact table, so that an orphaned fact is never linked to an
    unrelated new neighbourhood.
    """
    name_col = "neighbourhood_name"
    id_col = NEIGHBOURHOODS.key
    existing = draft.read(NEIGHBOURHOODS)
    ids_in_use = existing.select(id_col).union(draft.read(LISTING_FACTS).select(id_col))
    max_id = ids_in_use.agg(F.greatest(F.max(id_col), F.lit(0))).scalar()
    new_names = number_rows(
        find_unmatched_values(df, existing, name_col),
        "number",
        hash_bucket(name_col),
        [name_col],
    )
    draft.append(NEIGHBOURHOODS, new_names.withColumn(id_col, F.col("number") + max_id))


def fresh_pseudonym(spark: SparkSession) -> Column:
    """Return a column of random pseudonyms, using a newly generated secret that is never persisted."""
    return random_pseudonym(redacted_literal(spark, secrets.token_hex(32)))


def issue_pseudonyms(draft: Draft, unmapped_hosts: DataFrame) -> DataFrame:
    """Map each of the distinct `unmapped_hosts` to a random pseudonym and return the stored mappings.

    Each pseudonym is written by the task that generates it and only read from storage afterwards, so
    a task retry cannot give a host two pseudonyms.
    """
    return draft.append(
        HOST_MAPPINGS,
        unmapped_hosts.withColumn("pseudo_host_id", fresh_pseudonym(draft.spark)),
    )


def map_hosts(draft: Draft, df: DataFrame) -> None:
    """Assign a pseudonym to every unmapped `host_id` in `df` or the real hosts table."""
    hosts = df.select("host_id").union(draft.read(REAL_HOSTS))
    issue_pseudonyms(
        draft, find_unmatched_values(hosts, draft.read(HOST_MAPPINGS), "host_id")
    )


def add_new_hosts(draft: Draft, df: DataFrame) -> None:
    """Add the unmapped hosts in `df` to the three host tables, which must already be consistent."""
    hosts = materialise(df.select("host_id").dropna().distinct())
    issued = issue_pseudonyms(
        draft, lookup_join(hosts, draft.read(REAL_HOSTS), "host_id", "left_anti")
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(REAL_HOSTS, issued),
        lambda: draft.append(PSEUDO_HOSTS, issued),
    )


def register_mapped_hosts(draft: Draft) -> None:
    """Insert any mapped host ids and pseudonyms that are missing from the real and pseudo host tables."""
    mappings = draft.read(HOST_MAPPINGS)
    run_concurrently(
        draft.spark,
        lambda: draft.append_absent(REAL_HOSTS, mappings.filter("host_id is not null")),
        lambda: draft.append_absent(PSEUDO_HOSTS, mappings),
    )


def find_new_keys(
    valid_df: DataFrame, facts: DataFrame, hosts: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the listing, host and neighbourhood keys not yet in their tables, scanning `valid_df` once."""
    columns = list(KEY_COLUMNS.values())
    kind = F.coalesce(
        *(F.when(F.isnotnull(column), kind) for kind, column in KEY_COLUMNS.items())
    )
    key_text = F.coalesce(*(F.col(column).cast("string") for column in columns))
    join_keys = kind.alias("kind"), key_text.alias("key_text")

    incoming_keys = valid_df.groupingSets(
        [[column] for column in columns], *columns
    ).agg(F.min("load_no").alias("first_load_no"), F.count("*").alias("valid_rows"))
    existing_keys = stack(
        *(df.select(column) for df, column in zip((facts, hosts, names), columns))
    )
    return incoming_keys.select(*join_keys, "first_load_no", "valid_rows").join(
        existing_keys.select(*join_keys), ["kind", "key_text"], "left_anti"
    )
