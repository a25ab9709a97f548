"""Pseudonymise host identifiers in incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.loading.registration import issue_pseudonyms
from staymill.operators.parsing import valid_rows
from staymill.operators.skew import lookup_join
from staymill.rules import CleaningRules
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_COLUMNS,
    NEIGHBOURHOODS,
    PSEUDO_HOSTS,
    REAL_HOSTS,
    Table,
)
from staymill.sources.scratch import materialise
from staymill.sources.warehouse import Draft

# Pseudonyms issued by this stream for previously unknown hosts.
STREAM_PSEUDONYMS = Table(
    "stream_pseudonyms", {"pseudo_host_id": "string"}, key="pseudo_host_id"
)

PSEUDONYMISED_ROWS = Table(
    "pseudonymised_rows",
    {
        "line_id": "bigint",
        "listing_id": "bigint",
        "pseudo_host_id": "string",
        "known_host": "boolean",
        "neighbourhood_id": "bigint",
        "room_type": "string",
        "minimum_nights": "int",
        "review_scores_rating": LISTING_COLUMNS["review_scores_rating"],
    },
    key="line_id",
)


def get_valid_rows_with_line_id(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    return valid_rows(raw_df, rules).select("line_id", *LISTING_COLUMNS)


def _map_hosts_to_pseudonyms(draft: Draft, df: DataFrame) -> DataFrame:
    """Register new hosts, then return each host in `df` with its pseudonym and `known_host` flag."""
    hosts_df = materialise(
        df.select("host_id")
        .distinct()
        .join(draft.read(HOST_MAPPINGS), "host_id", "left")
    )
    new_mappings_df = issue_pseudonyms(draft, hosts_df.filter("pseudo_host_id is null"))
    new_hosts_df = lookup_join(
        new_mappings_df, draft.read(REAL_HOSTS), "host_id", "left_anti"
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(STREAM_PSEUDONYMS, new_mappings_df),
        lambda: draft.holds(PSEUDO_HOSTS)
        and draft.append(PSEUDO_HOSTS, new_mappings_df),
        lambda: draft.holds(REAL_HOSTS) and draft.append(REAL_HOSTS, new_hosts_df),
    )

    mappings_df = new_mappings_df.unionByName(
        hosts_df.filter("pseudo_host_id is not null")
    )
    unknown_hosts_df = draft.read(STREAM_PSEUDONYMS).withColumn(
        "known_host", F.lit(False)
    )
    return materialise(
        mappings_df.join(unknown_hosts_df, "pseudo_host_id", "left").fillna(True)
    )


def append_pseudonymised(draft: Draft, batch: DataFrame) -> None:
    batch_df = materialise(batch)
    pseudonymised_df = lookup_join(
        batch_df, _map_hosts_to_pseudonyms(draft, batch_df), "host_id"
    )
    draft.append(
        PSEUDONYMISED_ROWS,
        lookup_join(pseudonymised_df, draft.read(NEIGHBOURHOODS), "neighbourhood_name"),
    )
