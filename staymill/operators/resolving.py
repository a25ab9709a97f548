"""Resolve the fact table's foreign keys against their lookup tables."""

from pyspark.sql import DataFrame

from staymill.operators.skew import lookup_join
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_FACTS,
    NEIGHBOURHOODS,
    STAGED_LISTINGS,
)

# Input tables for `resolve_facts`, in argument order.
RESOLUTION_TABLES = (LISTING_FACTS, HOST_MAPPINGS, NEIGHBOURHOODS)


def resolve_facts(
    facts_df: DataFrame, mappings_df: DataFrame, neighbourhoods_df: DataFrame
) -> DataFrame:
    """Return facts in the staging schema with real host IDs and neighbourhood names, null if unmatched."""
    with_names_df = lookup_join(facts_df, neighbourhoods_df, "neighbourhood_id")
    return STAGED_LISTINGS.conform(
        lookup_join(with_names_df, mappings_df, "pseudo_host_id")
    )
