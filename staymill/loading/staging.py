"""Three strategies for merging raw rows into staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.operators.cleaning import select_final_winners
from staymill.operators.merging import last_per_key, stack, upsert
from staymill.operators.parsing import parse_rows, valid_rows
from staymill.operators.snapshots import filter_latest_snapshot
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import LISTING_COLUMNS, LOAD_ORDER, Table

DATED_LISTINGS = Table(
    "dated_listings",
    {**LISTING_COLUMNS, "snapshot_date": "date"},
    key="listing_id",
    restricted=True,
)
STAGING_OUTCOMES = Table(
    "staging_outcomes",
    {**LISTING_COLUMNS, "outcome": "string", "load_no": "int"},
    key="listing_id",
    restricted=True,
)


def merge_by_arrival(
    staged: DataFrame, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert each listing's latest winning row by load order, adding its `outcome` and `load_no`."""
    return upsert(staged, select_final_winners(raw, rules), "listing_id")


def merge_by_date(
    stored: DataFrame, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep each listing's latest row by snapshot date, then load order. Undated stored rows count as oldest."""
    order = ("snapshot_date", *LOAD_ORDER)
    candidates = stack(valid_rows(raw, rules).select(*LISTING_COLUMNS, *order), stored)
    return DATED_LISTINGS.conform(last_per_key(candidates, ["listing_id"], order))


def mirror_latest_snapshot(
    staged: DataFrame, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Sync staging with the latest snapshot, adding the `outcome` of each listing.

    A staged listing missing from the snapshot is marked 'deleted'. It is marked 'kept' if the snapshot
    has only invalid rows for it or there is no snapshot at all, since neither proves it was delisted.
    """
    parsed = parse_rows(filter_latest_snapshot(raw), rules).filter(
        F.isnotnull("listing_id")
    )
    order = ("is_valid", *LOAD_ORDER)
    source = last_per_key(
        parsed.select(*LISTING_COLUMNS, *order), ["listing_id"], order
    ).drop(*LOAD_ORDER)
    outcome = (
        F.when(F.col("is_valid"), F.col("outcome"))
        .when(F.isnotnull("is_valid") | F.lit(raw.isEmpty()), "kept")
        .otherwise("deleted")
    )
    merged = upsert(staged, source, "listing_id", condition=F.col("is_valid"))
    return merged.select(*LISTING_COLUMNS, outcome.alias("outcome"))
