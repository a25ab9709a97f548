"""Measure reporting bias caused by the load rules, which never delete rows and drop unrated listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.functions.numbers import percent
from staymill.functions.stays import is_short_term
from staymill.operators.components import connected_components
from staymill.operators.merging import last_per_key
from staymill.operators.parsing import parse_rows, valid_rows
from staymill.operators.snapshots import filter_latest_snapshot
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import LOAD_ORDER


def _compare_all_to_subset(
    listings: DataFrame,
    neighbourhood_col: str,
    host_col: str,
    subset_col: str,
    night_limit: int,
) -> DataFrame:
    """Compute listing count, host count and short-term share per neighbourhood, for all rows and a subset.

    The boolean column `subset_col` flags the subset. Output columns are named `all_listings`,
    `<subset_col>_listings` and so on.
    """
    scopes = {"all": F.lit(True), subset_col: F.col(subset_col)}
    is_short = is_short_term(night_limit)
    host_counts = listings.groupBy(neighbourhood_col, host_col).agg(
        *(
            F.count_if(in_scope).alias(f"{scope}_count")
            for scope, in_scope in scopes.items()
        ),
        *(
            F.count_if(in_scope & is_short).alias(f"{scope}_short")
            for scope, in_scope in scopes.items()
        ),
    )
    return host_counts.groupBy(neighbourhood_col).agg(
        *(F.sum(f"{scope}_count").alias(f"{scope}_listings") for scope in scopes),
        *(
            F.count_if(F.col(f"{scope}_count") > 0).alias(f"{scope}_hosts")
            for scope in scopes
        ),
        *(
            percent(F.sum(f"{scope}_short"), F.sum(f"{scope}_count")).alias(
                f"{scope}_short_term_percent"
            )
            for scope in scopes
        ),
    )


def stale_listing_bias(
    facts: DataFrame, raw: DataFrame, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Count the fact rows and hosts per neighbourhood that are missing from the latest snapshot."""
    live_ids = (
        filter_latest_snapshot(raw).select(F.col("id").alias("listing_id")).distinct()
    )
    flagged = facts.join(live_ids.withColumn("live", F.lit(True)), "listing_id", "left")
    return _compare_all_to_subset(
        flagged, "neighbourhood_id", "pseudo_host_id", "live", night_limit
    ).selectExpr(
        "neighbourhood_id",
        "all_listings as listing_count",
        "all_listings - live_listings as stale_count",
        "all_hosts - live_hosts as stale_hosts",
        "all_short_term_percent as short_term_percent",
        "live_short_term_percent",
    )


def unrated_supply(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Compare neighbourhood metrics for the latest snapshot with and without unrated listings."""
    parsed = (
        parse_rows(filter_latest_snapshot(raw), rules)
        .filter("is_valid or is_valid_but_unrated")
        .withColumnRenamed("is_valid", "rated")
        .select(
            "listing_id",
            *LOAD_ORDER,
            "host_id",
            "neighbourhood_name",
            "minimum_nights",
            "rated",
        )
    )
    listings = last_per_key(parsed, ["listing_id"], LOAD_ORDER)
    return _compare_all_to_subset(
        listings, "neighbourhood_name", "host_id", "rated", night_limit
    )


def relisted_supply(
    raw: DataFrame,
    links: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Compare neighbourhood metrics over all listing ids with those over each dwelling's latest id.

    `links` maps a `vanished_listing_id` to a `new_listing_id`. The links form chains with at most one id
    per snapshot. A chain stays connected even if one of its ids has no valid row.
    """
    order_cols = ("snapshot_date", *LOAD_ORDER)
    columns = (
        "listing_id",
        *order_cols,
        "host_id",
        "neighbourhood_name",
        "minimum_nights",
    )
    listings = last_per_key(
        valid_rows(raw, rules).select(*columns), ["listing_id"], order_cols
    )
    components = connected_components(
        links.select("vanished_listing_id", "new_listing_id")
    )
    dwelling_window = Window.partitionBy(F.coalesce("label", "listing_id"))
    is_latest = F.col("snapshot_date") == F.max("snapshot_date").over(dwelling_window)
    labelled = listings.join(
        components.withColumnRenamed("vertex", "listing_id"), "listing_id", "left"
    )
    flagged = labelled.withColumn("latest", is_latest)
    return _compare_all_to_subset(
        flagged, "neighbourhood_name", "host_id", "latest", night_limit
    ).selectExpr(
        "neighbourhood_name",
        "all_listings as listing_count",
        "latest_listings as dwelling_count",
        "all_listings / all_hosts as listings_per_host",
        "try_divide(latest_listings, latest_hosts) as dwellings_per_host",
        "all_short_term_percent as short_term_percent",
        "latest_short_term_percent as dwelling_short_term_percent",
    )
