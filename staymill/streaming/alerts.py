"""Alerts for entire homes that convert from long-term to short-term rentals.

A listing's *observations* are its undated staged row followed by its states in date order. An in-order
row is only compared with the latest observation. A late-arriving row may add, move or retract earlier
alerts, so only that case rereads the listing's full history.

Each batch compares and appends rows only for the listings it contains. Stored alerts are rewritten
only in buckets that have a retraction.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.stays import is_short_term_home
from staymill.operators.merging import stack
from staymill.operators.parsing import valid_rows
from staymill.operators.skew import lookup_join
from staymill.rules import CleaningRules
from staymill.schema import LOAD_ORDER, Table
from staymill.sources.scratch import materialise
from staymill.sources.warehouse import Draft
from staymill.streaming.latest import LatestRecordTable

STATE_KEY = {"listing_id": "bigint", "snapshot_date": "date"}

# Baseline copy of staging from when the stream first ran. Later loads change staging, not this baseline.
STARTING_NIGHTS = Table(
    "starting_nights",
    {"listing_id": "bigint", "minimum_nights": "int"},
    key="listing_id",
)
NEWEST_NIGHTS = LatestRecordTable(
    Table(
        "newest_nights",
        {**STATE_KEY, "minimum_nights": "int", "version": "bigint"},
        split_by="listing_id",
    ),
    keys=("listing_id",),
    order=("version",),
    # Each snapshot supersedes nearly all rows.
    batches_per_rewrite=16,
)
SNAPSHOT_STATES = LatestRecordTable(
    Table(
        "snapshot_states",
        {
            **STATE_KEY,
            "load_no": "int",
            "line_id": "bigint",
            "neighbourhood_name": "string",
            "room_type": "string",
            "minimum_nights": "int",
        },
    ),
    keys=tuple(STATE_KEY),
    order=LOAD_ORDER,
    # Compact rarely: rows are only superseded when a snapshot is redelivered.
    batches_per_rewrite=64,
)
CONVERSION_ALERTS = Table(
    "conversion_alerts",
    {
        **STATE_KEY,
        "neighbourhood_name": "string",
        "minimum_nights": "int",
        "previous_nights": "int",
        "previous_date": "date",
    },
    split_by="listing_id",
)


def build_state_updates(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    return SNAPSHOT_STATES.table.conform(valid_rows(raw, rules))


def _find_late_listings(updates_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    earliest_df = updates_df.groupBy("listing_id").agg(
        F.min("snapshot_date").alias("earliest")
    )
    return (
        earliest_df.join(latest_df, "listing_id")
        .filter("earliest <= snapshot_date")
        .select("listing_id")
    )


def _get_alert_observations(
    draft: Draft, updates_df: DataFrame, latest_df: DataFrame, late_ids_df: DataFrame
) -> DataFrame:
    """Return the observations needed to compute alerts for the listings in `updates_df`."""
    baseline_df = lookup_join(
        draft.read(STARTING_NIGHTS),
        updates_df.select("listing_id"),
        "listing_id",
        "left_semi",
    )
    in_order_df = lookup_join(
        stack(updates_df, latest_df), late_ids_df, "listing_id", "left_anti"
    )
    if late_ids_df.isEmpty():
        return stack(baseline_df, in_order_df)
    return stack(
        baseline_df, in_order_df, SNAPSHOT_STATES.of_listings(draft, late_ids_df)
    )


def _flag_conversions(observations_df: DataFrame, night_limit: int) -> DataFrame:
    listing_window = Window.partitionBy("listing_id").orderBy(
        F.asc_nulls_first("snapshot_date")
    )
    previous_nights = F.lag("minimum_nights").over(listing_window)
    return observations_df.withColumns(
        {
            "previous_nights": previous_nights,
            "previous_date": F.lag("snapshot_date").over(listing_window),
            "is_alert": is_short_term_home(night_limit)
            & (previous_nights >= night_limit),
            "is_newest": F.lead("listing_id").over(listing_window).isNull(),
        }
    )


def _reconcile_alerts(
    draft: Draft, alerts_df: DataFrame, late_ids_df: DataFrame
) -> None:
    """Insert new alerts and, for listings with late data, retract those no longer in `alerts_df`."""
    table = CONVERSION_ALERTS
    if late_buckets := draft.parts_of(table, late_ids_df):
        existing_df = materialise(
            lookup_join(
                draft.read(table, late_buckets), late_ids_df, "listing_id", "left_semi"
            )
        )
        retracted_df = materialise(existing_df.subtract(alerts_df))
        alerts_df = alerts_df.subtract(existing_df)
        if buckets := draft.parts_of(table, retracted_df):
            draft.replace(
                table,
                draft.read(table, buckets).join(
                    retracted_df, list(STATE_KEY), "left_anti"
                ),
                buckets,
            )
    draft.append(table, alerts_df)


def update_alerts(draft: Draft, batch: DataFrame, night_limit: int) -> None:
    updates_df = SNAPSHOT_STATES.add(draft, batch)
    buckets = draft.parts_of(NEWEST_NIGHTS.table, updates_df)
    latest_df = materialise(
        NEWEST_NIGHTS.of_listings(draft, updates_df, buckets).drop("version")
    )
    late_ids_df = materialise(_find_late_listings(updates_df, latest_df))
    flagged_df = _flag_conversions(
        _get_alert_observations(draft, updates_df, latest_df, late_ids_df), night_limit
    )
    output_df = materialise(flagged_df.filter("is_alert or is_newest"))
    run_concurrently(
        draft.spark,
        lambda: _reconcile_alerts(
            draft, CONVERSION_ALERTS.conform(output_df.filter("is_alert")), late_ids_df
        ),
        lambda: NEWEST_NIGHTS.add(
            draft,
            output_df.filter("is_newest").withColumn("version", F.lit(draft.number)),
        ),
    )
