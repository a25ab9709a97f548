"""DuckDB SQL equivalents of the jobs in `staymill.plans.history`."""

from staymill.plans.shared_sql import (
    DETAIL_COLUMNS_SQL,
    LATEST_SNAPSHOT_DATE,
    RANKING_ORDER,
    RAW_CTES,
    STAY_PERIOD,
    VALUE_COLUMNS_SQL,
    count_if,
    last_per_key_sql,
    measures,
)
from staymill.schema import LISTING_VALUES

_SNAPSHOT_TRANSITION_CTES = f"""{RAW_CTES},
steps AS (
    SELECT snapshots.*, coalesce(this.listing_id, prior.listing_id) AS listing_id,
        CASE WHEN this.listing_id IS NOT NULL THEN this END AS this,
        CASE WHEN prior.listing_id IS NOT NULL THEN prior END AS prior
    FROM states AS this
    FULL JOIN states AS prior
        ON this.listing_id = prior.listing_id AND this.snapshot_no = prior.snapshot_no + 1
    JOIN snapshots ON snapshots.snapshot_no = coalesce(this.snapshot_no, prior.snapshot_no + 1))"""

_CHANGED = ", ".join(
    f"CASE WHEN this.{name} <> prior.{name} THEN '{name}' END"
    for name in LISTING_VALUES
)

SNAPSHOT_CHANGES = f"""
WITH {_SNAPSHOT_TRANSITION_CTES},
changes AS (
    SELECT snapshot_date, listing_id, nullif(concat_ws(',', {_CHANGED}), '') AS changed_columns,
        CASE WHEN prior IS NULL THEN 'added' WHEN this IS NULL THEN 'removed'
            WHEN changed_columns IS NOT NULL THEN 'changed' END AS change_type,
        {", ".join(f"coalesce(this.{name}, prior.{name}) AS {name}" for name in LISTING_VALUES)}
    FROM steps WHERE snapshot_no > 1)
SELECT snapshot_date, listing_id, change_type, changed_columns, host_id, neighbourhood_name, {DETAIL_COLUMNS_SQL}
FROM changes WHERE change_type IS NOT NULL
"""

LISTING_HISTORY = f"""
WITH {RAW_CTES},
islands AS (
    SELECT *, snapshot_no - row_number() OVER equal_states AS island FROM states
    WINDOW equal_states AS (PARTITION BY listing_id, {VALUE_COLUMNS_SQL} ORDER BY snapshot_no)),
runs AS (
    SELECT listing_id, {VALUE_COLUMNS_SQL}, min(snapshot_date) AS valid_from, max(snapshot_no) + 1 AS snapshot_no
    FROM islands GROUP BY listing_id, {VALUE_COLUMNS_SQL}, island)
SELECT listing_id,
    CAST(row_number() OVER (PARTITION BY listing_id ORDER BY valid_from) AS INTEGER) AS version_no,
    valid_from, snapshot_date AS valid_to, host_id, neighbourhood_name, {DETAIL_COLUMNS_SQL}
FROM runs LEFT JOIN snapshots USING (snapshot_no)
"""

_FLOWS = ("first_seen", "returned", "moved_in", "moved_out", "dropped")

LISTING_CHURN = f"""
WITH {_SNAPSHOT_TRANSITION_CTES},
debuts AS (SELECT listing_id, min(snapshot_no) AS debut FROM states GROUP BY listing_id),
flows AS (
    SELECT snapshot_date, this.neighbourhood_name, true AS is_active,
        CASE WHEN snapshot_no = debut THEN 'first_seen' WHEN prior IS NULL THEN 'returned'
            WHEN prior.neighbourhood_name <> this.neighbourhood_name THEN 'moved_in' END AS flow
    FROM steps JOIN debuts USING (listing_id) WHERE this IS NOT NULL
    UNION ALL
    SELECT snapshot_date, prior.neighbourhood_name, false,
        CASE WHEN this IS NULL THEN 'dropped'
            WHEN prior.neighbourhood_name <> this.neighbourhood_name THEN 'moved_out' END
    FROM steps WHERE prior IS NOT NULL)
SELECT snapshot_date, neighbourhood_name, {count_if("is_active")} AS active,
    {", ".join(f"count(*) FILTER (WHERE flow = '{flow}') AS {flow}" for flow in _FLOWS)}
FROM flows GROUP BY snapshot_date, neighbourhood_name
"""

COHORT_RETENTION = f"""
WITH {RAW_CTES},
members AS (
    SELECT listing_id, snapshot_date AS cohort_date, {STAY_PERIOD} AS stay_period FROM states
    QUALIFY snapshot_no = min(snapshot_no) OVER (PARTITION BY listing_id)),
roll_calls AS (
    SELECT members.*, snapshots.snapshot_date, states.listing_id IS NOT NULL AS is_listed,
        bool_and(is_listed) OVER (PARTITION BY members.listing_id ORDER BY snapshots.snapshot_no)
            AS always_was
    FROM members JOIN snapshots ON snapshots.snapshot_date >= cohort_date
    LEFT JOIN states ON states.listing_id = members.listing_id AND states.snapshot_no = snapshots.snapshot_no)
SELECT cohort_date, stay_period, snapshot_date, count(*) AS cohort_size,
    {count_if("is_listed")} AS still_listed, {count_if("always_was")} AS always_listed,
    100 * still_listed / cohort_size AS retention_percent
FROM roll_calls GROUP BY cohort_date, stay_period, snapshot_date
"""

STAY_PERIOD_SWITCHES = f"""
WITH {RAW_CTES},
steps AS (
    SELECT this.*, this.minimum_nights < 30 AS is_short, prior.minimum_nights < 30 AS was_short
    FROM states AS this ASOF JOIN states AS prior
        ON this.listing_id = prior.listing_id AND this.snapshot_no > prior.snapshot_no)
SELECT neighbourhood_name, room_type,
    {count_if("NOT was_short")} AS from_long, {count_if("was_short")} AS from_short,
    {count_if("is_short AND NOT was_short")} AS to_short, {count_if("was_short AND NOT is_short")} AS to_long,
    count(DISTINCT listing_id) FILTER (WHERE is_short <> was_short) AS switching_listings,
    100 * to_short / nullif(from_long, 0) AS conversion_percent
FROM steps GROUP BY neighbourhood_name, room_type
"""

NEIGHBOURHOOD_RANKING_TREND = f"""
WITH {RAW_CTES},
{measures("states", "snapshot_no, snapshot_date, neighbourhood_name", "host_id", "PARTITION BY snapshot_no")},
ranked AS (
    SELECT *, CAST(row_number() OVER ranking AS INTEGER) AS place FROM measures
    WINDOW ranking AS (PARTITION BY snapshot_no ORDER BY {RANKING_ORDER}, neighbourhood_name))
SELECT this.snapshot_date, this.neighbourhood_name, this.n AS listing_count, this.h AS host_count,
    this.weighted_listings_per_host, this.weighted_rating, this.place, prior.place AS previous_place
FROM ranked AS this LEFT JOIN ranked AS prior
    ON this.neighbourhood_name = prior.neighbourhood_name AND this.snapshot_no = prior.snapshot_no + 1
"""

SHORT_TERM_TREND = f"""
WITH {RAW_CTES},
counts AS (
    SELECT snapshot_no, snapshot_date, neighbourhood_name, room_type, count(*) AS n,
        {count_if("minimum_nights < 30")} AS short
    FROM states GROUP BY ALL),
compared AS (
    SELECT this.*, max(other.short) FILTER (WHERE other.snapshot_no = this.snapshot_no - 1) AS short_before,
        sum(other.short) FILTER (WHERE this.snapshot_date - other.snapshot_date BETWEEN 0 AND 27) AS shorts,
        sum(other.n) FILTER (WHERE this.snapshot_date - other.snapshot_date BETWEEN 0 AND 27) AS pool
    FROM counts AS this JOIN counts AS other
        ON this.neighbourhood_name = other.neighbourhood_name AND this.room_type = other.room_type
    GROUP BY ALL)
SELECT snapshot_date, neighbourhood_name, room_type, n AS listing_count, short AS short_term_count,
    100 * short / n AS short_term_percent,
    CASE WHEN snapshot_no > 1 THEN short - coalesce(short_before, 0) END AS short_term_change,
    100 * shorts / pool AS pooled_percent
FROM compared
"""

STALE_LISTINGS = f"""
WITH facts AS (
    SELECT *, EXISTS (
        SELECT 1 FROM raw_listings WHERE id = listing_id AND snapshot_date = {LATEST_SNAPSHOT_DATE}) AS is_live
    FROM listing_facts)
SELECT neighbourhood_id, count(*) AS listing_count, {count_if("NOT is_live")} AS stale_count,
    count(DISTINCT pseudo_host_id) - count(DISTINCT pseudo_host_id) FILTER (WHERE is_live) AS stale_hosts,
    100 * {count_if("minimum_nights < 30")} / count(*) AS short_term_percent,
    100 * {count_if("is_live AND minimum_nights < 30")} / nullif({count_if("is_live")}, 0)
        AS live_short_term_percent
FROM facts GROUP BY neighbourhood_id
"""

UNRATED_LISTING_BIAS = f"""
WITH {RAW_CTES},
usable AS (
    SELECT * FROM judged WHERE snapshot_date = {LATEST_SNAPSHOT_DATE} AND (is_valid OR is_sound AND is_unrated))
SELECT neighbourhood_name, count(*) AS all_listings, {count_if("is_valid")} AS rated_listings,
    count(DISTINCT host_id) AS all_hosts, count(DISTINCT host_id) FILTER (WHERE is_valid) AS rated_hosts,
    100 * {count_if("minimum_nights < 30")} / all_listings AS all_short_term_percent,
    100 * {count_if("is_valid AND minimum_nights < 30")} / nullif(rated_listings, 0)
        AS rated_short_term_percent
FROM ({last_per_key_sql("usable", "listing_id")}) GROUP BY neighbourhood_name
"""
