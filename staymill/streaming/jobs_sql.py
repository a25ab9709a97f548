"""DuckDB SQL queries that reproduce the final results of `staymill.streaming.jobs`."""

from staymill.plans.shared_sql import (
    LISTING_COLUMNS_SQL,
    RAW_CTES,
    RECEIVED_DATE,
    SHORT_TERM_HOME,
    count_if,
    last_per_key_sql,
    stay_shares,
)

STREAM_CLEAN_LISTINGS = f"WITH {RAW_CTES} SELECT DISTINCT snapshot_date, {LISTING_COLUMNS_SQL} FROM valid_rows"

STREAM_STAY_SHARE = f"""
WITH {RAW_CTES}, listings AS ({last_per_key_sql("valid_rows", "listing_id", first_by="snapshot_date DESC")})
{stay_shares("listings", "neighbourhood_name")}
"""

STREAM_LOAD_QUALITY = f"""
WITH {RAW_CTES}
SELECT CAST(date_trunc('week', {RECEIVED_DATE}) AS DATE) AS week_start, count(*) AS row_count,
    {count_if("is_valid")} AS valid_rows, {count_if("is_unrated")} AS unrated_rows,
    {count_if("is_malformed")} AS malformed_rows,
    {count_if(f"{RECEIVED_DATE} - snapshot_date > 7")} AS late_rows, max(snapshot_date) AS newest_snapshot
FROM judged GROUP BY week_start
"""

STREAM_CONVERSION_ALERTS = f"""
WITH {RAW_CTES}, observations AS (SELECT * FROM states UNION ALL BY NAME SELECT * FROM staged_listings)
SELECT listing_id, snapshot_date, neighbourhood_name, minimum_nights,
    lag(minimum_nights) OVER life AS previous_nights, lag(snapshot_date) OVER life AS previous_date
FROM observations WINDOW life AS (PARTITION BY listing_id ORDER BY snapshot_date NULLS FIRST)
QUALIFY {SHORT_TERM_HOME} AND previous_nights >= 30
"""
