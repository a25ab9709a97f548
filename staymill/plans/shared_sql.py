"""Shared SQL expressions and CTEs for the DuckDB queries.

The queries implement the definitions directly, including any self-joins and pairwise comparisons,
so they are intended for small tables only.
"""

from staymill.rules import MISSING_TOKENS, ROOM_TYPES

VALUE_COLUMNS_SQL = (
    "host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating"
)
DETAIL_COLUMNS_SQL = "room_type, minimum_nights, CAST(review_scores_rating AS DOUBLE) AS review_scores_rating"
LISTING_COLUMNS_SQL = f"listing_id, host_id, neighbourhood_name, {DETAIL_COLUMNS_SQL}"
STAY_PERIOD = "CASE WHEN minimum_nights < 30 THEN 'short-term' ELSE 'long-term' END"
SHORT_TERM_HOME = "room_type = 'Entire home/apt' AND minimum_nights < 30"
LATEST_SNAPSHOT_DATE = "(SELECT max(snapshot_date) FROM raw_listings)"
RECEIVED_DATE = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"


def is_missing(column: str) -> str:
    return f"({column} IS NULL OR {column} IN {MISSING_TOKENS})"


def is_number(column: str) -> str:
    return f"regexp_full_match({column}, ' *[+-]?[0-9]{{1,19}}([.][0-9]{{1,18}})? *')"


def number(column: str) -> str:
    return f"CASE WHEN {is_number(column)} THEN TRY_CAST(trim({column}) AS DECIMAL(38, 18)) END"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def ratio(numerator: str, denominator: str, places: int = 5) -> str:
    """Build SQL for a quotient rounded once, half away from zero, using integer arithmetic."""
    scaled = f"CAST(CAST({numerator} AS DECIMAL(30, 5)) * {10**places} AS HUGEINT)"
    divisor = f"CAST({denominator} AS HUGEINT)"
    scaled_quotient = (
        f"sign({scaled}) * ((2 * abs({scaled}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(CAST({scaled_quotient} AS DECIMAL(18, 0)) * {10**-places:.{places}f})"


def last_per_key_sql(source: str, keys: str, first_by: str = "") -> str:
    order_by = ", ".join(filter(None, (first_by, "load_no DESC, line_id DESC")))
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def measures(source: str, keys: str, host_column: str, window_spec: str = "") -> str:
    """Build the `measures` CTE with both averages per neighbourhood, unweighted and weighted.

    Also includes the listing count (n), host count (h), rating sum (s) and overall listing count (total).
    """
    return f"""
counts AS (
    SELECT {keys}, count(*) AS n, count(DISTINCT {host_column}) AS h, sum(review_scores_rating) AS s,
        CAST(sum(count(*)) OVER ({window_spec}) AS BIGINT) AS total
    FROM {source} GROUP BY {keys}),
means AS (SELECT *, {ratio("n", "h")} AS per_host, {ratio("s", "n")} AS rating FROM counts),
measures AS (
    SELECT *, CAST({ratio("per_host * n", "total")} AS DOUBLE) AS weighted_listings_per_host,
        CAST({ratio("rating * n", "total")} AS DOUBLE) AS weighted_rating
    FROM means)"""


def stay_shares(source: str, keys: str) -> str:
    total_column = "stay_period_count_per_neighbourhood_and_room_type"
    return f"""
SELECT *, CAST({ratio("100 * stay_period_count", total_column)} AS DOUBLE) AS stay_period_proportion
FROM (
    SELECT {keys}, room_type, {STAY_PERIOD} AS stay_period, count(*) AS stay_period_count,
        CAST(sum(count(*)) OVER (PARTITION BY {keys}, room_type) AS BIGINT) AS {total_column}
    FROM {source} GROUP BY {keys}, room_type, stay_period)"""


RANKING_ORDER = "weighted_listings_per_host DESC, weighted_rating DESC NULLS FIRST"

RAW_CTES = f"""
numbers AS (
    SELECT line_id, load_no, snapshot_date, received_at, id AS listing_id, host_id,
        neighbourhood_cleansed AS neighbourhood_name, room_type,
        {number("minimum_nights")} AS nights, {number("review_scores_rating")} AS score,
        {is_missing("minimum_nights")} AS lacks_nights, {is_missing("review_scores_rating")} AS is_unrated
    FROM raw_listings),
typed AS (
    SELECT *, TRY_CAST(round(nights) AS INTEGER) AS minimum_nights,
        TRY_CAST(round(score, 2) AS DECIMAL(4, 2)) AS review_scores_rating,
        listing_id IS NULL OR host_id IS NULL OR lacks_nights OR {is_missing("room_type")}
            OR {is_missing("neighbourhood_name")} AS lacks_more,
        (NOT lacks_nights AND TRY_CAST(round(nights) AS INTEGER) IS NULL)
            OR (NOT is_unrated AND score IS NULL)
            OR coalesce(length(neighbourhood_name) > 100, false) AS is_malformed
    FROM numbers),
judged AS (
    SELECT *, NOT lacks_more AND NOT is_malformed AND room_type IN {ROOM_TYPES} AND nights <> 0 AS is_sound,
        is_sound AND NOT is_unrated AND score BETWEEN 1 AND 5 AS is_valid
    FROM typed),
valid_rows AS (SELECT * FROM judged WHERE is_valid),
clean_rows AS (
    SELECT * FROM valid_rows
    QUALIFY line_id = min(line_id) OVER (
        PARTITION BY load_no, listing_id, host_id, neighbourhood_name, room_type, nights, score)),
snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM raw_listings GROUP BY snapshot_date),
states AS (
    SELECT snapshot_no, snapshot_date, listing_id, {VALUE_COLUMNS_SQL}
    FROM ({last_per_key_sql("valid_rows", "listing_id, snapshot_date")}) JOIN snapshots USING (snapshot_date))"""
