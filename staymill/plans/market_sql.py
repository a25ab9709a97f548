"""DuckDB SQL equivalents of the jobs in `staymill.plans.market`."""

from staymill.plans.market import NIGHT_LIMITS
from staymill.plans.reports_sql import FACT_MEASURES
from staymill.plans.shared_sql import (
    RANKING_ORDER,
    STAY_PERIOD,
    count_if,
    measures,
    ratio,
)
from staymill.rules import ROOM_TYPES

STAY_SHARE_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT *, CAST({ratio("100 * short_term_count", "listing_count")} AS DOUBLE) AS short_term_percent
    FROM (
        SELECT '{grain}' AS grain, {keys}, count(*) AS listing_count,
            count(DISTINCT pseudo_host_id) AS host_count,
            {count_if("minimum_nights < 30")} AS short_term_count
        FROM listing_facts GROUP BY ALL HAVING count(*) > 0)"""
    for grain, keys in (
        ("neighbourhood_room", "neighbourhood_id, room_type"),
        ("neighbourhood", "neighbourhood_id, NULL AS any_room"),
        ("room", "NULL AS anywhere, room_type"),
        ("total", "NULL AS anywhere, NULL AS any_room"),
    )
)

_CELLS = ", ".join(
    f"count(*) FILTER (WHERE room_type = '{room_type}' AND {STAY_PERIOD} = '{period}-term') AS {prefix}_{period}"
    for prefix, room_type in zip(("entire", "private", "shared", "hotel"), ROOM_TYPES)
    for period in ("short", "long")
)

ROOM_TYPE_MATRIX = f"""
SELECT neighbourhood_id, neighbourhood_name, {_CELLS},
    count(listing_id) - {count_if(f"room_type IN {ROOM_TYPES}")} AS other_count,
    count(listing_id) AS listing_count
FROM neighbourhoods FULL JOIN listing_facts USING (neighbourhood_id) GROUP BY ALL
"""

STAY_THRESHOLD_CURVE = f"""
SELECT neighbourhood_id, night_limit, count(*) AS home_count,
    {count_if("minimum_nights < night_limit")} AS homes_reached,
    count(DISTINCT pseudo_host_id) FILTER (WHERE minimum_nights < night_limit) AS hosts_reached,
    100 * homes_reached / home_count AS reached_percent
FROM listing_facts, (SELECT unnest({list(NIGHT_LIMITS)}) AS night_limit)
WHERE room_type = 'Entire home/apt' GROUP BY neighbourhood_id, night_limit
"""

NEIGHBOURHOOD_DOMINANCE = f"""
WITH {FACT_MEASURES},
points AS (
    SELECT neighbourhood_id, weighted_listings_per_host AS x, weighted_rating AS y
    FROM measures WHERE s IS NOT NULL)
SELECT a.neighbourhood_id, a.x AS weighted_listings_per_host, a.y AS weighted_rating,
    {count_if("b.x >= a.x AND b.y >= a.y AND (b.x > a.x OR b.y > a.y)")} AS dominated_by,
    {count_if("b.x <= a.x AND b.y <= a.y AND (b.x < a.x OR b.y < a.y)")} AS dominates,
    dominated_by = 0 AS on_front
FROM points AS a, points AS b GROUP BY a.neighbourhood_id, a.x, a.y
"""

RANKING_WITHOUT_LARGEST_HOSTS = f"""
WITH largest AS MATERIALIZED (
    SELECT neighbourhood_id, pseudo_host_id, count(*) AS largest_host_listings
    FROM listing_facts GROUP BY neighbourhood_id, pseudo_host_id
    QUALIFY row_number() OVER (PARTITION BY neighbourhood_id ORDER BY count(*) DESC) = 1),
remaining AS (SELECT * FROM listing_facts ANTI JOIN largest USING (neighbourhood_id, pseudo_host_id)),
standing AS (
    WITH {FACT_MEASURES}
    SELECT neighbourhood_id, weighted_listings_per_host,
        CAST(row_number() OVER (ORDER BY {RANKING_ORDER}, neighbourhood_id) AS INTEGER) AS place
    FROM measures),
reduced AS (
    WITH {measures("remaining", "neighbourhood_id", "pseudo_host_id")}
    SELECT neighbourhood_id, weighted_listings_per_host AS weight FROM measures)
SELECT neighbourhood_id, place, weighted_listings_per_host, largest_host_listings,
    coalesce(weight, 0) AS weighted_without,
    CAST(row_number() OVER (ORDER BY coalesce(weight, 0) DESC, place) AS INTEGER) AS place_without
FROM standing JOIN largest USING (neighbourhood_id) LEFT JOIN reduced USING (neighbourhood_id)
"""
