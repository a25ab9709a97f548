"""DuckDB SQL equivalents of the `staymill.plans.privacy` results."""

from staymill.plans.shared_sql import (
    DETAIL_COLUMNS_SQL,
    SHORT_TERM_HOME,
    STAY_PERIOD,
    count_if,
)

PSEUDONYMISE_KEYED = f"""
SELECT listing_id, left(sha256('example-secret' || host_id), 32) AS pseudo_host_id, neighbourhood_name,
    {DETAIL_COLUMNS_SQL}
FROM staged_listings
"""

REASSIGN_TRANSFERRED_LISTINGS = """
SELECT listing_id, neighbourhood_id, fact.pseudo_host_id AS old_pseudo_host_id,
    pair.pseudo_host_id AS new_pseudo_host_id
FROM listing_facts AS fact JOIN staged_listings USING (listing_id) JOIN host_mappings AS pair USING (host_id)
WHERE fact.pseudo_host_id <> pair.pseudo_host_id
"""

PURGE_DEPARTED_HOSTS = """
WITH departed AS (
    SELECT host_id AS host FROM real_hosts UNION SELECT host_id FROM host_mappings
    UNION SELECT host_id FROM staged_listings EXCEPT SELECT host_id FROM raw_listings)
SELECT host AS host_id,
    EXISTS (SELECT 1 FROM real_hosts WHERE host_id = host) AS in_real_hosts,
    EXISTS (SELECT 1 FROM host_mappings WHERE host_id = host) AS was_mapped,
    (SELECT count(*) FROM staged_listings WHERE host_id = host) AS staged_rows,
    (SELECT count(*) FROM listing_facts JOIN host_mappings USING (pseudo_host_id) WHERE host_id = host)
        AS unlinked_facts
FROM departed WHERE host IS NOT NULL
"""

REIDENTIFY_LARGE_HOSTS = f"""
SELECT pseudo_host_id, host_id, count(*) AS short_term_homes,
    count(DISTINCT neighbourhood_id) AS neighbourhood_count
FROM listing_facts LEFT JOIN host_mappings USING (pseudo_host_id)
WHERE {SHORT_TERM_HOME} GROUP BY pseudo_host_id, host_id HAVING count(*) >= 3
"""

REIDENTIFICATION_RISK = f"""
WITH crowds AS (
    SELECT *, count(DISTINCT pseudo_host_id) OVER (
        PARTITION BY neighbourhood_id, room_type, minimum_nights, review_scores_rating) AS crowd
    FROM listing_facts),
marked AS (SELECT *, min(crowd) OVER (PARTITION BY pseudo_host_id) = 1 AS is_exposed FROM crowds)
SELECT neighbourhood_id, count(*) AS listing_count, {count_if("crowd = 1")} AS singled_out,
    {count_if("crowd < 5")} AS in_small_crowd, {count_if("is_exposed")} AS exposed,
    count(DISTINCT pseudo_host_id) FILTER (WHERE is_exposed) AS exposed_hosts
FROM marked GROUP BY neighbourhood_id
"""

ANONYMOUS_RELEASE = f"""
WITH banded AS (
    SELECT *, {STAY_PERIOD} AS stay_period, floor(review_scores_rating * 2) / 2 AS band FROM listing_facts),
fine AS (
    SELECT *, count(DISTINCT pseudo_host_id) OVER (
        PARTITION BY neighbourhood_id, room_type, stay_period, band) >= 5 AS keeps_band
    FROM banded),
coarse AS (
    SELECT *, count(DISTINCT pseudo_host_id) OVER (
        PARTITION BY neighbourhood_id, room_type, stay_period, keeps_band) >= 5 AS keeps_place
    FROM fine),
masked AS (
    SELECT CASE WHEN keeps_band THEN 'rating' WHEN keeps_place THEN 'neighbourhood' ELSE 'city' END AS grain,
        CASE WHEN keeps_place THEN neighbourhood_id END AS neighbourhood_id, room_type, stay_period,
        CASE WHEN keeps_band THEN CAST(band AS DOUBLE) END AS rating_band, pseudo_host_id
    FROM coarse)
SELECT grain, neighbourhood_id, room_type, stay_period, rating_band, count(*) AS listing_count,
    count(DISTINCT pseudo_host_id) AS host_count
FROM masked GROUP BY ALL HAVING host_count >= 5
"""
