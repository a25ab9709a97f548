"""DuckDB SQL equivalents of the jobs in `staymill.plans.loads`."""

from staymill.plans.shared_sql import (
    DETAIL_COLUMNS_SQL,
    LISTING_COLUMNS_SQL,
    RANKING_ORDER,
    RAW_CTES,
    VALUE_COLUMNS_SQL,
    count_if,
    last_per_key_sql,
    measures,
    stay_shares,
)

_WINNER_CTES = (
    f"{RAW_CTES}, winners AS ({last_per_key_sql('clean_rows', 'listing_id, load_no')})"
)

LOAD_WAREHOUSE = f"""
WITH {_WINNER_CTES},
first_load AS (SELECT min(load_no) AS load_no FROM raw_listings HAVING count(*) > 0),
offers AS (
    SELECT load_no, listing_id, {VALUE_COLUMNS_SQL} FROM winners
    UNION ALL
    SELECT load_no, listing_id, {VALUE_COLUMNS_SQL}
    FROM (SELECT * FROM staged_listings, first_load) ANTI JOIN winners USING (listing_id, load_no)
    WHERE host_id IS NOT NULL AND neighbourhood_name IS NOT NULL),
old_facts AS (
    SELECT listing_id, {VALUE_COLUMNS_SQL} FROM listing_facts
    LEFT JOIN host_mappings USING (pseudo_host_id) LEFT JOIN neighbourhoods USING (neighbourhood_id)),
steps AS (SELECT NULL AS load_no, * FROM old_facts UNION ALL SELECT * FROM offers),
facts AS (
    SELECT * REPLACE (first_value(host_id) OVER life AS host_id) FROM steps
    WINDOW life AS (PARTITION BY listing_id ORDER BY load_no NULLS FIRST)
    QUALIFY lead(listing_id) OVER life IS NULL)
SELECT {LISTING_COLUMNS_SQL} FROM facts
"""

RESUME_INTERRUPTED_RUN = f"""
WITH {_WINNER_CTES},
compared AS (
    SELECT load_no, ({VALUE_COLUMNS_SQL}) AS latest,
        lag(({VALUE_COLUMNS_SQL})) OVER (PARTITION BY listing_id ORDER BY load_no) AS earlier
    FROM winners),
loads AS (SELECT load_no AS this_load, count(*) AS rows_read FROM raw_listings GROUP BY load_no)
SELECT this_load AS load_no, rows_read,
    (SELECT count(*) FROM clean_rows WHERE load_no = this_load) AS clean_rows,
    (SELECT {count_if("earlier IS NULL")} FROM compared WHERE load_no = this_load) AS inserted,
    (SELECT {count_if("earlier <> latest")} FROM compared WHERE load_no = this_load) AS updated,
    (SELECT {count_if("earlier = latest")} FROM compared WHERE load_no = this_load) AS unchanged,
    (SELECT count(DISTINCT listing_id) FROM winners WHERE load_no <= this_load) AS listings_total,
    (SELECT count(DISTINCT host_id) FROM winners WHERE load_no <= this_load) AS hosts_total,
    (SELECT count(DISTINCT neighbourhood_name) FROM winners WHERE load_no <= this_load)
        AS neighbourhoods_total
FROM loads
"""

RAW_TO_STAY_SHARE = f"""
WITH {_WINNER_CTES},
first_hosts AS (SELECT listing_id, arg_min(host_id, load_no) AS first_host FROM winners GROUP BY listing_id),
listings AS (SELECT * FROM ({last_per_key_sql("winners", "listing_id")}) JOIN first_hosts USING (listing_id)),
{measures("listings", "neighbourhood_name", "first_host")},
leaders AS (
    SELECT neighbourhood_name,
        CAST(row_number() OVER (ORDER BY {RANKING_ORDER}, neighbourhood_name) AS INTEGER) AS place
    FROM measures QUALIFY place <= 10)
{stay_shares("listings JOIN leaders USING (neighbourhood_name)", "place, neighbourhood_name")}
"""

EXPORT_FOR_DATABASE = f"""
WITH given AS (
    SELECT 'staged_listings' AS table_name, CAST(listing_id AS VARCHAR) AS row_key, *,
        CASE WHEN length(neighbourhood_name) > 100 OR length(room_type) > 100 THEN 'too_long' END AS refusal
    FROM staged_listings
    UNION ALL BY NAME
    SELECT 'listing_facts' AS table_name, CAST(listing_id AS VARCHAR) AS row_key, *,
        CASE WHEN pseudo_host_id NOT IN (FROM pseudo_hosts) THEN 'unknown_host'
             WHEN neighbourhood_id NOT IN (SELECT neighbourhood_id FROM neighbourhoods)
             THEN 'unknown_neighbourhood' END AS refusal
    FROM listing_facts
    UNION ALL BY NAME
    SELECT 'neighbourhoods' AS table_name, CAST(neighbourhood_id AS VARCHAR) AS row_key, * FROM neighbourhoods
    UNION ALL BY NAME SELECT 'real_hosts' AS table_name, CAST(host_id AS VARCHAR) AS row_key, * FROM real_hosts
    UNION ALL BY NAME SELECT 'host_mappings' AS table_name, pseudo_host_id AS row_key, * FROM host_mappings
    UNION ALL BY NAME SELECT 'pseudo_hosts' AS table_name, pseudo_host_id AS row_key, * FROM pseudo_hosts)
SELECT table_name, row_key, coalesce(refusal, 'exported') AS outcome, listing_id, host_id, pseudo_host_id,
    neighbourhood_id, neighbourhood_name, {DETAIL_COLUMNS_SQL}
FROM given
"""
