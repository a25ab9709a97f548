"""DuckDB reference queries for `staymill.plans.corrections`."""

from staymill.plans.corrections import REHEARSAL_LOADS
from staymill.plans.shared_sql import DETAIL_COLUMNS_SQL, RAW_CTES, last_per_key_sql


def _restored_keys_sql(
    parent_table: str, key: str, value_col: str, child_table: str
) -> str:
    return f"""
    WITH lost AS (SELECT {key} FROM {child_table} EXCEPT SELECT {key} FROM {parent_table}),
    candidates AS (
        SELECT DISTINCT {key}, {value_col} AS candidate
        FROM lost JOIN listing_facts USING ({key}) JOIN staged_listings USING (listing_id)
        WHERE {value_col} IN (SELECT {value_col} FROM staged_listings EXCEPT SELECT {value_col} FROM {parent_table})),
    taken AS (
        FROM candidates
        QUALIFY count(*) OVER (PARTITION BY {key}) = 1 AND count(*) OVER (PARTITION BY candidate) = 1)
    SELECT CAST({key} AS VARCHAR) AS key_text, candidate FROM lost LEFT JOIN taken USING ({key})"""


_PSEUDONYMS = "(SELECT pseudo_host_id FROM listing_facts UNION FROM pseudo_hosts)"

REPAIR_REFERENCES = f"""
WITH names AS ({_restored_keys_sql("neighbourhoods", "neighbourhood_id", "neighbourhood_name", "listing_facts")}),
mappings AS ({_restored_keys_sql("host_mappings", "pseudo_host_id", "host_id", _PSEUDONYMS)}),
repaired AS (FROM host_mappings UNION ALL FROM mappings)
SELECT 'neighbourhoods' AS table_name, key_text, candidate AS recovered_value FROM names
UNION ALL SELECT 'host_mappings', key_text, CAST(candidate AS VARCHAR) FROM mappings
UNION ALL SELECT 'pseudo_hosts', pseudo_host_id, NULL FROM repaired ANTI JOIN pseudo_hosts USING (pseudo_host_id)
UNION ALL
SELECT 'real_hosts', CAST(host_id AS VARCHAR), NULL FROM repaired ANTI JOIN real_hosts USING (host_id)
WHERE host_id IS NOT NULL
"""


def _listing_states_sql(deduplicated_source: str) -> str:
    return f"""
    SELECT listing_id, load_no,
        first_value(host_id) OVER (PARTITION BY listing_id ORDER BY load_no) AS fact_host_id,
        host_id AS staged_host_id, neighbourhood_name, {DETAIL_COLUMNS_SQL}
    FROM {deduplicated_source} QUALIFY load_no = max(load_no) OVER (PARTITION BY listing_id)"""


RETRACT_LOADS = f"""
WITH {RAW_CTES},
winners AS MATERIALIZED ({last_per_key_sql("clean_rows", "listing_id, load_no")}),
loaded AS ({_listing_states_sql("winners")}),
remaining AS ({_listing_states_sql(f"winners WHERE load_no NOT IN {REHEARSAL_LOADS}")}),
same AS (SELECT * EXCLUDE load_no FROM loaded INTERSECT SELECT * EXCLUDE load_no FROM remaining)
SELECT listing_id,
    CASE WHEN remaining.load_no IS NULL THEN 'removed'
         WHEN listing_id IN (SELECT listing_id FROM same) THEN 'unchanged' ELSE 'changed' END AS outcome,
    remaining.* EXCLUDE listing_id
FROM loaded LEFT JOIN remaining USING (listing_id)
"""
