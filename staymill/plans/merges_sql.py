"""DuckDB SQL equivalents of the jobs in `staymill.plans.merges`."""

from staymill.plans.shared_sql import (
    LISTING_COLUMNS_SQL,
    LATEST_SNAPSHOT_DATE,
    RAW_CTES,
    VALUE_COLUMNS_SQL,
    last_per_key_sql,
)

_OUTCOME = f"""
    CASE WHEN listing_id NOT IN (SELECT listing_id FROM staged_listings) THEN 'inserted'
        WHEN listing_id IN (SELECT listing_id FROM offered JOIN staged_listings USING (listing_id, {VALUE_COLUMNS_SQL}))
        THEN 'unchanged' ELSE 'updated' END AS outcome"""

UPSERT_STAGING = f"""
WITH {RAW_CTES}, offered AS ({last_per_key_sql("clean_rows", "listing_id")})
SELECT {LISTING_COLUMNS_SQL}, {_OUTCOME}, load_no FROM offered
UNION ALL
SELECT {LISTING_COLUMNS_SQL}, 'absent', NULL FROM staged_listings ANTI JOIN offered USING (listing_id)
"""

MERGE_IN_SNAPSHOT_ORDER = f"""
WITH {RAW_CTES}, offered AS ({last_per_key_sql("valid_rows", "listing_id", first_by="snapshot_date DESC")})
SELECT {LISTING_COLUMNS_SQL}, snapshot_date FROM offered
UNION ALL
SELECT {LISTING_COLUMNS_SQL}, NULL FROM staged_listings ANTI JOIN offered USING (listing_id)
"""

MERGE_DELETE_MISSING = f"""
WITH {RAW_CTES}, offered AS (SELECT * FROM states WHERE snapshot_date = {LATEST_SNAPSHOT_DATE})
SELECT {LISTING_COLUMNS_SQL}, {_OUTCOME} FROM offered
UNION ALL
SELECT {LISTING_COLUMNS_SQL},
    CASE WHEN {LATEST_SNAPSHOT_DATE} IS NULL
        OR listing_id IN (SELECT id FROM raw_listings WHERE snapshot_date = {LATEST_SNAPSHOT_DATE})
    THEN 'kept' ELSE 'deleted' END
FROM staged_listings ANTI JOIN offered USING (listing_id)
"""

PREVIEW_NEW_KEYS = f"WITH {RAW_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, CAST({column} AS VARCHAR) AS key_text, min(load_no) AS first_load_no,
        count(*) AS valid_rows
    FROM valid_rows ANTI JOIN {table} USING ({column}) GROUP BY {column}"""
    for kind, table, column in (
        ("listing", "listing_facts", "listing_id"),
        ("host", "real_hosts", "host_id"),
        ("neighbourhood", "neighbourhoods", "neighbourhood_name"),
    )
)
