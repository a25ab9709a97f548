"""DuckDB SQL equivalents of the jobs in `staymill.plans.intake`."""

from staymill.plans.shared_sql import LISTING_COLUMNS_SQL, RAW_CTES, ratio
from staymill.rules import ROOM_TYPES

CLEAN_LISTINGS = (
    f"WITH {RAW_CTES} SELECT line_id, load_no, {LISTING_COLUMNS_SQL} FROM clean_rows"
)

CLEAN_FILL_MEAN_RATING = f"""
WITH {RAW_CTES},
fills AS (
    SELECT load_no, {ratio("sum(review_scores_rating)", "count(*)", places=2)} AS fill
    FROM clean_rows GROUP BY load_no),
filled AS (
    SELECT * REPLACE (fill AS review_scores_rating) FROM judged JOIN fills USING (load_no)
    WHERE is_sound AND is_unrated
    QUALIFY line_id = min(line_id) OVER (
        PARTITION BY load_no, listing_id, host_id, neighbourhood_name, room_type, nights))
SELECT line_id, load_no, {LISTING_COLUMNS_SQL}, false AS rating_filled FROM clean_rows
UNION ALL
SELECT line_id, load_no, {LISTING_COLUMNS_SQL}, true FROM filled
"""

_SPELLINGS = " ".join(
    f"WHEN '{room_type.lower()}' THEN '{room_type}'" for room_type in ROOM_TYPES
)

REPAIR_REJECTED_ROWS = rf"""
WITH repaired AS (
    SELECT * REPLACE (room AS room_type, nights AS minimum_nights, rating AS review_scores_rating),
        concat_ws(',', CASE WHEN room <> room_type THEN 'room_type' END,
            CASE WHEN nights <> minimum_nights THEN 'minimum_nights' END,
            CASE WHEN rating <> review_scores_rating THEN 'review_scores_rating' END) AS repaired_columns
    FROM (
        SELECT *,
            CASE lower(trim(regexp_replace(room_type, ' +', ' ', 'g'))) {_SPELLINGS}
                ELSE room_type END AS room,
            regexp_replace(minimum_nights, '^ *(\d+) *nights? *$', '\1', 'i') AS nights,
            regexp_replace(review_scores_rating, '^ *(\d+),(\d+) *$', '\1.\2') AS rating
        FROM raw_listings)),
{RAW_CTES.replace("raw_listings", "repaired")}
SELECT line_id, load_no, {LISTING_COLUMNS_SQL}, repaired_columns
FROM valid_rows JOIN (SELECT line_id, repaired_columns FROM repaired) USING (line_id)
WHERE repaired_columns <> ''
"""
