"""DuckDB reference queries for `staymill.plans.delivery_checks`."""

from staymill.plans.shared_sql import (
    RAW_CTES,
    RECEIVED_DATE,
    count_if,
    is_missing,
    is_number,
    number,
)
from staymill.rules import ROOM_TYPES
from staymill.schema import CORE_FIELDS

_FIELDS = " UNION ALL ".join(f"""
    SELECT line_id, '{name}' AS column_name, load_no, CAST({name} AS VARCHAR) AS raw_value
    FROM raw_listings""" for name in CORE_FIELDS)

CHECK_COLUMN_DOMAINS = f"""
SELECT line_id, column_name, load_no,
    CASE WHEN column_name IN ('neighbourhood_cleansed', 'room_type')
            THEN CASE WHEN length(raw_value) > 100 THEN 'too_long' END
        WHEN exact IS NULL THEN 'not_a_number'
        WHEN column_name = 'minimum_nights' AND round(exact) NOT BETWEEN -2147483648 AND 2147483647
            OR column_name = 'review_scores_rating' AND abs(round(exact, 2)) >= 100 THEN 'too_large'
    END AS problem,
    raw_value
FROM (SELECT *, {number("raw_value")} AS exact FROM ({_FIELDS}))
WHERE NOT {is_missing("raw_value")} AND problem IS NOT NULL
"""

_REJECT_REASONS = (
    "missing_field",
    "malformed",
    "repeated",
    "bad_room_type",
    "zero_nights",
    "rating_out_of_range",
)

REJECT_REPORT = f"""
WITH {RAW_CTES},
fates AS (
    SELECT load_no,
        CASE WHEN lacks_more OR is_unrated THEN 'missing_field'
            WHEN is_malformed THEN 'malformed'
            WHEN line_id > min(line_id) OVER equal_rows THEN 'repeated'
            WHEN room_type NOT IN {ROOM_TYPES} THEN 'bad_room_type'
            WHEN nights = 0 THEN 'zero_nights'
            WHEN score NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
        END AS fate
    FROM judged
    WINDOW equal_rows AS (
        PARTITION BY load_no, listing_id, host_id, neighbourhood_name, room_type, nights, score))
SELECT load_no, count(*) AS rows_read,
    {", ".join(f"count(*) FILTER (WHERE fate = '{reason}') AS {reason}" for reason in _REJECT_REASONS)},
    {count_if("fate IS NULL")} AS kept
FROM fates GROUP BY load_no
"""

PROFILE_RAW_COLUMNS = f"""
SELECT load_no, column_name, count(*) AS row_count, count(*) - count(present) AS missing_rows,
    count(DISTINCT present) AS distinct_values, {count_if(is_number("present"))} AS number_rows,
    CAST(max(length(present)) AS INTEGER) AS max_length,
    CASE WHEN count(present) = 0 THEN 'empty'
        WHEN number_rows < count(present) THEN 'text'
        WHEN bool_or(contains(present, '.')) THEN 'decimal' ELSE 'integer' END AS inferred_type
FROM (SELECT *, CASE WHEN NOT {is_missing("raw_value")} THEN raw_value END AS present FROM ({_FIELDS}))
GROUP BY load_no, column_name
"""

NEIGHBOURHOOD_NAME_VARIANTS = f"""
WITH {RAW_CTES},
spellings AS (
    SELECT neighbourhood_name,
        regexp_replace(trim(lower(nfc_normalize(neighbourhood_name)), ' '), ' +', ' ', 'g') AS folded_name,
        {count_if("NOT registers")} AS valid_rows, bool_or(registers) AS is_registered
    FROM (
        SELECT neighbourhood_name, false AS registers FROM valid_rows
        UNION ALL SELECT neighbourhood_name, true FROM neighbourhoods WHERE neighbourhood_name IS NOT NULL)
    GROUP BY neighbourhood_name)
SELECT *, first_value(neighbourhood_name) OVER preference AS preferred_name FROM spellings
WINDOW preference AS (
    PARTITION BY folded_name ORDER BY is_registered DESC, valid_rows DESC, neighbourhood_name)
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
"""

LATE_LOADS = f"""
WITH {RAW_CTES},
marked AS (
    SELECT *, is_valid AND EXISTS (
        SELECT 1 FROM valid_rows AS other WHERE other.listing_id = this.listing_id
            AND other.load_no < this.load_no AND other.snapshot_date > this.snapshot_date) AS sets_back
    FROM judged AS this),
deliveries AS (
    SELECT load_no, snapshot_date, count(*) AS row_count,
        CAST(max({RECEIVED_DATE}) - snapshot_date AS INTEGER) AS delay_days,
        count(DISTINCT listing_id) FILTER (WHERE is_valid) AS listing_count,
        count(DISTINCT listing_id) FILTER (WHERE sets_back) AS overwrites_newer
    FROM marked GROUP BY load_no, snapshot_date)
SELECT this.load_no, this.snapshot_date, this.row_count, this.delay_days,
    {count_if("other.snapshot_date > this.snapshot_date")} > 0 AS is_late,
    {count_if("other.snapshot_date = this.snapshot_date")} > 0 AS is_resent,
    this.listing_count, this.overwrites_newer
FROM deliveries AS this LEFT JOIN deliveries AS other ON other.load_no < this.load_no GROUP BY ALL
"""

FLAG_SUSPECT_LOADS = f"""
WITH {RAW_CTES},
loads AS (
    SELECT load_no, count(*) AS row_count, 100 * {count_if("is_valid")} / count(*) AS valid_percent
    FROM judged GROUP BY load_no),
compared AS (
    SELECT *, median(row_count) OVER recent AS usual_rows,
        median(valid_percent) OVER recent AS usual_valid_percent
    FROM loads WINDOW recent AS (ORDER BY load_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(5 * row_count < 4 * usual_rows, false) AS too_small,
    coalesce(round(usual_valid_percent - valid_percent, 10) > 5, false) AS too_dirty
FROM compared
"""
