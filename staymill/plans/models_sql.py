"""DuckDB SQL equivalent of the one `staymill.plans.models` result that can be computed exactly."""

from staymill.plans.shared_sql import (
    LATEST_SNAPSHOT_DATE,
    RAW_CTES,
    SHORT_TERM_HOME,
    ratio,
)

FORECAST_SHORT_TERM_SUPPLY = f"""
WITH {RAW_CTES},
homes AS (SELECT * FROM states WHERE {SHORT_TERM_HOME}),
series AS (
    SELECT neighbourhood_name, snapshot_date - {LATEST_SNAPSHOT_DATE} AS x, count(listing_id) AS y
    FROM snapshots CROSS JOIN (SELECT DISTINCT neighbourhood_name FROM homes)
    LEFT JOIN homes USING (snapshot_date, neighbourhood_name) GROUP BY neighbourhood_name, snapshot_date),
fits AS (
    SELECT neighbourhood_name, arg_max(y, x) AS latest_count,
        count(*) * sum(x * x) - sum(x) * sum(x) AS determinant,
        count(*) * sum(x * y) - sum(x) * sum(y) AS rise, sum(y) * sum(x * x) - sum(x) * sum(x * y) AS height
    FROM series GROUP BY neighbourhood_name)
SELECT neighbourhood_name, latest_count,
    CAST(coalesce({ratio("7 * rise", "nullif(determinant, 0)")}, 0) AS DOUBLE) AS weekly_slope,
    CAST(coalesce({ratio("greatest(height + 28 * rise, 0)", "nullif(determinant, 0)")}, latest_count)
        AS DOUBLE) AS forecast
FROM fits
"""
