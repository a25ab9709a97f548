"""DuckDB SQL equivalents of the `staymill.plans.warehouse_checks` results."""

from itertools import permutations

from staymill.plans.shared_sql import count_if
from staymill.rules import ROOM_TYPES
from staymill.schema import (
    LISTING_COLUMNS,
    LISTING_FACTS,
    LISTING_VALUES,
    STAGED_LISTINGS,
)

CHECK_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_keys,
        count({column}) FILTER (WHERE copy_no = 2) AS repeated_keys,
        count({column}) FILTER (WHERE copy_no > 1) AS surplus_rows,
        repeated_keys = 0 AND (null_keys = 0 OR {nullable}) AS passed
    FROM (SELECT {column}, row_number() OVER (PARTITION BY {partition_prefix}{column}) AS copy_no FROM {table})"""
    for table, column, partition_prefix, nullable in (
        ("staged_listings", "listing_id", "", False),
        ("listing_facts", "listing_id", "", False),
        ("neighbourhoods", "neighbourhood_id", "", False),
        ("neighbourhoods", "neighbourhood_name", "", True),
        ("real_hosts", "host_id", "", False),
        ("host_mappings", "pseudo_host_id", "", False),
        ("host_mappings", "host_id", "", True),
        ("pseudo_hosts", "pseudo_host_id", "", False),
        ("raw_listings", "id", "load_no, ", False),
    )
)

CHECK_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
        CAST({column} AS VARCHAR) AS dangling_value, count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child, column, parent in (
        ("listing_facts", "pseudo_host_id", "pseudo_hosts"),
        ("listing_facts", "neighbourhood_id", "neighbourhoods"),
        ("host_mappings", "host_id", "real_hosts"),
        ("pseudo_hosts", "pseudo_host_id", "host_mappings"),
    )
)

_INVALID_CONDITIONS = {
    "room_type": f"room_type NOT IN {ROOM_TYPES}",
    "minimum_nights": "minimum_nights = 0",
    "review_scores_rating": "review_scores_rating NOT BETWEEN 1 AND 5",
    "neighbourhood_name": "length(neighbourhood_name) > 100",
    "pseudo_host_id": "NOT regexp_full_match(pseudo_host_id, '[0-9a-f]{32}')",
}

CHECK_STORED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_rows, {count_if(_INVALID_CONDITIONS.get(column, "false"))} AS bad_rows,
        column_name IN ('listing_id', 'pseudo_host_id', 'neighbourhood_id') AS is_required,
        bad_rows = 0 AND (null_rows = 0 OR NOT is_required) AS passed
    FROM {table.name}"""
    for table in (STAGED_LISTINGS, LISTING_FACTS)
    for column in table.columns
)

RECONCILE_FACTS_WITH_STAGING = """
WITH facts AS (
    SELECT * FROM listing_facts
    LEFT JOIN host_mappings USING (pseudo_host_id) LEFT JOIN neighbourhoods USING (neighbourhood_id))
SELECT listing_id, 'only_staged' AS difference, NULL AS staged_value, NULL AS fact_value
FROM staged_listings ANTI JOIN facts USING (listing_id)
UNION ALL
SELECT listing_id, 'only_fact', NULL, NULL FROM facts ANTI JOIN staged_listings USING (listing_id)
""" + "".join(
    f"""
    UNION ALL
    SELECT listing_id, '{column}', CAST(staged.{column} AS VARCHAR), CAST(facts.{column} AS VARCHAR)
    FROM staged_listings AS staged JOIN facts USING (listing_id)
    WHERE staged.{column} IS DISTINCT FROM facts.{column}"""
    for column in LISTING_VALUES
)

CHECK_DEPENDENCIES = " UNION ALL ".join(
    f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
        CAST(coalesce(sum(total), 0) AS BIGINT) AS rows_compared, count(*) AS determinant_values,
        {count_if("dependents > 1")} AS violating_values,
        CAST(coalesce(sum(total - most), 0) AS BIGINT) AS rows_to_remove, violating_values = 0 AS holds
    FROM (
        SELECT sum(n) AS total, max(n) AS most, count(*) AS dependents
        FROM (
            SELECT {determinant}, count(*) AS n FROM staged_listings
            WHERE {determinant} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY {determinant}, {dependent})
        GROUP BY {determinant})"""
    for determinant, dependent in permutations(LISTING_COLUMNS, 2)
)
