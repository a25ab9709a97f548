"""DuckDB SQL equivalents of the `staymill.plans.reports` results."""

from staymill.plans.reports import WATCHED_IDS
from staymill.plans.shared_sql import RANKING_ORDER, measures, stay_shares

FACT_MEASURES = measures("listing_facts", "neighbourhood_id", "pseudo_host_id")

_WEIGHTED_LISTINGS = "weighted_avg_listing_per_host_per_neighbourhood"
_WEIGHTED_RATING = "weighted_avg_review_scores_rating_per_neighbourhood"

LISTINGS_PER_HOST = f"""
WITH {FACT_MEASURES}
SELECT neighbourhood_id, n AS listing_per_neighbourhood, h AS host_per_neighbourhood,
    CAST(per_host AS DOUBLE) AS avg_listing_per_host_per_neighbourhood, total AS total_listings,
    weighted_listings_per_host AS {_WEIGHTED_LISTINGS}
FROM measures
"""

REVIEW_SCORES = f"""
WITH {FACT_MEASURES}
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS FIRST, neighbourhood_id) AS INTEGER) AS place,
    neighbourhood_id, n AS listing_per_neighbourhood,
    CAST(s AS DOUBLE) AS total_review_scores_rating_per_neighbourhood,
    CAST(rating AS DOUBLE) AS avg_review_scores_rating_per_neighbourhood, total AS total_listings,
    weighted_rating AS {_WEIGHTED_RATING}
FROM measures
"""

TOP_NEIGHBOURHOODS = f"""
WITH {FACT_MEASURES}
SELECT CAST(row_number() OVER (ORDER BY {RANKING_ORDER}, neighbourhood_id) AS INTEGER) AS place,
    neighbourhood_name, neighbourhood_id, weighted_listings_per_host AS {_WEIGHTED_LISTINGS},
    weighted_rating AS {_WEIGHTED_RATING}
FROM measures JOIN neighbourhoods USING (neighbourhood_id) QUALIFY place <= 10
"""

STAY_SHARE = stay_shares(
    f"listing_facts JOIN ({TOP_NEIGHBOURHOODS}) USING (neighbourhood_id)",
    "neighbourhood_name, neighbourhood_id",
)

STAY_SHARE_LISTED_IDS = stay_shares(
    f"""listing_facts LEFT JOIN neighbourhoods USING (neighbourhood_id)
    WHERE neighbourhood_id IN {WATCHED_IDS}""",
    "neighbourhood_name, neighbourhood_id",
)

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, {column_count} AS column_count, count(*) AS row_count,
        count(DISTINCT neighbourhood_id) AS neighbourhood_count,
        CAST(sum(CAST({measure} AS DECIMAL(18, 5))) AS DOUBLE) AS measure_sum
    FROM ({report_sql})"""
    for name, report_sql, column_count, measure in (
        ("listings_per_host", LISTINGS_PER_HOST, 6, _WEIGHTED_LISTINGS),
        ("review_scores", REVIEW_SCORES, 6, _WEIGHTED_RATING),
        ("top_neighbourhoods", TOP_NEIGHBOURHOODS, 4, _WEIGHTED_LISTINGS),
        ("stay_share", STAY_SHARE, 7, "stay_period_proportion"),
    )
)
