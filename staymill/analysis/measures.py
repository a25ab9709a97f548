"""Compute two weighted measures per neighbourhood and the rankings based on them.

For a neighbourhood with n of all N listings, h hosts and a rating sum s:

    listings per host = n / h        weighted: listings per host * n / N
    mean rating       = s / n        weighted: mean rating * n / N

Each value is rounded to five decimal places, and the weighted values use the rounded means. Window
functions in this module run over one row per neighbourhood, never over individual listings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymill.analysis.hosts import count_host_listings
from staymill.functions.numbers import exact_ratio, to_wide_decimal
from staymill.functions.ratings import rating_sum
from staymill.operators.dominance import count_dominance

LISTINGS = "listing_per_neighbourhood"
HOSTS = "host_per_neighbourhood"
RATING_SUM = "total_review_scores_rating_per_neighbourhood"
TOTAL = "total_listings"
MEAN_LISTINGS = "avg_listing_per_host_per_neighbourhood"
MEAN_RATING = "avg_review_scores_rating_per_neighbourhood"
WEIGHTED_LISTINGS = f"weighted_{MEAN_LISTINGS}"
WEIGHTED_RATING = f"weighted_{MEAN_RATING}"

# Column aliases used outside the four standard reports.
SHORT_NAMES = {
    LISTINGS: "listing_count",
    HOSTS: "host_count",
    WEIGHTED_LISTINGS: "weighted_listings_per_host",
    WEIGHTED_RATING: "weighted_rating",
}

TOP_COUNT = 10


def with_weighted_measures(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the listing total, both means and their weighted values to per-neighbourhood counts."""
    listing_count = F.col(LISTINGS)
    total = F.col(TOTAL)
    return counts.withColumns(
        {
            TOTAL: F.sum(listing_count).over(Window.partitionBy(*within)),
            MEAN_LISTINGS: exact_ratio(listing_count, F.col(HOSTS)),
            MEAN_RATING: exact_ratio(F.col(RATING_SUM), listing_count),
        }
    ).withColumns(
        {
            WEIGHTED_LISTINGS: exact_ratio(
                F.col(MEAN_LISTINGS) * to_wide_decimal(listing_count), total
            ),
            WEIGHTED_RATING: exact_ratio(
                F.col(MEAN_RATING) * to_wide_decimal(listing_count), total
            ),
        }
    )


def neighbourhood_measures(
    listings: DataFrame,
    neighbourhood_col: str = "neighbourhood_id",
    host_col: str = "pseudo_host_id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute both measures in a single scan, with totals partitioned by the `within` columns.

    Unrated listings count towards n and so lower the mean rating. The mean is null if no listing is rated.
    """
    counts = listings.groupBy(*within, neighbourhood_col).agg(
        F.count("*").alias(LISTINGS),
        F.count_distinct(host_col).alias(HOSTS),
        rating_sum().alias(RATING_SUM),
    )
    return with_weighted_measures(counts, within)


def ranking_order(tie_break_col: str) -> list[Column]:
    """Return sort keys: weighted listings per host descending, with ties broken by weighted rating, nulls first."""
    return [
        F.desc(WEIGHTED_LISTINGS),
        F.desc_nulls_first(WEIGHTED_RATING),
        F.asc(tie_break_col),
    ]


def listings_per_host(measures: DataFrame) -> DataFrame:
    return measures.select(
        "neighbourhood_id", LISTINGS, HOSTS, MEAN_LISTINGS, TOTAL, WEIGHTED_LISTINGS
    )


def review_scores(measures: DataFrame) -> DataFrame:
    """Return the rating measures with a rank (`place`) by unweighted mean, unrated neighbourhoods first."""
    rank = F.row_number().over(
        Window.orderBy(F.desc_nulls_first(MEAN_RATING), "neighbourhood_id")
    )
    return measures.select(
        rank.alias("place"),
        "neighbourhood_id",
        LISTINGS,
        RATING_SUM,
        MEAN_RATING,
        TOTAL,
        WEIGHTED_RATING,
    )


def top_neighbourhoods(
    measures: DataFrame,
    name_lookup: DataFrame,
    top_n: int = TOP_COUNT,
    tie_break_col: str = "neighbourhood_id",
) -> DataFrame:
    """Return the `top_n` highest-ranked neighbourhoods among those present in `name_lookup`."""
    order_cols = ranking_order(tie_break_col)
    top_ranked = (
        measures.join(name_lookup, "neighbourhood_id").orderBy(*order_cols).limit(top_n)
    )
    return top_ranked.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("place"),
        "neighbourhood_name",
        "neighbourhood_id",
        WEIGHTED_LISTINGS,
        WEIGHTED_RATING,
    )


def pareto_ranking(measures: DataFrame) -> DataFrame:
    """Count how many others each rated neighbourhood dominates and is dominated by on both weighted measures."""
    rated = measures.filter(F.isnotnull(WEIGHTED_RATING))
    dominance_counts = count_dominance(
        rated, "neighbourhood_id", WEIGHTED_LISTINGS, WEIGHTED_RATING
    )
    return dominance_counts.withColumn(
        "on_front", F.col("dominated_by") == 0
    ).withColumnsRenamed(SHORT_NAMES)


def ranking_without_largest_hosts(facts: DataFrame) -> DataFrame:
    """Rank neighbourhoods before and after excluding the listings of each one's largest host."""
    key = "neighbourhood_id"
    counts = (
        count_host_listings(facts, rating_sum().alias(RATING_SUM))
        .groupBy(key)
        .agg(
            F.sum("listings").alias(LISTINGS),
            F.count("*").alias(HOSTS),
            F.sum(RATING_SUM).alias(RATING_SUM),
            F.max("listings").alias("largest_host_listings"),
        )
    )
    baseline_cols = (
        key,
        "place",
        "weighted_listings_per_host",
        "largest_host_listings",
    )
    adjusted = with_weighted_measures(counts).select(
        key,
        F.row_number().over(Window.orderBy(*ranking_order(key))).alias("place"),
        F.col(WEIGHTED_LISTINGS).alias("weighted_listings_per_host"),
        "largest_host_listings",
        (F.col(LISTINGS) - F.col("largest_host_listings")).alias(LISTINGS),
        (F.col(HOSTS) - 1).alias(HOSTS),
        F.lit(None).alias(RATING_SUM),
    )
    measures = with_weighted_measures(adjusted).select(
        *baseline_cols, F.zeroifnull(WEIGHTED_LISTINGS).alias("weighted_without")
    )
    adjusted_rank = F.row_number().over(
        Window.orderBy(F.desc("weighted_without"), "place")
    )
    return measures.withColumn("place_without", adjusted_rank)
