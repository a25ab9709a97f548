"""Analyse how listings are distributed across pseudonymised hosts.

Every analysis first aggregates to one row per host and neighbourhood. Partial aggregation runs before
that shuffle, so skewed hosts or neighbourhoods do not overload a single task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymill.functions.numbers import (
    exact_percent,
    exact_ratio,
    percent,
    sum_if,
    to_wide_decimal,
)
from staymill.functions.ratings import rating_sum
from staymill.functions.records import record
from staymill.functions.stays import is_short_term_home
from staymill.operators.skew import lookup_join
from staymill.rules import SHORT_TERM_NIGHTS
from staymill.sources.scratch import materialise


def count_host_listings(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per host and neighbourhood with its `listings` count and any `extra_aggs`."""
    return facts.groupBy("pseudo_host_id", "neighbourhood_id").agg(
        F.count("*").alias("listings"), *extra_aggs
    )


def build_host_portfolios(
    facts: DataFrame, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Return one row per host with portfolio metrics and its `size_rank` among all hosts.

    Ranks are computed per distinct portfolio size to avoid a global sort of hosts. With n listings
    there are fewer than sqrt(2n) distinct sizes.
    """
    per_neighbourhood = count_host_listings(
        facts,
        F.count_if(is_short_term_home(night_limit)).alias("short_term_homes"),
        rating_sum().alias("rating_sum"),
        F.count("review_scores_rating").alias("ratings"),
    )
    main_neighbourhood = F.min(F.struct(-F.col("listings"), "neighbourhood_id"))[
        "neighbourhood_id"
    ]
    hosts = materialise(
        per_neighbourhood.groupBy("pseudo_host_id").agg(
            F.sum("listings").alias("listing_count"),
            F.count("*").alias("neighbourhood_count"),
            F.sum("short_term_homes").alias("short_term_homes"),
            F.try_divide(F.sum("rating_sum").cast("double"), F.sum("ratings")).alias(
                "mean_rating"
            ),
            main_neighbourhood.alias("main_neighbourhood_id"),
        )
    )
    larger_hosts = F.sum("count").over(Window.orderBy(F.desc("listing_count"))) - F.col(
        "count"
    )
    size_histogram = hosts.groupBy("listing_count").count()
    ranks = materialise(
        size_histogram.select("listing_count", (larger_hosts + 1).alias("size_rank"))
    )
    return lookup_join(hosts, ranks, "listing_count").select(
        *hosts.columns, "size_rank"
    )


def compute_host_concentration(facts: DataFrame) -> DataFrame:
    """Compute four measures of listing concentration among hosts for each neighbourhood.

    The Gini coefficient needs the sum of pairwise differences between hosts. Each host's listing count
    is added once per smaller host and subtracted once per larger host, so a size histogram suffices.
    """
    size, hosts = F.col("listings"), F.col("hosts")
    neighbourhood_window = Window.partitionBy("neighbourhood_id")
    cumulative_hosts = F.sum(hosts).over(neighbourhood_window.orderBy(size))
    smaller_hosts = cumulative_hosts - hosts
    larger_hosts = F.sum(hosts).over(neighbourhood_window) - cumulative_hosts
    histogram = (
        count_host_listings(facts)
        .withColumn(
            "has_several", F.sum(size).over(Window.partitionBy("pseudo_host_id")) > 1
        )
        .groupBy("neighbourhood_id", size)
        .agg(
            F.count("*").alias("hosts"),
            sum_if(F.col("has_several"), size).alias("of_multi_hosts"),
        )
        .withColumn(
            "differences",
            to_wide_decimal(size * hosts) * (smaller_hosts - larger_hosts),
        )
    )
    listing_count = F.sum(size * hosts)
    host_count = F.sum(hosts)
    sum_squares = F.sum(to_wide_decimal(size * hosts) * size)
    return histogram.groupBy("neighbourhood_id").agg(
        listing_count.alias("listing_count"),
        host_count.alias("host_count"),
        exact_percent(F.sum("of_multi_hosts"), listing_count).alias(
            "multi_listing_percent"
        ),
        exact_percent(F.max(size), listing_count).alias("top_host_percent"),
        exact_ratio(sum_squares, to_wide_decimal(listing_count) * listing_count).alias(
            "herfindahl"
        ),
        exact_ratio(
            F.sum("differences"), to_wide_decimal(host_count) * listing_count
        ).alias("gini"),
    )


def top_hosts(
    facts: DataFrame, top_n: int, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Return the `top_n` hosts with the most short-term entire homes in each neighbourhood.

    Spark applies the limit on `place` within each task before the shuffle, so a large neighbourhood
    does not send all its hosts to a single task.
    """
    homes = facts.filter(is_short_term_home(night_limit))
    neighbourhood_window = Window.partitionBy("neighbourhood_id")
    rank = F.row_number().over(
        neighbourhood_window.orderBy(F.desc("listings"), "pseudo_host_id")
    )
    top_ranked = (
        count_host_listings(homes)
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .withColumn(
            "so_far", F.sum("listings").over(neighbourhood_window.orderBy("place"))
        )
    )
    return top_ranked.join(
        homes.groupBy("neighbourhood_id").count(), "neighbourhood_id"
    ).select(
        "neighbourhood_id",
        "place",
        "pseudo_host_id",
        F.col("listings").alias("short_term_homes"),
        percent(F.col("listings"), F.col("count")).alias("share_percent"),
        percent(F.col("so_far"), F.col("count")).alias("cumulative_percent"),
    )


def cap_impact(
    facts: DataFrame, caps: Iterable[int], night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Compute bounds on the short-term entire homes that each per-host cap would free in each neighbourhood.

    Hosts over the cap choose which homes to keep. The lower bound assumes they all prefer to keep
    their homes in that neighbourhood; the upper bound assumes they give those up first.
    """
    caps = sorted(set(caps))
    if not caps or caps[0] < 0:
        raise ValueError("name at least one cap, and none below zero")
    local_count = F.col("listings")
    host_total = F.col("everywhere")
    scenarios = (
        record(
            cap=cap,
            short_term_homes=F.sum(local_count),
            hosts_over_cap=F.count_if(host_total > cap),
            fewest_freed=sum_if(local_count > cap, local_count - cap),
            most_freed=sum_if(host_total > cap, F.least(local_count, host_total - cap)),
        )
        for cap in caps
    )
    return (
        count_host_listings(facts.filter(is_short_term_home(night_limit)))
        .withColumn(
            "everywhere", F.sum(local_count).over(Window.partitionBy("pseudo_host_id"))
        )
        .groupBy("neighbourhood_id")
        .agg(F.array(*scenarios).alias("points"))
        .select("neighbourhood_id", F.inline("points"))
    )
