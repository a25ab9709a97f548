"""Assess re-identification risk in the pseudonymised facts, and resolve pseudonyms where permitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.functions.numbers import sum_if
from staymill.functions.stays import is_short_term_home, stay_period
from staymill.operators.merging import sum_counts_by_key, stack
from staymill.rules import SHORT_TERM_NIGHTS
from staymill.sources.scratch import materialise

# Attributes visible on a listing's public page.
QUASI_IDENTIFIERS = (
    "neighbourhood_id",
    "room_type",
    "minimum_nights",
    "review_scores_rating",
)

# Grouping columns for released counts, from the finest grain to the coarsest.
RELEASE_GRAINS = {
    "rating": ("neighbourhood_id", "room_type", "stay_period", "rating_band"),
    "neighbourhood": ("neighbourhood_id", "room_type", "stay_period"),
    "city": ("room_type", "stay_period"),
}


def find_large_hosts(
    facts: DataFrame,
    mappings: DataFrame,
    min_homes: int,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Return hosts with at least `min_homes` short-term entire homes, including their real id if known."""
    counts = (
        facts.filter(is_short_term_home(night_limit))
        .groupBy("pseudo_host_id")
        .agg(
            F.count("*").alias("short_term_homes"),
            F.count_distinct("neighbourhood_id").alias("neighbourhood_count"),
        )
    )
    large_hosts = counts.filter(F.col("short_term_homes") >= min_homes)
    return large_hosts.join(mappings, "pseudo_host_id", "left").select(
        *mappings.columns, *counts.columns[1:]
    )


def _filter_small_groups(
    counts: DataFrame, group_cols: Sequence[str], min_group_size: int
) -> DataFrame:
    """Return the rows of `counts` that belong to groups with fewer than `min_group_size` hosts.

    `counts` has one row per host and `group_cols`. Seeing `min_group_size` hosts proves a group meets
    the threshold, so each task shuffles at most that many rows per group. Smaller groups are kept in
    full, and large groups add no extra cost.
    """
    if min_group_size < 2:
        raise ValueError("a safe crowd has at least two hosts")
    group_window = Window.partitionBy(*group_cols)
    return (
        counts.withColumn(
            "position", F.row_number().over(group_window.orderBy("pseudo_host_id"))
        )
        .filter(F.col("position") <= min_group_size)
        .withColumn("crowd", F.count("*").over(group_window))
        .filter(F.col("crowd") < min_group_size)
    )


def reidentification_risk(facts: DataFrame, min_group_size: int) -> DataFrame:
    """Count the fact rows per neighbourhood that can be re-identified from their quasi-identifiers.

    A row is *singled out* if no other host has a row with the same quasi-identifiers. This reveals the
    host behind the pseudonym, and so *exposes* all of that host's rows in every neighbourhood.
    """
    key_cols = ["pseudo_host_id", "neighbourhood_id"]
    counts = facts.groupBy(*QUASI_IDENTIFIERS, "pseudo_host_id").count()
    at_risk = _filter_small_groups(counts, QUASI_IDENTIFIERS, min_group_size).select(
        *key_cols,
        F.when(F.col("crowd") == 1, F.col("count")).alias("singled_out"),
        F.col("count").alias("in_small_crowd"),
    )
    return (
        sum_counts_by_key(
            key_cols, facts.select(*key_cols, F.lit(1).alias("listing_count")), at_risk
        )
        .withColumn(
            "is_exposed",
            F.max("singled_out").over(Window.partitionBy("pseudo_host_id")) > 0,
        )
        .groupBy("neighbourhood_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("listing_count", "singled_out", "in_small_crowd")
            ),
            sum_if(F.col("is_exposed"), "listing_count").alias("exposed"),
            F.count_if("is_exposed").alias("exposed_hosts"),
        )
    )


def k_anonymous_counts(
    facts: DataFrame, min_group_size: int, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Count each fact row at the finest `grain` where its group has at least `min_group_size` hosts.

    Coarser counts include only rows not released at a finer grain, so small groups cannot be recovered
    by differencing. Rows that remain after the coarsest grain are suppressed.
    """
    remaining = facts.withColumns(
        {
            "stay_period": stay_period(night_limit),
            "rating_band": F.floor(F.col("review_scores_rating") * 2) / 2,
            "listings": F.lit(1),
        }
    )
    released = []
    for grain, group_cols in RELEASE_GRAINS.items():
        per_host = remaining.groupBy(*group_cols, "pseudo_host_id").agg(
            F.sum("listings").alias("listings")
        )
        counts = materialise(per_host)
        group_counts = counts.groupBy(F.lit(grain).alias("grain"), *group_cols).agg(
            F.sum("listings").alias("listing_count"), F.count("*").alias("host_count")
        )
        released.append(group_counts.filter(F.col("host_count") >= min_group_size))
        remaining = _filter_small_groups(counts, group_cols, min_group_size)
    return stack(*released)
