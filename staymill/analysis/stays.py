"""Short-term and long-term rental metrics by neighbourhood and room type."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.functions.numbers import exact_percent, percent
from staymill.functions.records import record
from staymill.functions.stays import is_entire_home, is_short_term, stay_period
from staymill.rules import ROOM_TYPES, SHORT_TERM_NIGHTS

COUNT = "stay_period_count"
ROOM_TYPE_COUNT = "stay_period_count_per_neighbourhood_and_room_type"
PROPORTION = "stay_period_proportion"


def count_stays(
    listings: DataFrame, neighbourhood_col: str, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    period = stay_period(night_limit).alias("stay_period")
    return listings.groupBy(neighbourhood_col, "room_type", period).agg(
        F.count("*").alias(COUNT)
    )


def with_proportions(counts: DataFrame, neighbourhood_col: str) -> DataFrame:
    """Add the total per neighbourhood and room type, and each stay period's percentage of that total."""
    total = F.sum(COUNT).over(Window.partitionBy(neighbourhood_col, "room_type"))
    proportion = exact_percent(F.col(COUNT), F.col(ROOM_TYPE_COUNT))
    return counts.withColumn(ROOM_TYPE_COUNT, total).withColumn(PROPORTION, proportion)


def _stay_shares_with_names(
    facts: DataFrame, names: DataFrame, how: str, night_limit: int
) -> DataFrame:
    key = "neighbourhood_id"
    shares = with_proportions(count_stays(facts, key, night_limit), key)
    joined = shares.join(names.select(key, "neighbourhood_name"), key, how)
    return joined.select("neighbourhood_name", *shares.columns)


def stay_shares_for_neighbourhoods(
    facts: DataFrame, neighbourhoods: DataFrame, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Return stay shares for the given neighbourhoods. Facts are aggregated before the join."""
    return _stay_shares_with_names(facts, neighbourhoods, "inner", night_limit)


def stay_shares_for_ids(
    facts: DataFrame,
    names: DataFrame,
    ids: Iterable[int],
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Return stay shares for the given neighbourhood ids, including those without a name."""
    return _stay_shares_with_names(
        facts.filter(F.col("neighbourhood_id").isin(list(ids))),
        names,
        "left",
        night_limit,
    )


def short_term_cube(
    facts: DataFrame, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Compute short-term shares by neighbourhood and room type, with subtotals and a grand total."""
    grains = F.lit(["neighbourhood_room", "neighbourhood", "room", "total"])
    cube = facts.cube("neighbourhood_id", "room_type").agg(
        F.count("*").alias("listing_count"),
        F.count_distinct("pseudo_host_id").alias("host_count"),
        F.count_if(is_short_term(night_limit)).alias("short_term_count"),
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
    )
    share = exact_percent(F.col("short_term_count"), F.col("listing_count"))
    return cube.select("grain", *cube.columns[:-1], share.alias("short_term_percent"))


def room_type_matrix(
    facts: DataFrame, names: DataFrame, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Pivot listing counts to one row per neighbourhood, with columns such as `entire_short` and `hotel_long`."""
    room_type = F.col("room_type")
    is_short = is_short_term(night_limit)
    count_cols = (
        F.count_if((room_type == room) & is_period).alias(
            f"{room.split()[0].lower()}_{period}"
        )
        for room in ROOM_TYPES
        for period, is_period in (("short", is_short), ("long", ~is_short))
    )
    counts = facts.groupBy("neighbourhood_id").agg(
        *count_cols,
        F.count_if(room_type.isNull() | ~room_type.isin(*ROOM_TYPES)).alias(
            "other_count"
        ),
        F.count("*").alias("listing_count"),
    )
    return names.join(counts, "neighbourhood_id", "full").fillna(0, counts.columns[1:])


def threshold_curve(facts: DataFrame, night_limits: Iterable[int]) -> DataFrame:
    """Count short-term entire homes and their hosts for each neighbourhood and night limit.

    All limits are computed in a single per-host aggregation, so the listings are shuffled only once.
    """
    limit_by_col = {
        f"reached_{i}": limit for i, limit in enumerate(sorted(set(night_limits)))
    }
    if not limit_by_col:
        raise ValueError("name at least one night limit")
    host_counts = (
        facts.filter(is_entire_home())
        .groupBy("neighbourhood_id", "pseudo_host_id")
        .agg(
            F.count("*").alias("homes"),
            *(
                F.count_if(is_short_term(limit)).alias(count_col)
                for count_col, limit in limit_by_col.items()
            ),
        )
    )
    points = (
        record(
            night_limit=limit,
            home_count=F.sum("homes"),
            homes_reached=F.sum(count_col),
            hosts_reached=F.count_if(F.col(count_col) > 0),
        )
        for count_col, limit in limit_by_col.items()
    )
    return (
        host_counts.groupBy("neighbourhood_id")
        .agg(F.array(*points).alias("points"))
        .select("neighbourhood_id", F.inline("points"))
        .withColumn(
            "reached_percent", percent(F.col("homes_reached"), F.col("home_count"))
        )
    )
