"""Report metrics per snapshot and their changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymill.analysis.measures import (
    SHORT_NAMES,
    neighbourhood_measures,
    ranking_order,
)
from staymill.functions.dates import trailing_days_window
from staymill.functions.numbers import percent
from staymill.functions.stays import is_short_term
from staymill.operators.snapshots import Snapshots
from staymill.rules import SHORT_TERM_NIGHTS

ROLLING_WINDOW_DAYS = 28


def _previous_snapshot_value(
    column: str, snapshots: Snapshots, *group_cols: str
) -> Column:
    """Return the group's value in the previous snapshot, or null if it has no row in that snapshot."""
    window = Window.partitionBy(*group_cols).orderBy("snapshot_date")
    is_adjacent = F.lag("snapshot_date").over(window) == snapshots.before(
        F.col("snapshot_date")
    )
    return F.when(is_adjacent, F.lag(column).over(window))


def ranking_trend(states: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return both weighted measures per snapshot and neighbourhood, with the current and previous rank."""
    name_col = "neighbourhood_name"
    rank = F.row_number().over(
        Window.partitionBy("snapshot_date").orderBy(*ranking_order(name_col))
    )
    return (
        neighbourhood_measures(states, name_col, "host_id", within=["snapshot_date"])
        .select("snapshot_date", name_col, *SHORT_NAMES, rank.alias("place"))
        .withColumnsRenamed(SHORT_NAMES)
        .withColumn(
            "previous_place", _previous_snapshot_value("place", snapshots, name_col)
        )
    )


def short_term_trend(
    states: DataFrame, snapshots: Snapshots, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Return the short-term share per snapshot, neighbourhood and room type, plus a rolling four-week share."""
    group_cols = ("neighbourhood_name", "room_type")
    listing_count = F.col("listing_count")
    short_term_count = F.col("short_term_count")
    change = short_term_count - F.zeroifnull(
        _previous_snapshot_value("short_term_count", snapshots, *group_cols)
    )
    window = trailing_days_window(ROLLING_WINDOW_DAYS, *group_cols)
    counts = states.groupBy("snapshot_date", *group_cols).agg(
        F.count("*").alias("listing_count"),
        F.count_if(is_short_term(night_limit)).alias("short_term_count"),
    )
    return counts.withColumns(
        {
            "short_term_percent": percent(short_term_count, listing_count),
            "short_term_change": F.when(
                F.col("snapshot_date") > snapshots.oldest, change
            ),
            "pooled_percent": percent(
                F.sum(short_term_count).over(window), F.sum(listing_count).over(window)
            ),
        }
    )
