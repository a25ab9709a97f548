"""Operations on raw rows by snapshot (scrape) date, regardless of arrival time.

The *state* of a listing in a snapshot is its last valid row with that date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.operators.cleaning import find_hot_listings
from staymill.operators.merging import last_in_place, last_per_key
from staymill.operators.parsing import valid_rows
from staymill.operators.skew import partition_by_key
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import LOAD_ORDER


class Snapshots:
    """The distinct snapshot dates in a DataFrame, in ascending order.

    There is at most one per calendar day regardless of data volume, so they are collected to the driver
    and inlined as literals. A join on the date would limit parallelism to the number of snapshots.
    """

    def __init__(self, df: DataFrame):
        days = sorted(
            day
            for (day,) in df.select(F.unix_date("snapshot_date")).distinct().collect()
        )
        self.days_since_epoch = days
        date_exprs = [f"date_from_unix_date({day})" for day in days]
        self.dates = F.expr(f"cast(array({', '.join(date_exprs)}) as array<date>)")

    def __len__(self) -> int:
        return len(self.days_since_epoch)

    def number(self, date: Column) -> Column:
        """Return the 1-based position of a snapshot date."""
        return F.array_position(self.dates, date).cast("int")

    def date(self, position: Column | int) -> Column:
        """Return the snapshot date at a 1-based position, or null if out of range."""
        return F.get(self.dates, F.lit(position) - 1)

    def before(self, date: Column) -> Column:
        return self.date(self.number(date) - 1)

    def after(self, date: Column) -> Column:
        return self.date(self.number(date) + 1)

    @property
    def oldest(self) -> Column:
        return self.date(1)

    @property
    def newest(self) -> Column:
        return self.date(len(self))


def filter_latest_snapshot(raw_df: DataFrame) -> DataFrame:
    """Return the latest snapshot's rows across all loads. The date filter is pushed down to the scan."""
    return raw_df.filter(
        F.col("snapshot_date") == raw_df.agg(F.max("snapshot_date")).scalar()
    )


def filter_recent_snapshots(raw_df: DataFrame, snapshot_count: int) -> DataFrame:
    """Return the rows of the latest `snapshot_count` snapshots. The date filter is pushed down to the scan."""
    dates_df = (
        raw_df.select("snapshot_date")
        .distinct()
        .orderBy(F.desc("snapshot_date"))
        .limit(snapshot_count)
    )
    return raw_df.filter(
        F.col("snapshot_date") >= dates_df.agg(F.min("snapshot_date")).first()[0]
    )


def last_per_snapshot(
    df: DataFrame, columns: Sequence[str], hot_keys: Sequence[int]
) -> DataFrame:
    """Return the given columns of the latest row per listing and snapshot.

    The result is partitioned by listing and sorted by date, so windows over a listing's history
    need no additional shuffle or sort.
    """
    keys = ["listing_id", "snapshot_date"]
    pruned_df = df.select(*keys, *LOAD_ORDER, *columns)
    partitioned_df = partition_by_key(
        pruned_df,
        "listing_id",
        hot_keys,
        lambda hot_df: last_per_key(hot_df, keys, LOAD_ORDER),
    )
    return last_in_place(partitioned_df, keys, LOAD_ORDER).drop(*LOAD_ORDER)


def listing_states(
    raw_df: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the given columns of each listing's state in each snapshot."""
    return last_per_snapshot(
        valid_rows(raw_df, rules), columns, find_hot_listings(raw_df)
    )


def states_and_snapshots(
    raw_df: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> tuple[DataFrame, Snapshots]:
    """Return `listing_states` and all snapshots, including those with no valid rows."""
    states_df, snapshots = run_concurrently(
        raw_df.sparkSession,
        lambda: listing_states(raw_df, columns, rules),
        lambda: Snapshots(raw_df),
    )
    return states_df, snapshots
