"""Track listing history across snapshots.

All functions take the listing states produced by `staymill.operators.snapshots`. A listing has at most
one state per snapshot, so its window partition stays small regardless of its raw row count.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staymill.functions.numbers import percent
from staymill.functions.records import explode_records, record
from staymill.functions.stays import is_short_term, stay_period
from staymill.operators.merging import sum_counts_by_key
from staymill.operators.snapshots import Snapshots
from staymill.rules import SHORT_TERM_NIGHTS
from staymill.schema import LISTING_COLUMNS, LISTING_VALUES, Table
from staymill.sources.scratch import materialise

LISTING_HISTORY = Table(
    "listing_history",
    {
        "listing_id": "bigint",
        "version_no": "int",
        "valid_from": "date",
        "valid_to": "date",
    }
    | LISTING_COLUMNS,
    restricted=True,
)


def _listing_window() -> WindowSpec:
    return Window.partitionBy("listing_id").orderBy("snapshot_date")


def _with_presence_flags(states: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Add `next_date` and flags for presence in the previous (`was_there`) and next (`stays`) snapshots."""
    snapshot_no = F.col("snapshot_no")
    return states.withColumn(
        "snapshot_no", snapshots.number(F.col("snapshot_date"))
    ).withColumns(
        {
            "next_date": snapshots.date(snapshot_no + 1),
            "was_there": F.lag(snapshot_no)
            .over(_listing_window())
            .eqNullSafe(snapshot_no - 1),
            "stays": F.lead(snapshot_no)
            .over(_listing_window())
            .eqNullSafe(snapshot_no + 1),
        }
    )


def build_change_feed(states: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return one row per listing and snapshot in which the listing was 'added', 'changed' or 'removed'."""
    date = F.col("snapshot_date")
    next_date = F.col("next_date")
    changed_cols = F.col("changed")
    diff_exprs = (
        F.when(F.col(name) != F.lag(name).over(_listing_window()), name)
        for name in LISTING_VALUES
    )
    diffs = _with_presence_flags(states, snapshots).withColumn(
        "changed", F.concat_ws(",", *diff_exprs)
    )
    null_string = F.lit(None).cast("string")
    events = (
        F.when(
            condition,
            record(
                snapshot_date=event_date,
                change_type=change_type,
                changed_columns=columns,
            ),
        )
        for change_type, condition, event_date, columns in (
            (
                "added",
                ~F.col("was_there") & (date > snapshots.oldest),
                date,
                null_string,
            ),
            ("changed", F.col("was_there") & (changed_cols != ""), date, changed_cols),
            (
                "removed",
                ~F.col("stays") & next_date.isNotNull(),
                next_date,
                null_string,
            ),
        )
    )
    feed = explode_records(diffs, events, keep=LISTING_COLUMNS)
    return feed.select(
        "snapshot_date", "listing_id", "change_type", "changed_columns", *LISTING_VALUES
    )


def build_listing_versions(states: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Build SCD Type 2 history with one row per run of consecutive identical states.

    `valid_to` is exclusive, and null for the current version.
    """
    values = F.struct(*LISTING_VALUES)
    boundaries = (
        _with_presence_flags(states, snapshots)
        .withColumns(
            {
                "opens": ~(
                    F.col("was_there")
                    & (values == F.lag(values).over(_listing_window()))
                ),
                "closes": ~(
                    F.col("stays") & (values == F.lead(values).over(_listing_window()))
                ),
            }
        )
        .filter("opens or closes")
    )
    valid_to = F.when(F.col("closes"), F.col("next_date")).otherwise(
        F.lead("next_date").over(_listing_window())
    )
    versions = boundaries.withColumns(
        {
            "version_no": F.count_if("opens").over(_listing_window()),
            "valid_from": F.col("snapshot_date"),
            "valid_to": valid_to,
        }
    )
    return LISTING_HISTORY.conform(versions.filter("opens"))


def compute_churn(states: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Count active listings and the five types of inflow and outflow per snapshot and neighbourhood."""
    name = F.col("neighbourhood_name")
    in_previous = F.col("was_there")
    in_next = F.col("stays")
    previous_name = F.col("name_before")
    next_name = F.col("name_after")
    current_metrics = {
        "active": F.lit(True),
        "first_seen": previous_name.isNull(),
        "returned": previous_name.isNotNull() & ~in_previous,
        "moved_in": in_previous & (previous_name != name),
    }
    outflow_metrics = {"moved_out": in_next & (next_name != name), "dropped": ~in_next}
    metrics = current_metrics | outflow_metrics
    counts = (
        _with_presence_flags(states, snapshots)
        .withColumns(
            {
                "name_before": F.lag(name).over(_listing_window()),
                "name_after": F.lead(name).over(_listing_window()),
            }
        )
        .groupBy("snapshot_date", "next_date", name)
        .agg(
            *(
                F.count_if(condition).alias(metric)
                for metric, condition in metrics.items()
            )
        )
    )
    # Outflows are detected in one snapshot but attributed to the next.
    dated_records = (
        record(
            snapshot_date=F.col(date_col),
            **{
                metric: F.col(metric) if metric in included else 0 for metric in metrics
            },
        )
        for date_col, included in (
            ("snapshot_date", current_metrics),
            ("next_date", outflow_metrics),
        )
    )
    attributed = explode_records(
        counts, dated_records, keep=["neighbourhood_name"]
    ).filter(F.isnotnull("snapshot_date"))
    return sum_counts_by_key(["snapshot_date", "neighbourhood_name"], attributed)


def compute_cohort_retention(
    states: DataFrame, snapshots: Snapshots, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Count active and continuously active listings per cohort and snapshot.

    A cohort consists of the listings that first appeared in the same snapshot with the same stay period.
    """
    date = F.col("snapshot_date")
    cohort_cols = ["cohort_date", "stay_period"]
    cohort_date = F.first(date).over(_listing_window())
    expected_snapshots = snapshots.number(date) - snapshots.number(cohort_date) + 1
    members = states.select(
        cohort_date.alias("cohort_date"),
        F.first(stay_period(night_limit)).over(_listing_window()).alias("stay_period"),
        date,
        (F.row_number().over(_listing_window()) == expected_snapshots).alias(
            "never_away"
        ),
    )
    counts = materialise(
        members.groupBy(*cohort_cols, date).agg(
            F.count("*").alias("still_listed"),
            F.count_if("never_away").alias("always_listed"),
        )
    )
    cohort_sizes = (
        counts.filter(date == F.col("cohort_date"))
        .select(*cohort_cols, F.col("still_listed").alias("cohort_size"))
        .withColumn("snapshot_date", F.explode(snapshots.dates))
        .filter(date >= F.col("cohort_date"))
    )
    retention = percent(F.col("still_listed"), F.col("cohort_size"))
    return sum_counts_by_key(
        [*cohort_cols, "snapshot_date"], cohort_sizes, counts
    ).withColumn("retention_percent", retention)


def stay_period_switches(
    states: DataFrame, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Count stay period transitions between successive listing states, per neighbourhood and room type."""
    group_cols = ["neighbourhood_name", "room_type"]
    is_short = is_short_term(night_limit)
    was_short = F.col("was_short")
    transitions = {
        "from_long": ~was_short,
        "from_short": was_short,
        "to_short": ~was_short & is_short,
        "to_long": was_short & ~is_short,
    }
    return (
        states.withColumn("was_short", F.lag(is_short).over(_listing_window()))
        .filter(was_short.isNotNull())
        .groupBy("listing_id", *group_cols)
        .agg(
            *(
                F.count_if(condition).alias(transition)
                for transition, condition in transitions.items()
            )
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(transition).alias(transition) for transition in transitions),
            F.count_if(F.col("to_short") + F.col("to_long") > 0).alias(
                "switching_listings"
            ),
        )
        .withColumn(
            "conversion_percent", percent(F.col("to_short"), F.col("from_long"))
        )
    )
