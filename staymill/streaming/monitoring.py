"""Data quality metrics for incoming rows: volume, validity and lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.functions.dates import utc_date
from staymill.operators.parsing import parse_rows
from staymill.rules import CleaningRules
from staymill.schema import Table
from staymill.sources.warehouse import Draft

MAX_ON_TIME_DELAY_DAYS = 7

# Every batch writes one state file per shuffle partition, and the state is just one row per week.
STREAM_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

WEEKLY_QUALITY = Table(
    "weekly_quality",
    {
        "week_start": "date",
        **dict.fromkeys(
            ("row_count", "valid_rows", "unrated_rows", "malformed_rows", "late_rows"),
            "bigint",
        ),
        "newest_snapshot": "date",
    },
    key="week_start",
)


def weekly_quality(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Aggregate quality metrics by arrival week (from Monday 00:00 UTC) for batch or streaming input.

    A stream keeps one row of state per week, so it needs no watermark and never drops late rows.
    """
    # Windows align to the Unix epoch, a Thursday, so offset them to start on Monday.
    week_window = F.window("received_at", "7 days", startTime="4 days")
    delay_days = F.datediff(utc_date(F.col("received_at")), "snapshot_date")
    metrics_df = (
        parse_rows(raw_df, rules)
        .groupBy(week_window)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_valid").alias("valid_rows"),
            F.count_if("is_unrated").alias("unrated_rows"),
            F.count_if("is_malformed").alias("malformed_rows"),
            F.count_if(delay_days > MAX_ON_TIME_DELAY_DAYS).alias("late_rows"),
            F.max("snapshot_date").alias("newest_snapshot"),
        )
    )
    return WEEKLY_QUALITY.conform(
        metrics_df.withColumn("week_start", utc_date(F.col("window.start")))
    )


def replace_quality(draft: Draft, all_weeks: DataFrame) -> None:
    draft.replace(WEEKLY_QUALITY, all_weeks)
