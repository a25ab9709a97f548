"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(MICROSECONDS_PER_DAY)
    midnight = micros - F.pmod(micros, micros_per_day)
    return F.date_from_unix_date(
        F.call_function("div", midnight, micros_per_day).cast("int")
    )


def trailing_days_window(days: int, *partition_cols: str) -> WindowSpec:
    """Return a range window over the last `days` days, up to and including the row's snapshot date."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(1 - days, 0)
    )
