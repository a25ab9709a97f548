"""Load-level data quality checks. Unpartitioned windows process only one row per load."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staymill.functions.dates import utc_date
from staymill.functions.numbers import percent, to_wide_decimal
from staymill.operators.cleaning import find_hot_listings
from staymill.operators.merging import last_in_place
from staymill.operators.parsing import parse_rows, valid_rows
from staymill.operators.skew import partition_by_key
from staymill.rules import DEFAULT_RULES, CleaningRules

LOOKBACK_LOADS = 5
MIN_SIZE_PERCENT = 80
MAX_VALIDITY_DROP_POINTS = 5


def _preceding_loads_window(*partition_columns: str) -> WindowSpec:
    load_window = Window.partitionBy(*partition_columns).orderBy(
        F.col("load_no").cast("bigint")
    )
    return load_window.rangeBetween(Window.unboundedPreceding, -1)


def _follows_newer_snapshot(*partition_columns: str) -> Column:
    latest_prior_snapshot = F.max("snapshot_date").over(
        _preceding_loads_window(*partition_columns)
    )
    return F.coalesce(latest_prior_snapshot > F.col("snapshot_date"), F.lit(False))


def late_arrival_report(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Flag late and resent snapshots per load, and count the listings whose newer data they overwrite."""
    delivery_keys = ["load_no", "snapshot_date"]
    listing_rows = valid_rows(raw, rules).select("listing_id", *delivery_keys)
    overwrite_counts = (
        partition_by_key(
            listing_rows, "listing_id", find_hot_listings(raw), lambda df: df.distinct()
        )
        .transform(last_in_place, listing_rows.columns, order=())
        .withColumn("is_set_back", _follows_newer_snapshot("listing_id"))
        .groupBy(*delivery_keys)
        .agg(
            F.count("*").alias("listing_count"),
            F.count_if("is_set_back").alias("overwrites_newer"),
        )
    )
    deliveries = raw.groupBy(*delivery_keys).agg(
        F.count("*").alias("row_count"),
        F.datediff(utc_date(F.max("received_at")), "snapshot_date").alias("delay_days"),
    )
    flags = {
        "is_late": _follows_newer_snapshot(),
        "is_resent": F.count("*").over(_preceding_loads_window("snapshot_date")) > 0,
    }
    return (
        deliveries.withColumns(flags)
        .join(overwrite_counts, delivery_keys, "left")
        .fillna(0)
    )


def _median_pair(values: Column) -> tuple[Column, Column]:
    """Return the lower and upper medians of an array, which are the same element if its length is odd."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return F.get(sorted_values, F.shiftright(size - 1, 1)), F.get(
        sorted_values, F.shiftright(size, 1)
    )


def _exceeds_validity_drop(current: Column, low: Column, high: Column) -> Column:
    """Check whether the valid percentage of `current` is too far below the mean for `low` and `high`.

    The fractions are cross-multiplied so that rounding never flags a drop exactly at the threshold.
    """
    valid, totals = (
        [to_wide_decimal(stats[name]) for stats in (current, low, high)]
        for name in ("valid_rows", "row_count")
    )
    scaled_baseline = 100 * (valid[1] * totals[2] + valid[2] * totals[1]) * totals[0]
    return (
        2
        * (100 * valid[0] + MAX_VALIDITY_DROP_POINTS * totals[0])
        * totals[1]
        * totals[2]
        < scaled_baseline
    )


def detect_load_anomalies(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each load's row count and valid percentage with the rolling medians of preceding loads."""
    validity_stats = F.struct("valid_percent", "valid_rows", "row_count")
    lookback_window = Window.orderBy("load_no").rowsBetween(-LOOKBACK_LOADS, -1)
    loads = (
        parse_rows(raw, rules)
        .groupBy("load_no")
        .agg(
            F.count("*").alias("row_count"), F.count_if("is_valid").alias("valid_rows")
        )
        .withColumn("valid_percent", percent(F.col("valid_rows"), F.col("row_count")))
        .withColumn("sizes", F.collect_list("row_count").over(lookback_window))
        .withColumn("qualities", F.collect_list(validity_stats).over(lookback_window))
    )
    size_low, size_high = _median_pair(F.col("sizes"))
    validity_low, validity_high = _median_pair(F.col("qualities"))
    is_too_small = F.col("row_count") * 200 < (size_low + size_high) * MIN_SIZE_PERCENT
    return loads.select(
        "load_no",
        "row_count",
        "valid_percent",
        ((size_low + size_high) / 2).alias("usual_rows"),
        ((validity_low["valid_percent"] + validity_high["valid_percent"]) / 2).alias(
            "usual_valid_percent"
        ),
        is_too_small.alias("too_small"),
        _exceeds_validity_drop(validity_stats, validity_low, validity_high).alias(
            "too_dirty"
        ),
    ).fillna(False)
