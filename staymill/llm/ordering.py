"""Global sorting and cumulative offsets with a single shuffle and no single-partition stage."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymill.llm.batches import offsets_from_sizes, records
from staymill.llm.frames import deterministic_random, shuffle_partitions, stored

SAMPLES_PER_RANGE = 40


def _sort_keys(columns: Sequence[pa.Array]) -> np.ndarray:
    """Encode integer columns as binary sort keys that match Spark's ordering, with nulls first."""
    sign = np.iinfo(np.int64).min
    unsigned = np.stack(
        [
            column.cast(pa.int64()).fill_null(sign).to_numpy() ^ sign
            for column in columns
        ],
        axis=1,
    )
    return unsigned.astype(">i8").view(f"S{8 * len(columns)}").ravel()


def _range_boundaries(
    df: DataFrame, order: Sequence[str], size_col: str, range_size: int
) -> np.ndarray:
    """Sample range boundaries that balance the total of `size_col`. They affect partitioning, not results."""
    total_size = df.agg(F.sum(size_col)).first()[0] or 1
    n_ranges = max(shuffle_partitions(df), ceil(total_size / range_size))
    sample_probability = F.col(size_col) * (SAMPLES_PER_RANGE * n_ranges / total_size)
    sample = (
        df.filter(deterministic_random(*order) < sample_probability)
        .select(*order)
        .distinct()
    )
    keys = np.sort(_sort_keys(sample.toArrow().columns))
    return keys[np.arange(1, n_ranges) * len(keys) // n_ranges] if len(keys) else keys


def range_partition_and_sort(
    df: DataFrame, order: Sequence[str], size_col: Column, range_size: int
) -> DataFrame:
    """Sort a materialized DataFrame by integer columns into partitions of up to roughly `range_size`.

    Spark's built-in range partitioning uses a configured partition count and balances row counts.
    Here both are based on `size_col`, so runs of large rows are also spread across partitions.
    """
    boundaries = _range_boundaries(
        stored(df.select(*order, size_col.alias("size"))), order, "size", range_size
    )

    def assign_range(*columns: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, _sort_keys(columns)), pa.int32())

    tagged = df.withColumn("range_number", F.arrow_udf(assign_range, "int")(*order))
    return (
        tagged.repartitionById(len(boundaries) + 1, "range_number")
        .drop("range_number")
        .sortWithinPartitions(*order)
    )


def with_cumulative_offset(
    df: DataFrame, order: Sequence[str], size_col: str, range_size: int
) -> DataFrame:
    """Range-sort a materialized DataFrame and add `position`, the sum of `size_col` over all preceding rows.

    `order` must name integer columns. Range boundaries use all of them, so a skewed value in the first
    column is split across ranges. Each range holds up to roughly `range_size`. Only the boundaries and
    per-range totals are collected to the driver, and computing them reads no other columns.
    """
    boundaries = _range_boundaries(df, order, size_col, range_size)
    n_ranges = len(boundaries) + 1

    def build_range_column(range_starts: np.ndarray) -> Column:
        def assign_range(*columns: pa.Array) -> pa.Array:
            range_ids = np.searchsorted(boundaries, _sort_keys(columns))
            return records(
                {
                    "range_number": range_ids.astype(np.int32),
                    "range_start": range_starts[range_ids],
                }
            )

        return F.arrow_udf(assign_range, "range_number int, range_start bigint")(
            *order
        ).alias("range")

    totals = np.zeros(n_ranges, np.int64)
    by_range = df.select(build_range_column(totals), size_col).groupBy(
        "range.range_number"
    )
    for range_id, range_total in by_range.sum(size_col).collect():
        totals[range_id] = range_total

    preceding_rows = (
        Window.partitionBy("range_number")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = F.col("range_start") + F.zeroifnull(F.sum(size_col).over(preceding_rows))
    return (
        df.select("*", build_range_column(offsets_from_sizes(totals)))
        .select(*df.columns, "range.*")
        .repartitionById(n_ranges, "range_number")
        .select(*df.columns, position.alias("position"))
    )
