"""Running totals and row numbers that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1024


def hash_bucket(column: str) -> Column:
    """Return a hash bucket for `column`, for use when row order only needs to be deterministic."""
    return F.hash(column).bitwiseAND(HASH_BUCKETS - 1)


def running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    bucket: Column,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `amount` per `group_cols` group, ordered by `bucket` and then `order`.

    Each bucket is summed independently and offset by the totals of the preceding buckets, so choose a
    `bucket` with a few thousand distinct values and no heavy skew. The bucket and group columns must
    be non-null. The totals depend only on the data, not on its partitioning.
    """
    bucketed_df = df.withColumns({"bucket": bucket, output_col: amount})
    bucket_keys = [*group_cols, "bucket"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(output_col).alias(output_col))
        .select(
            *bucket_keys,
            F.zeroifnull(F.sum(output_col).over(offset_window)).alias("offset")
        )
    )
    summed_df = bucketed_df.withColumn(
        output_col, F.sum(output_col).over(running_window)
    ).join(offsets_df, bucket_keys)
    return summed_df.select(
        *df.columns, (F.col(output_col) + F.col("offset")).alias(output_col)
    )


def number_rows(
    df: DataFrame, output_col: str, bucket: Column, order: Sequence[str]
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using the same ordering as `running_total`."""
    return running_total(df, output_col, F.lit(1), bucket, order)
