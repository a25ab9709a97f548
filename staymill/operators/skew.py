"""Skew-aware joins and partitioning for data where one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.operators.merging import stack

SAMPLE_FRACTION = 0.01
# A key sampled fewer times has at most a few thousand rows, too few to slow down a task.
LEAST_HOT_DRAWS = 50


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return the values of `key`, including null, that would fill at least half a shuffle partition.

    At most two keys per shuffle partition are returned. They are estimated from a sample, but only
    affect how rows are distributed across tasks, never the results.
    """
    max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rollup_counts = (
        df.select(key.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(F.grouping("key").alias("is_total"), F.count("*").alias("draws"))
        .filter(F.col("draws") >= LEAST_HOT_DRAWS)
        .orderBy(F.desc("is_total"), F.desc("draws"))
        .take(max_hot_keys + 1)
    )
    return [
        row.key
        for row in rollup_counts[1:]
        if row.draws * max_hot_keys >= rollup_counts[0].draws
    ]


def _null_safe_isin(key: str, values: Sequence) -> Column:
    is_in_values = F.col(key).isin([value for value in values if value is not None])
    return (
        F.isnull(key) | is_in_values
        if None in values
        else F.isnotnull(key) & is_in_values
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `key`, using a left, inner, semi or anti join.

    A small lookup table is broadcast. Otherwise, if `df` is small, the lookup table is first filtered
    to its distinct keys. With a large lookup table, hot-key rows are broadcast-joined to their few
    matches and all other rows are shuffled. Pass stored or materialised DataFrames: their size is
    known and they are cheap to rescan.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    lookup_df = lookup_df.filter(F.isnotnull(key))
    if fits_broadcast(df):
        # Small files can hold any number of rows with a few repeated keys, so the skew check still applies.
        lookup_df = lookup_df.join(
            F.broadcast(df.select(key).distinct()), key, "left_semi"
        )

    hot_keys = find_hot_keys(df, F.col(key))
    if not hot_keys:
        return df.join(lookup_df, key, how)
    is_hot = _null_safe_isin(key, hot_keys)
    shuffle_joined_df = df.filter(~is_hot).join(lookup_df, key, how)
    return shuffle_joined_df.unionByName(
        df.filter(is_hot).join(F.broadcast(lookup_df.filter(is_hot)), key, how)
    )


def partition_by_key(
    df: DataFrame,
    key: str,
    hot_keys: Sequence,
    pre_aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition by `key` so that later windows and aggregations on it need no further shuffle.

    Most keys have a few rows spread across partitions and gain nothing from a map-side combine, so they
    are shuffled as is. Rows with `hot_keys` would overload a task, so they first go through
    `pre_aggregate`, which must leave few rows per key without changing the caller's final result.
    """
    if hot_keys:
        is_hot = _null_safe_isin(key, hot_keys)
        df = stack(df.filter(~is_hot), pre_aggregate(df.filter(is_hot)))
    return df.repartition(key)
