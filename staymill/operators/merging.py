"""Merging new rows into keyed tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_counts_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, treating missing values as 0."""
    combined = stack(*dfs)
    count_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({name}), 0) as {name}") for name in count_cols)
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order` (nulls first), plus any aggregates in `extra_aggs`.

    Partial aggregation reduces each key to one row per task before the shuffle, so hot keys do not
    cause skew. Select only the columns you need beforehand.
    """
    value_cols = [column for column in rows.columns if column not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("last"), *extra_aggs
    )
    return aggregated.select(*keys, "last.*", *aggregated.columns[len(keys) + 1 :])


def last_in_place(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `last_per_key`, but window-based and faster when each value of the first key has few rows.

    The result stays partitioned by the first key and sorted by the remaining keys.
    """
    partition_key, *sort_keys = keys
    window = f"over (partition by {partition_key} order by {', '.join((*sort_keys, *order))})"
    same_keys = (f"{name} <=> lead({name}) {window}" for name in sort_keys)
    is_superseded = " and ".join((f"lead(true, 1, false) {window}", *same_keys))
    return (
        rows.withColumn("superseded", F.expr(is_superseded))
        .filter("not superseded")
        .drop("superseded")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    keep: Sequence[str] = (),
    condition: Column | bool = True,
) -> DataFrame:
    """Upsert `source` into `target`; `key` must be unique in each.

    A source row that meets `condition` overwrites all columns of its target row, even with nulls, except
    those in `keep`. Source-only columns are passed through. `outcome` is 'inserted', 'updated',
    'unchanged', or 'absent' for a target row with no qualifying source row.
    """
    value_cols = [column for column in target.columns if column != key]
    extra_cols = [column for column in source.columns if column not in target.columns]
    updates = source.select(
        key, F.when(F.lit(condition), F.struct(*value_cols)).alias("new"), *extra_cols
    )
    joined = target.select(key, F.struct(*value_cols).alias("old")).join(
        updates, key, "full"
    )
    old, new = F.col("old"), F.col("new")
    old_values, new_values = (
        F.struct(*(side[name] for name in value_cols if name not in keep))
        for side in (old, new)
    )
    outcome = (
        F.when(new.isNull(), "absent")
        .when(old.isNull(), "inserted")
        .when(old_values == new_values, "unchanged")
        .otherwise("updated")
    )
    earliest = F.coalesce(old, new)
    latest = F.coalesce(new, old)
    merged_cols = (
        (earliest if name in keep else latest)[name].alias(name) for name in value_cols
    )
    return joined.filter(latest.isNotNull()).select(
        key, *merged_cols, outcome.alias("outcome"), *extra_cols
    )


def find_unmatched_values(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return the distinct non-null values of `column` that are in `source` but not in `target`."""
    source_values = source.select(column).filter(F.isnotnull(column)).distinct()
    return source_values.join(target.select(column), column, "left_anti")
