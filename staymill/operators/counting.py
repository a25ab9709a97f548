"""Exact value counts for multiple columns, with memory use independent of table size."""

from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEAST_TASK_ROWS = 100_000
MOST_TASK_ROWS = 1_000_000


def _task_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, scaled down for small tables and up for large ones."""
    n_rows = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(shuffle_partitions, n_rows // LEAST_TASK_ROWS),
        ceil(n_rows / MOST_TASK_ROWS),
    )


def count_values(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (`copies`) per `group_col`, `column_name` and string value (`text`), including nulls.

    A plain aggregation holds all of a task's distinct values, which for ids is nearly its entire input.
    Instead, values are pre-aggregated per Arrow batch before the shuffle, which is enough to prevent skew
    from frequent values, and the shuffle partition count scales with the row count. This triggers a
    count of `df` first, so pass a stored or materialised DataFrame.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in columns:
                values = pa.table({group_col: batch[group_col], "text": batch[name]})
                counts = values.group_by(
                    [group_col, "text"], use_threads=False
                ).aggregate([([], "count_all")])
                arrays = [
                    counts[group_col],
                    pa.repeat(name, len(counts)),
                    counts["text"],
                    counts["count_all"],
                ]
                yield from pa.table(arrays, names=[*keys, "copies"]).to_batches()

    keys = (group_col, "column_name", "text")
    schema = (
        StructType([df.schema[group_col]])
        .add("column_name", "string")
        .add("text", "string")
        .add("copies", "long")
    )
    return (
        df.select(group_col, *(F.col(name).cast("string") for name in columns))
        .mapInArrow(count_batches, schema)
        # An explicit partition count also stops AQE from coalescing partitions by their compressed size.
        .repartition(_task_count(df), *keys)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"))
    )
