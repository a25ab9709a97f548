"""Single-pass, bounded-memory detection of a column's most frequent values (heavy hitters)."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With this many counters per possible result, frequencies are overestimated by at most about 5% of
# `min_share`. The cutoff is the same margin below `min_share`, well clear of floating-point error.
COUNTERS_PER_RESULT = 50
CUT = 0.95
MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values found in at least `min_share` of non-null rows, with `row_estimate` and `total_rows`.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages so
    that no task receives all of them. Counts are never underestimated, so there are no false negatives.
    False positives are at most about 10% below `min_share`, which bounds the size of the result.
    """
    n_counters = COUNTERS_PER_RESULT * ceil(1 / min_share)
    accumulate = F.expr(f"approx_top_k_accumulate({column}, {n_counters})")
    combine = F.expr(f"approx_top_k_combine(sketch, {n_counters})")
    estimate = F.expr(f"approx_top_k_estimate(sketch, {ceil(1.2 / min_share)})")
    return (
        df.filter(F.col(column).isNotNull())
        .select(column, (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(accumulate.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy(F.lit(True).alias("has_rows"))
        .agg(combine.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(F.inline(estimate), "total_rows")
        .select(
            F.col("item").alias(column),
            F.col("count").alias("row_estimate"),
            "total_rows",
        )
        .filter(F.col("row_estimate") >= F.col("total_rows") * (min_share * CUT))
    )
