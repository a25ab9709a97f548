"""Two-dimensional Pareto dominance counts without a self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_dominance(points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Count how many other points each point is `dominated_by` and how many it `dominates`.

    A point dominates another if it is at least as high in both `x` and `y`, and strictly higher in one.

    Any two distinct x ranks have exactly one most significant differing bit. For each bit, points are
    partitioned by the higher bits, and running counts over y compare each partition's upper and lower
    halves. Points with equal x are ranked by y. This needs O(n log n) rows instead of O(n^2) pairs.
    """
    same_x_window = Window.partitionBy(x)
    ranked = points.select(
        key,
        x,
        y,
        F.dense_rank().over(Window.orderBy(x)).alias("rank"),
        (F.rank().over(same_x_window.orderBy(F.desc(y))) - 1).alias("straight_above"),
        (F.rank().over(same_x_window.orderBy(y)) - 1).alias("straight_below"),
    ).withColumn("bits", F.length(F.bin(F.max("rank").over(Window.partitionBy()))))

    exploded = ranked.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.col("bits") - 1))
    )
    prefix_window = Window.partitionBy("bit", F.expr("shiftright(rank, bit + 1)"))
    is_upper = F.getbit("rank", "bit") == 1
    counts_per_bit = exploded.withColumns(
        {
            "above": F.when(is_upper, 0).otherwise(
                F.count_if(is_upper).over(prefix_window.orderBy(F.desc(y)))
            ),
            "below": F.when(
                is_upper, F.count_if(~is_upper).over(prefix_window.orderBy(y))
            ).otherwise(0),
        }
    )
    return counts_per_bit.groupBy(key, x, y).agg(
        (F.sum("above") + F.max("straight_above")).alias("dominated_by"),
        (F.sum("below") + F.max("straight_below")).alias("dominates"),
    )
