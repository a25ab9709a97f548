"""Measure host overlap between neighbourhoods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.operators.skew import lookup_join
from staymill.sources.scratch import materialise

TILE_SIZE = 256


def _shared_host_matrix(facts: DataFrame, tile_size: int) -> DataFrame:
    """Count shared hosts per neighbourhood pair as a sparse upper-triangular matrix, including the diagonal.

    Avoids a self-join on listings or hosts. Each host is reduced to its set of neighbourhoods, and
    hosts with the same set collapse into one row. Each set contributes only to cells in the result,
    and these are partially aggregated before the shuffle. Large sets are split into square matrix
    tiles to distribute the work across tasks.
    """
    neighbourhood_ids = F.col("footprint")
    tiles = (
        facts.groupBy("pseudo_host_id")
        .agg(F.sort_array(F.collect_set("neighbourhood_id")).alias("footprint"))
        .withColumn(
            "top",
            F.explode(
                F.sequence(F.lit(1), F.size(neighbourhood_ids), F.lit(tile_size))
            ),
        )
        .withColumn(
            "left",
            F.explode(F.sequence("top", F.size(neighbourhood_ids), F.lit(tile_size))),
        )
        .groupBy(
            F.slice(neighbourhood_ids, "top", tile_size).alias("rows"),
            F.slice(neighbourhood_ids, "left", tile_size).alias("columns"),
        )
        .count()
    )
    return (
        tiles.withColumn("neighbourhood_a", F.explode("rows"))
        .withColumn("neighbourhood_b", F.explode("columns"))
        .filter("neighbourhood_a <= neighbourhood_b")
        .groupBy("neighbourhood_a", "neighbourhood_b")
        .agg(F.sum("count").alias("shared_hosts"))
    )


def host_overlap(facts: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return one row per neighbourhood pair that shares a host, with the Jaccard index of their host sets."""
    matrix = materialise(_shared_host_matrix(facts, tile_size))
    host_counts = matrix.filter("neighbourhood_a = neighbourhood_b").select(
        "neighbourhood_a", "shared_hosts"
    )
    overlaps = matrix.filter("neighbourhood_a < neighbourhood_b")
    for side in "ab":
        join_key = f"neighbourhood_{side}"
        overlaps = lookup_join(
            overlaps, host_counts.toDF(join_key, f"hosts_{side}"), join_key
        )
    jaccard = F.expr("shared_hosts / (hosts_a + hosts_b - shared_hosts)")
    return overlaps.select(
        *matrix.columns, "hosts_a", "hosts_b", jaccard.alias("jaccard")
    )
