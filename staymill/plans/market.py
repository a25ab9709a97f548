"""Additional reports on listing supply by neighbourhood."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymill.analysis import measures, stays
from staymill.functions.numbers import decimals_as_doubles
from staymill.rules import SHORT_TERM_NIGHTS
from staymill.schema import LISTING_FACTS, NEIGHBOURHOODS
from staymill.sources.tables import read_table, read_tables

NIGHT_LIMITS = (2, 3, 7, 14, 28, 30, 31, 60, 90)


def stay_share_rollup(
    spark: SparkSession, data_dir: str, *, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Compute short-term shares by neighbourhood and room type, with subtotals and a grand total."""
    return decimals_as_doubles(
        stays.short_term_cube(read_table(spark, data_dir, LISTING_FACTS), night_limit)
    )


def room_type_matrix(
    spark: SparkSession, data_dir: str, *, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Pivot listing counts for charts: one row per neighbourhood, one column per room type and stay period."""
    return stays.room_type_matrix(
        *read_tables(spark, data_dir, LISTING_FACTS, NEIGHBOURHOODS), night_limit
    )


def stay_threshold_curve(
    spark: SparkSession, data_dir: str, *, night_limits: Sequence[int] = NIGHT_LIMITS
) -> DataFrame:
    """Count the entire homes and hosts that a short-term rental rule would affect at each night threshold."""
    return stays.threshold_curve(
        read_table(spark, data_dir, LISTING_FACTS), night_limits
    )


def neighbourhood_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by how many others Pareto-dominate them on the two weighted measures."""
    metrics = measures.neighbourhood_measures(
        read_table(spark, data_dir, LISTING_FACTS)
    )
    return decimals_as_doubles(measures.pareto_ranking(metrics))


def ranking_without_largest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each neighbourhood's rank is to its largest host.

    Weighted listings per host grows quadratically with the listing count, so one large operator can
    move a neighbourhood into the top ten. `place_without` is the rank after excluding each
    neighbourhood's largest host; ties are broken by the original rank.
    """
    facts = read_table(spark, data_dir, LISTING_FACTS)
    return decimals_as_doubles(measures.ranking_without_largest_hosts(facts))
