"""Low-cost approximate queries with known error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymill.analysis import estimates
from staymill.operators.frequent import find_frequent_values
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import LISTING_FACTS, RAW_LISTINGS
from staymill.sources.tables import read_table
from staymill.sources.warehouse import Warehouse

PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_listings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weighted listings per host using approximate host counts; typically within 1%."""
    return estimates.estimate_listings_per_host(
        read_table(spark, data_dir, LISTING_FACTS)
    )


def approx_active_hosts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each neighbourhood's distinct hosts and listings over a rolling four weeks and to date.

    Estimates come from `activity_sketches`, which stores compact sketches per snapshot and neighbourhood.
    Each run adds only unprocessed loads; a processed load that has since gained rows is rejected.
    """
    draft = Warehouse(spark, warehouse_dir).draft()
    estimates.update_sketches(draft, read_table(spark, data_dir, RAW_LISTINGS), rules)
    return estimates.rolling_activity(draft.publish().read(estimates.ACTIVITY_SKETCHES))


def approx_neighbourhood_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of minimum nights and ratings per neighbourhood, with at most 0.1% rank error."""
    return estimates.quantiles(read_table(spark, data_dir, LISTING_FACTS), percentiles)


def approx_heavy_hosts(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter hosts in the raw rows without computing a count for every host.

    Includes every host with at least `share` of the rows, and none below 90% of that threshold.
    """
    return find_frequent_values(
        read_table(spark, data_dir, RAW_LISTINGS), "host_id", share
    )


def inspection_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 20,
    seed: int = 1,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Draw a reproducible sample of short-term entire homes, stratified by neighbourhood.

    Each sampled home represents `weight` homes in its neighbourhood, so weighted sums estimate totals.
    """
    return estimates.sample_homes(
        read_table(spark, data_dir, LISTING_FACTS), size, seed, night_limit
    )
