"""Jobs that analyse host portfolios, concentration and networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymill.analysis import hosts
from staymill.analysis.networks import HOST_NETWORKS, find_transfer_networks
from staymill.analysis.overlap import host_overlap
from staymill.functions.numbers import decimals_as_doubles
from staymill.operators.merging import stack
from staymill.operators.parsing import valid_rows
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import LISTING_FACTS, RAW_LISTINGS, STAGED_LISTINGS
from staymill.sources.scratch import temporary_results
from staymill.sources.tables import read_table, read_tables
from staymill.sources.warehouse import Warehouse

HOME_CAPS = (1, 2, 3, 5, 10)


def host_portfolios(
    spark: SparkSession, data_dir: str, *, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Summarise each host's listing count, neighbourhoods, short-term entire homes and mean rating."""
    return hosts.build_host_portfolios(
        read_table(spark, data_dir, LISTING_FACTS), night_limit
    )


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute host concentration metrics for each neighbourhood.

    Returns the share of listings held by hosts with multiple listings citywide, the largest host's
    share, the Herfindahl index and the Gini coefficient.
    """
    return decimals_as_doubles(
        hosts.compute_host_concentration(read_table(spark, data_dir, LISTING_FACTS))
    )


def top_hosts_per_neighbourhood(
    spark: SparkSession,
    data_dir: str,
    *,
    top_count: int = 5,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Return the pseudonymised hosts with the most short-term entire homes in each neighbourhood."""
    return hosts.top_hosts(
        read_table(spark, data_dir, LISTING_FACTS), top_count, night_limit
    )


def host_cap_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    caps: Sequence[int] = HOME_CAPS,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Estimate how many homes a per-host cap on short-term rentals would free in each neighbourhood.

    The cap applies citywide and hosts choose which listings to keep, so the estimate is a range from
    `fewest_freed` to `most_freed`.
    """
    return hosts.cap_impact(
        read_table(spark, data_dir, LISTING_FACTS), caps, night_limit
    )


def neighbourhood_host_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhood pairs that share hosts, where local regulation could shift supply between them."""
    return host_overlap(read_table(spark, data_dir, LISTING_FACTS))


def host_transfer_networks(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the connected components of host accounts linked by listing transfers.

    The accounts in a network may belong to one operator. Writes the restricted table `host_networks`.
    """
    raw, staged = read_tables(spark, data_dir, RAW_LISTINGS, STAGED_LISTINGS)
    warehouse = Warehouse(spark, warehouse_dir)
    with temporary_results(spark):
        return warehouse.save(
            HOST_NETWORKS, find_transfer_networks(stack(valid_rows(raw, rules), staged))
        )
