"""The four standard reports. See `staymill.analysis.measures` for the formulas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymill.analysis import measures, stays
from staymill.analysis.reports import build_reports, control_totals, write_reports
from staymill.functions.numbers import decimals_as_doubles
from staymill.rules import SHORT_TERM_NIGHTS
from staymill.schema import LISTING_FACTS, NEIGHBOURHOODS
from staymill.sources.tables import read_table, read_tables

# Default neighbourhood IDs for `stay_share_listed_ids`.
WATCHED_IDS = (61, 76, 59, 56, 38, 1, 5, 39, 48, 57)


def _write_report(name: str, report: DataFrame, output_dir: str | None) -> DataFrame:
    return decimals_as_doubles(write_reports({name: report}, output_dir)[name])


def listings_per_host(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report listings per host by neighbourhood, both unweighted and weighted by listing share."""
    metrics = measures.neighbourhood_measures(
        read_table(spark, data_dir, LISTING_FACTS)
    )
    return _write_report(
        "listings_per_host", measures.listings_per_host(metrics), output_dir
    )


def review_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report mean rating by neighbourhood, highest first, along with the rating weighted by listing share."""
    metrics = measures.neighbourhood_measures(
        read_table(spark, data_dir, LISTING_FACTS)
    )
    return _write_report("review_scores", measures.review_scores(metrics), output_dir)


def top_neighbourhoods(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_count: int = measures.TOP_COUNT,
) -> DataFrame:
    """Report the neighbourhoods with the highest weighted listings per host.

    The weighted rating only breaks ties; `neighbourhood_dominance` weights both measures equally.
    """
    facts, neighbourhoods = read_tables(spark, data_dir, LISTING_FACTS, NEIGHBOURHOODS)
    top_n = measures.top_neighbourhoods(
        measures.neighbourhood_measures(facts), neighbourhoods, top_count
    )
    return _write_report("top_neighbourhoods", top_n, output_dir)


def stay_share(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_count: int = measures.TOP_COUNT,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Report the short-term and long-term shares per room type for the top neighbourhoods."""
    facts, neighbourhoods = read_tables(spark, data_dir, LISTING_FACTS, NEIGHBOURHOODS)
    top_n = measures.top_neighbourhoods(
        measures.neighbourhood_measures(facts), neighbourhoods, top_count
    )
    return _write_report(
        "stay_share",
        stays.stay_shares_for_neighbourhoods(facts, top_n, night_limit),
        output_dir,
    )


def stay_share_listed_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[int] = WATCHED_IDS,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Report the short-term and long-term shares per room type for a given list of neighbourhoods."""
    facts, neighbourhoods = read_tables(spark, data_dir, LISTING_FACTS, NEIGHBOURHOODS)
    return decimals_as_doubles(
        stays.stay_shares_for_ids(facts, neighbourhoods, ids, night_limit)
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_count: int = measures.TOP_COUNT,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Write all four reports from the same warehouse version, overwriting any previous output.

    Returns one row of control totals per report, computed from the written files.
    """
    facts, neighbourhoods = read_tables(spark, data_dir, LISTING_FACTS, NEIGHBOURHOODS)
    reports = build_reports(facts, neighbourhoods, top_count, night_limit)
    return decimals_as_doubles(
        control_totals(write_reports(reports, output_dir, with_places=False))
    )
