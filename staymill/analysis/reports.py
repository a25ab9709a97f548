"""Build the four standard reports and write them as CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.analysis import measures, stays
from staymill.operators.merging import stack
from staymill.rules import SHORT_TERM_NIGHTS
from staymill.sources.csv_files import write_single_files
from staymill.sources.scratch import materialise

REPORT_SORT_COLUMNS = {
    "listings_per_host": ("neighbourhood_id",),
    "review_scores": ("place",),
    "top_neighbourhoods": ("place",),
    "stay_share": ("neighbourhood_id", "room_type", "stay_period"),
}

# The column that is summed for each report's control total.
CONTROL_COLUMN = {
    "listings_per_host": measures.WEIGHTED_LISTINGS,
    "review_scores": measures.WEIGHTED_RATING,
    "top_neighbourhoods": measures.WEIGHTED_LISTINGS,
    "stay_share": stays.PROPORTION,
}


def build_reports(
    facts: DataFrame,
    names: DataFrame,
    top_count: int = measures.TOP_COUNT,
    night_limit: int = SHORT_TERM_NIGHTS,
    tie_break: str = "neighbourhood_id",
) -> dict[str, DataFrame]:
    """Build all four reports with two scans of the fact table."""
    metrics = materialise(measures.neighbourhood_measures(facts))
    top = measures.top_neighbourhoods(metrics, names, top_count, tie_break)
    return {
        "listings_per_host": measures.listings_per_host(metrics),
        "review_scores": measures.review_scores(metrics),
        "top_neighbourhoods": top,
        "stay_share": stays.stay_shares_for_neighbourhoods(facts, top, night_limit),
    }


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str | None, with_places: bool = True
) -> dict[str, DataFrame]:
    """Sort each report, write it to `<output_dir>/<name>.csv`, and return the written rows.

    A report has at most a few rows per neighbourhood, so it fits in a single partition.
    """
    drop_cols = () if with_places else ("place",)
    sorted_reports = {
        name: df.repartition(1)
        .sortWithinPartitions(*REPORT_SORT_COLUMNS[name])
        .drop(*drop_cols)
        for name, df in reports.items()
    }
    return write_single_files(sorted_reports, output_dir)


def control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per report, so that consumers can verify completeness."""
    return stack(
        *(
            df.agg(
                F.lit(name).alias("report"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
                F.count_distinct("neighbourhood_id").alias("neighbourhood_count"),
                F.sum(CONTROL_COLUMN[name]).alias("measure_sum"),
            )
            for name, df in reports.items()
        )
    )
