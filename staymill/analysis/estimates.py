"""Approximate analytics using sketches and samples whose size is bounded regardless of data volume."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.dates import trailing_days_window
from staymill.functions.records import record
from staymill.functions.stays import is_short_term_home
from staymill.operators.backlog import find_pending_rows
from staymill.operators.parsing import valid_rows
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import Table
from staymill.sources.warehouse import Draft

# HyperLogLog with 2^14 registers uses at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

ACTIVITY_SKETCHES = Table(
    "activity_sketches",
    {
        "snapshot_date": "date",
        "neighbourhood_name": "string",
        "valid_rows": "bigint",
        "hosts": "binary",
        "listings": "binary",
    },
    # A low-cardinality sketch reveals whether it contains a given host.
    restricted=True,
)
SKETCHED_LOADS = Table(
    "sketched_loads", {"load_no": "int", "rows_read": "bigint"}, key="load_no"
)


def _distinct_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_listings_per_host(facts: DataFrame) -> DataFrame:
    """Estimate listings per host with one HLL sketch per neighbourhood, without shuffling host pseudonyms."""
    listing_count = F.col("listing_count")
    # Hash the id first because the sketch ignores empty strings.
    host_estimate = F.hll_sketch_estimate(
        _distinct_sketch(F.xxhash64("pseudo_host_id"))
    )
    counts = facts.groupBy("neighbourhood_id").agg(
        F.count("*").alias("listing_count"),
        F.least(host_estimate, F.count("*")).alias("host_estimate"),
    )
    total = F.sum(listing_count).over(Window.partitionBy())
    per_host = listing_count / F.col("host_estimate")
    return counts.select(
        "neighbourhood_id",
        listing_count,
        total.alias("total_listings"),
        "host_estimate",
        per_host.alias("listings_per_host"),
        (per_host * listing_count / total).alias("weighted_listings_per_host"),
    )


def update_sketches(
    draft: Draft, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Incrementally merge new loads into the host and listing sketches per snapshot and neighbourhood.

    Sketches are mergeable, so rows from earlier loads are not reread and need not be retained.
    """
    pending_rows, first_load = find_pending_rows(
        raw, draft.read(SKETCHED_LOADS), "load_no", "rows_read"
    )
    if first_load is None:
        return
    group_cols = ("snapshot_date", "neighbourhood_name")
    sketches = (
        valid_rows(pending_rows, rules)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("valid_rows"),
            _distinct_sketch("host_id").alias("hosts"),
            _distinct_sketch("listing_id").alias("listings"),
        )
        .unionByName(draft.read(ACTIVITY_SKETCHES))
        .groupBy(*group_cols)
        .agg(
            F.sum("valid_rows").alias("valid_rows"),
            F.hll_union_agg("hosts").alias("hosts"),
            F.hll_union_agg("listings").alias("listings"),
        )
    )
    run_concurrently(
        draft.spark,
        lambda: draft.replace(ACTIVITY_SKETCHES, sketches),
        lambda: draft.append(
            SKETCHED_LOADS,
            pending_rows.groupBy("load_no").agg(F.count("*").alias("rows_read")),
        ),
    )


def rolling_activity(sketches: DataFrame) -> DataFrame:
    """Estimate 28-day distinct hosts and listings, and distinct hosts to date, using only the sketches."""

    def estimate_distinct(column: str, window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column).over(window))

    rolling_window = trailing_days_window(28, "neighbourhood_name")
    cumulative_window = rolling_window.rangeBetween(Window.unboundedPreceding, 0)
    return sketches.select(
        "snapshot_date",
        "neighbourhood_name",
        "valid_rows",
        estimate_distinct("hosts", rolling_window).alias("hosts_28_days"),
        estimate_distinct("listings", rolling_window).alias("listings_28_days"),
        estimate_distinct("hosts", cumulative_window).alias("hosts_to_date"),
    )


def quantiles(
    facts: DataFrame, percentiles: Iterable[int], accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of minimum nights and ratings per neighbourhood.

    The relative rank error is at most 1/`accuracy`.
    """
    percentiles = sorted(set(percentiles))
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        record(
            measure=name,
            value_count=F.count(name),
            estimates=F.percentile_approx(
                F.col(name).cast("double"), fractions, accuracy
            ),
        )
        for name in ("minimum_nights", "review_scores_rating")
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(percentiles), "estimates")
    ).alias("percentile", "estimate")
    return (
        facts.groupBy("neighbourhood_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("neighbourhood_id", F.inline("summaries"))
        .select("*", exploded_estimates)
        .select("neighbourhood_id", "measure", "percentile", "value_count", "estimate")
    )


def sample_homes(
    facts: DataFrame, sample_size: int, seed: int, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` short-term entire homes per neighbourhood, with weights.

    Rows are ranked by a hash of the seed and listing id, so the sample is independent of row order
    and each task shuffles only its top `sample_size` rows per neighbourhood.
    """
    homes = facts.filter(is_short_term_home(night_limit))
    hashed = homes.withColumn(
        "lot", F.xxhash64(F.lit(seed).cast("bigint"), "listing_id")
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("neighbourhood_id").orderBy("lot", "listing_id")
    )
    sampled = hashed.withColumn("draw", sample_rank).filter(
        F.col("draw") <= sample_size
    )
    strata = homes.groupBy("neighbourhood_id").agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sampled.join(strata, "neighbourhood_id").select(
        "listing_id",
        "neighbourhood_id",
        "pseudo_host_id",
        "stratum_size",
        weight.alias("weight"),
    )
