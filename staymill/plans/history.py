"""Jobs that track market changes across snapshots, ordered by snapshot date rather than arrival time."""

from pyspark.sql import DataFrame, SparkSession

from staymill.analysis import bias, history, trends
from staymill.analysis.relistings import match_relistings, score_relistings
from staymill.functions.numbers import decimals_as_doubles
from staymill.operators.snapshots import (
    listing_states,
    filter_recent_snapshots,
    states_and_snapshots,
)
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import LISTING_FACTS, LISTING_VALUES, RAW_LISTINGS, STAY_COLUMNS
from staymill.sources.tables import read_table, read_tables
from staymill.sources.warehouse import Warehouse


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    latest: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a change feed of added, changed and removed listings from full snapshots.

    Each snapshot is compared with the previous one. A listing whose rows become invalid counts as
    removed. Replaying the feed on the first snapshot reproduces every later one. If `latest` is set,
    changes are computed only for that many of the most recent snapshots, and older rows are skipped.
    """
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    if latest is not None:
        raw_df = filter_recent_snapshots(raw_df, latest + 1)
    return decimals_as_doubles(
        history.build_change_feed(*states_and_snapshots(raw_df, LISTING_VALUES, rules))
    )


def listing_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write `listing_history`, an SCD Type 2 table of listing versions and their validity dates.

    This preserves values that loads overwrite. A version ends when the listing is absent from a
    snapshot, and a new one starts if it reappears, even with the same values.
    """
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    versions_df = history.build_listing_versions(
        *states_and_snapshots(raw_df, LISTING_VALUES, rules)
    )
    return decimals_as_doubles(
        Warehouse(spark, warehouse_dir).save(history.LISTING_HISTORY, versions_df)
    )


def listing_churn(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Break down each neighbourhood's churn into new, returning, moved and dropped listings.

    The counts reconcile: `active` equals the previous snapshot's `active`, plus `first_seen`,
    `returned` and `moved_in`, minus `moved_out` and `dropped`.
    """
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    return history.compute_churn(
        *states_and_snapshots(raw_df, ["neighbourhood_name"], rules)
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute retention of short-term and long-term listings, in cohorts by first snapshot.

    `still_listed` includes listings that returned after a gap; `always_listed` excludes them.
    """
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    return history.compute_cohort_retention(
        *states_and_snapshots(raw_df, ["minimum_nights"], rules), night_limit
    )


def stay_period_switches(
    spark: SparkSession,
    data_dir: str,
    *,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count conversions from long-term to short-term letting and back.

    Each listing state is compared with the previous one, even across gaps. The transition is
    attributed to the neighbourhood and room type of the later state.
    """
    states_df = listing_states(
        read_table(spark, data_dir, RAW_LISTINGS), STAY_COLUMNS, rules
    )
    return history.stay_period_switches(states_df, night_limit)


def neighbourhood_ranking_trend(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rank the neighbourhoods in each snapshot and include their previous rank.

    Uses the same metrics as `top_neighbourhoods`, computed per snapshot. Ties are broken by name.
    """
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    columns = ("host_id", "neighbourhood_name", "review_scores_rating")
    return decimals_as_doubles(
        trends.ranking_trend(*states_and_snapshots(raw_df, columns, rules))
    )


def short_term_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Track the short-term share by neighbourhood and room type, per snapshot and pooled over four weeks."""
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    return trends.short_term_trend(
        *states_and_snapshots(raw_df, STAY_COLUMNS, rules), night_limit
    )


def stale_listings(
    spark: SparkSession, data_dir: str, *, night_limit: int = SHORT_TERM_NIGHTS
) -> DataFrame:
    """Report how many stored listings are stale and how they bias the short-term share.

    Loads never delete rows. A fact is stale if no row in the latest snapshot, valid or not, has its ID.
    """
    return bias.stale_listing_bias(
        *read_tables(spark, data_dir, LISTING_FACTS, RAW_LISTINGS), night_limit
    )


def unrated_listing_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Report how dropping unrated listings changes the counts and the short-term share.

    Compares the latest snapshot's figures with and without listings that are valid but for a missing rating.
    """
    return bias.unrated_supply(
        read_table(spark, data_dir, RAW_LISTINGS), rules, night_limit
    )


def match_relisted_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    most_days_away: int | None = None,
    with_doubtful: bool = False,
) -> DataFrame:
    """Link delisted listings to the new IDs under which the same dwellings were relisted.

    The warehouse never deletes rows, so it contains both IDs. Exclude every `vanished_listing_id` to
    deduplicate dwellings. The gap before relisting is unlimited unless `most_days_away` is set. See
    `staymill.analysis.relistings` for the method.

    `with_doubtful` adds low-confidence matches. Every row then has `false_share`, the expected share of
    false positives among such matches, and `linked`, which is false for the added matches.
    """
    match_fn = score_relistings if with_doubtful else match_relistings
    return match_fn(read_table(spark, data_dir, RAW_LISTINGS), most_days_away)


def relisting_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    most_days_away: int | None = None,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Report how much dwellings relisted under a new ID inflate each neighbourhood's metrics.

    Compares all listings that ever had a valid row with the distinct dwellings identified by
    `match_relisted_listings`. Each is counted using its latest state.
    """
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    return bias.relisted_supply(
        raw_df, match_relistings(raw_df, most_days_away, rules), rules, night_limit
    )
