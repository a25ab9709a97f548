"""Record linkage for relistings: dwellings that were delisted and listed again under a new id.

A listing has a *departure* event if it is absent from the latest snapshot, and an *arrival* event if it
is absent from the earliest. An arrival matches an earlier departure if its first known attribute values
equal the departure's last known values, either on all attributes or, as a fallback, on all but one.
Nights and ratings are not compared: hosts change nights freely, and a new id starts without reviews.

Candidate pairs are never generated. Events are blocked on equal attributes and matched within each block
in LIFO order: each arrival takes the latest unmatched departure. A host with a thousand identical flats
therefore produces a thousand links, and each listing appears at most once on either side of a link.

With millions of listings, unrelated ones also match by chance, so matches are weighted by the rarity of
their values, as in Fellegi and Sunter, "A theory for record linkage" (1969). A block's random match
probability (`chance`) is the product, over its attributes, of the share of other listings with that value.

Matches are grouped into *bands* by similar probability, ignored attribute and days off the market. The
probabilities give each band's expected number of random matches. If the observed count is far higher,
the band's matches are accepted as links.
"""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.records import explode_records, record
from staymill.functions.text import is_missing
from staymill.operators.cleaning import find_hot_listings
from staymill.operators.numbering import hash_bucket, running_total
from staymill.operators.skew import lookup_join, partition_by_key
from staymill.operators.snapshots import Snapshots
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.sources.scratch import materialise

# Many dwellings share the common attributes, so a match also requires non-null distinctive attributes.
DISTINCTIVE_ATTRIBUTES = ("host_id", "title", "description")
COMMON_ATTRIBUTES = ("neighbourhood_cleansed", "room_type", "price")
MATCH_ATTRIBUTES = DISTINCTIVE_ATTRIBUTES + COMMON_ATTRIBUTES
MIN_DISTINCTIVE_ATTRIBUTES = 2

# For same-host matches: the maximum expected number of unrelated departures that match an arrival.
MAX_EXPECTED_RANDOM_MATCHES = 0.01
# For other matches: the maximum share of false matches in a band. False positives and false negatives
# each miscount one dwelling, so a match is accepted if it is more likely true than false.
MAX_FALSE_MATCH_RATE = 0.5

_BAND = ["ignored", "rarity", "days_away"]
# Random match probabilities within a band differ by at most this factor.
_BAND_WIDTH = 4.0
_LINK_COLUMNS = (
    "vanished_listing_id",
    "new_listing_id",
    "last_seen",
    "first_seen",
    "changed_trait",
    "days_away",
)


def _fingerprint(attr: str, rules: CleaningRules) -> Column:
    """Hash the full value after trimming and lowercasing it; return null if it is missing."""
    text = F.col(attr).cast("string")
    return F.when(
        ~is_missing(text, rules.missing_tokens), F.xxhash64(F.lower(F.trim(text)))
    )


def _deduplicate_per_snapshot(sightings: DataFrame) -> DataFrame:
    max_values = (F.max(attr).alias(attr) for attr in MATCH_ATTRIBUTES)
    return sightings.groupBy("listing_id", "snapshot_date").agg(*max_values)


def _build_listing_events(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row per arrival or departure, with the listing's fingerprints at that time."""
    snapshots, hot_keys = run_concurrently(
        raw.sparkSession, lambda: Snapshots(raw), lambda: find_hot_listings(raw)
    )
    sightings = raw.filter(F.isnotnull("id")).select(
        F.col("id").alias("listing_id"),
        "snapshot_date",
        *(_fingerprint(attr, rules).alias(attr) for attr in MATCH_ATTRIBUTES),
    )
    # Order by date and break ties by the larger fingerprint. Null values get a null sort key and are skipped.
    date_key = "shiftleft(bigint(unix_date(snapshot_date)), 32)"
    first = {
        attr: F.expr(f"min_by({attr}, {date_key} - shiftright({attr}, 33))")
        for attr in MATCH_ATTRIBUTES
    }
    last = {
        attr: F.expr(f"max_by({attr}, {date_key} + shiftright({attr}, 33))")
        for attr in MATCH_ATTRIBUTES
    }
    by_listing = partition_by_key(
        sightings, "listing_id", hot_keys, _deduplicate_per_snapshot
    ).groupBy("listing_id")
    lifecycles = by_listing.agg(
        record(date=F.min("snapshot_date"), departs=False, **first).alias("arrival"),
        record(date=F.max("snapshot_date"), departs=True, **last).alias("departure"),
    )
    arrival = F.when(F.col("arrival.date") > snapshots.oldest, F.col("arrival"))
    departure = F.when(F.col("departure.date") < snapshots.newest, F.col("departure"))
    return explode_records(lifecycles, [arrival, departure], keep=["listing_id"])


def _with_attribute_shares(events: DataFrame) -> DataFrame:
    """Add `<attribute>_share` columns: the share of listings with the same value, excluding the matched pair."""
    n_listings = events.agg(F.count_distinct("listing_id")).first()[0]
    keys = F.array(*(F.xxhash64(F.lit(attr), attr) for attr in MATCH_ATTRIBUTES))
    values = events.select(
        "listing_id", "departs", F.posexplode(keys).alias("trait_no", "value")
    )
    value_counts = (
        values.select("listing_id", "value")
        .distinct()
        .groupBy("value")
        .count()
        .filter("count > 2")
    )
    shares = materialise(
        value_counts.select("value", ((F.col("count") - 2) / n_listings).alias("share"))
    )
    share_cols = {
        f"{attr}_share": F.when(F.col("trait_no") == i, F.col("share"))
        for i, attr in enumerate(MATCH_ATTRIBUTES)
    }
    by_event = lookup_join(values, shares, "value").groupBy("listing_id", "departs")
    pivoted = by_event.agg(
        *(F.zeroifnull(F.max(share)).alias(name) for name, share in share_cols.items())
    )
    return materialise(events.join(pivoted, ["listing_id", "departs"]))


def _block(ignored_attr: str | None, n_departures: int) -> Column:
    """Build the blocking struct from all attributes except `ignored_attr`; null if too few are non-null.

    Matches in a block flagged `sure` are accepted regardless of their band's false match rate.
    """
    compared_attrs = [attr for attr in MATCH_ATTRIBUTES if attr != ignored_attr]
    n_non_null = sum(
        F.isnotnull(attr).cast("int")
        for attr in DISTINCTIVE_ATTRIBUTES
        if attr != ignored_attr
    )
    # Host changes always go through the band check, so either the title or the description is enough.
    min_non_null = 1 if ignored_attr == "host_id" else MIN_DISTINCTIVE_ATTRIBUTES
    probability = prod(F.col(f"{attr}_share") for attr in compared_attrs)
    same_host = F.isnotnull("host_id") & F.lit(ignored_attr != "host_id")
    block = record(
        ignored=ignored_attr or "",
        ignored_value=F.col(ignored_attr) if ignored_attr else 0,
        compared=F.xxhash64(*map(F.zeroifnull, compared_attrs)),
        chance=probability,
        # A value shared by at most two listings gives a probability of zero, which gets its own band.
        rarity=F.when(
            probability > 0, F.floor(-F.log(_BAND_WIDTH, probability))
        ).otherwise(-1),
        sure=same_host
        & (
            F.lit(ignored_attr is None)
            | (probability * n_departures <= MAX_EXPECTED_RANDOM_MATCHES)
        ),
    )
    return F.when(n_non_null >= min_non_null, block)


def _match_within_blocks(
    blocked_events: DataFrame, most_days_away: int | None
) -> DataFrame:
    """Match arrivals to departures within each block."""
    block_keys = ["ignored", "compared"]
    is_departure = F.col("departs")
    # Sort arrivals before departures on the same date, since a listing that is still active cannot be relisted.
    sort_key = record(
        date=F.col("date"), departs=is_departure, part=hash_bucket("listing_id")
    )
    with_depth = running_total(
        blocked_events,
        "depth",
        F.when(is_departure, 1).otherwise(-1),
        sort_key,
        ["listing_id"],
        block_keys,
    )

    # At each stack depth, departures and arrivals alternate, with at most two events per snapshot.
    depth_window = Window.partitionBy(
        *block_keys, F.col("depth") + (~is_departure).cast("int")
    ).orderBy("date", is_departure)
    has_changed = (
        ~F.lag("ignored_value").over(depth_window).eqNullSafe(F.col("ignored_value"))
    )
    links = with_depth.select(
        F.lag("listing_id").over(depth_window).alias("vanished_listing_id"),
        F.when(~is_departure, F.col("listing_id")).alias("new_listing_id"),
        F.lag("date").over(depth_window).alias("last_seen"),
        F.col("date").alias("first_seen"),
        F.when(has_changed, F.col("ignored")).alias("changed_trait"),
        "ignored",
        "rarity",
        "sure",
    ).withColumn("days_away", F.datediff("first_seen", "last_seen"))
    links = links.dropna(subset=["vanished_listing_id", "new_listing_id"])
    return (
        links
        if most_days_away is None
        else links.filter(F.col("days_away") <= most_days_away)
    )


def _count_matches_by_band(
    matches: DataFrame, blocked_events: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each band's observed match count (`found`) and expected random match count (`expected`)."""
    arrivals = (
        blocked_events.filter("not departs")
        .groupBy("ignored", "rarity", "date")
        .agg(F.sum("chance").alias("chance"))
    )
    departures = (
        events.filter("departs").groupBy("date").agg(F.count("*").alias("departures"))
    )
    return (
        matches.groupBy(*_BAND)
        .agg(F.count("*").alias("found"))
        .join(arrivals, ["ignored", "rarity"])
        .withColumn("date", F.date_sub("date", "days_away"))
        .join(departures, "date")
        .groupBy(*_BAND, "found")
        .agg(F.sum(F.col("chance") * F.col("departures")).alias("expected"))
    )


def _match_events(
    events: DataFrame, blocks: Sequence[Column], most_days_away: int | None
) -> DataFrame:
    """Return all matches within `blocks`, each with its band's `false_share` and a `linked` flag."""
    blocked_events = explode_records(
        events, blocks, keep=["listing_id", "date", "departs"]
    )
    matches = materialise(_match_within_blocks(blocked_events, most_days_away))
    band_key = F.xxhash64(*_BAND).alias("band")
    observed = F.col("found")
    expected = F.col("expected")
    band_counts = materialise(
        _count_matches_by_band(matches, blocked_events, events).select(
            band_key, observed, expected
        )
    )
    # Add a margin of one standard deviation so that a few random matches in a small band do not pass.
    is_significant = expected + F.sqrt(expected) <= MAX_FALSE_MATCH_RATE * observed
    return lookup_join(matches.select("*", band_key), band_counts, "band").select(
        *_LINK_COLUMNS,
        F.least(expected / observed, F.lit(1.0)).alias("false_share"),
        (F.col("sure") | is_significant).alias("linked"),
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    """Keep at most one match per listing on each side, preferring accepted links, then the shortest gap."""
    id_cols = ("new_listing_id", "vanished_listing_id")
    sort_order = (
        F.desc("linked"),
        "days_away",
        "changed_trait",
        *id_cols,
        "false_share",
    )
    for id_col in id_cols:
        rank_window = Window.partitionBy(id_col).orderBy(*sort_order)
        links = (
            links.withColumn("choice", F.row_number().over(rank_window))
            .filter("choice = 1")
            .drop("choice")
        )
    return links


def score_relistings(
    raw: DataFrame,
    most_days_away: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one scored row per match between a delisted and a new listing, including low-confidence matches.

    `changed_trait` is the one attribute that differs, or null for an exact match. `false_share` is the
    estimated false match rate of the band, and `linked` is true if the match is accepted as a relisting.
    """
    events = _with_attribute_shares(materialise(_build_listing_events(raw, rules)))
    n_departures = events.filter("departs").count()
    exact_block, *near_blocks = (
        _block(ignored_attr, n_departures) for ignored_attr in (None, *MATCH_ATTRIBUTES)
    )
    exact_matches = _match_events(events, [exact_block], most_days_away)
    event_keys = (
        record(listing_id=F.col("vanished_listing_id"), departs=True),
        record(listing_id=F.col("new_listing_id"), departs=False),
    )
    unlinked = materialise(
        events.join(
            explode_records(exact_matches.filter("linked"), event_keys),
            ["listing_id", "departs"],
            "left_anti",
        )
    )
    candidates = exact_matches.filter("not linked").unionByName(
        _match_events(unlinked, near_blocks, most_days_away)
    )
    return exact_matches.filter("linked").unionByName(_deduplicate_links(candidates))


def match_relistings(
    raw: DataFrame,
    most_days_away: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the accepted matches from `score_relistings`: one row per delisted listing and its relisting."""
    return (
        score_relistings(raw, most_days_away, rules)
        .filter("linked")
        .select(*_LINK_COLUMNS)
    )
