"""Logistic regression model of the risk that a listing is delisted by the next snapshot."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.ratings import has_valid_rating
from staymill.functions.stays import is_short_term
from staymill.operators.cleaning import find_hot_listings
from staymill.operators.parsing import parse_rows
from staymill.operators.snapshots import Snapshots, last_per_snapshot
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.sources.scratch import materialise

# Model features for a listing in a snapshot. All have low cardinality, so any number of
# listings aggregates to a few thousand weighted training rows.
FEATURE_COLUMNS = (
    "room_type",
    "rating",
    "is_short_term",
    "is_newcomer",
    "has_changed_hands",
)

# One snapshot transition for training and one for scoring.
MIN_SNAPSHOTS = 3

REGULARISATION = 1e-4


def build_listing_features(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build features and the `delisted` label for each listing in every snapshot except the newest.

    Features use only that snapshot and earlier ones. `is_latest` flags the second newest snapshot.
    """
    snapshots, hot_ids = run_concurrently(
        raw.sparkSession, lambda: Snapshots(raw), lambda: find_hot_listings(raw)
    )
    columns = ("host_id", "room_type", "minimum_nights", "review_scores_rating")
    observations = last_per_snapshot(
        parse_rows(raw, rules).filter(F.isnotnull("listing_id")), columns, hot_ids
    )

    date = F.col("snapshot_date")
    room_type = F.col("room_type")
    listing_window = Window.partitionBy("listing_id").orderBy(date)
    return observations.select(
        "listing_id",
        (snapshots.after(date) == snapshots.newest).alias("is_latest"),
        (~F.lead(date).over(listing_window).eqNullSafe(snapshots.after(date))).alias(
            "delisted"
        ),
        F.when(room_type.isin(*rules.room_types), room_type).alias("room_type"),
        F.when(has_valid_rating(rules), F.round("review_scores_rating", 1)).alias(
            "rating"
        ),
        is_short_term().alias("is_short_term"),
        (F.first(date).over(listing_window) > snapshots.oldest).alias("is_newcomer"),
        (F.lag("host_id").over(listing_window) != F.col("host_id")).alias(
            "has_changed_hands"
        ),
    ).filter(F.isnotnull("is_latest") & F.lit(len(snapshots) >= MIN_SNAPSHOTS))


def _features(rules: CleaningRules) -> list[Column]:
    features = (
        *(F.col("room_type") == room_type for room_type in rules.room_types),
        rules.highest_rating - F.col("rating"),
        F.isnull("rating"),
        *map(F.col, ("is_short_term", "is_newcomer", "has_changed_hands")),
    )
    return [F.zeroifnull(feature.cast("double")) for feature in features]


def _fit(weighted_samples: DataFrame, rules: CleaningRules) -> Column:
    """Fit on samples weighted by `count` and return the probability as an expression over the features."""
    features = _features(rules)
    training = weighted_samples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("delisted").cast("double").alias("label"),
        "count",
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=REGULARISATION, tol=1e-4
    )
    model = regression.fit(training)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def delisting_risk(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Score the listings in the second newest snapshot with a model trained on earlier snapshots.

    The newest snapshot only provides the actual `delisted` label. With fewer than three
    snapshots there is no training data, and no listing is scored.
    """
    # Null out the id of training rows so that they aggregate into counts instead of being stored individually.
    scored_id = F.when(F.col("is_latest"), F.col("listing_id")).alias("listing_id")
    counts = materialise(
        build_listing_features(raw, rules)
        .groupBy(scored_id, *FEATURE_COLUMNS, "delisted")
        .count()
    )
    weighted_samples = materialise(counts.filter("listing_id is null"))
    probability = (
        F.lit(0.5) if weighted_samples.isEmpty() else _fit(weighted_samples, rules)
    )
    to_score = counts.filter("listing_id is not null")
    return to_score.select("listing_id", probability.alias("probability"), "delisted")
