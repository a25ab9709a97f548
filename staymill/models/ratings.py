"""Additive rating models: a rating is the global mean plus one effect per categorical feature."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.functions.ratings import has_valid_rating, rating_sum
from staymill.operators.merging import last_per_key
from staymill.operators.parsing import parse_rows
from staymill.operators.skew import lookup_join
from staymill.operators.solver import conjugate_gradient
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import CORE_FIELDS, LOAD_ORDER
from staymill.sources.scratch import materialise

ADJUSTMENT_TOLERANCE = 2e-5

# Smoothing pseudo-counts per feature, from coarsest to finest. Each category's effect is estimated as
# if it had this many extra listings with zero residual, which limits the influence of a few outliers.
PRIOR_LISTINGS = {"room_type": 20, "neighbourhood_name": 10, "host_id": 2}


def host_adjusted_ratings(
    facts: DataFrame, penalty: float, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate neighbourhood ratings adjusted for host effects, using ridge regression on both.

    Given the neighbourhood effects, a host's effect is the sum of its residuals divided by
    (listing count + `penalty`). Substituting this leaves one equation per neighbourhood. Only hosts
    with listings in several neighbourhoods couple the equations, so only their rows are reread
    while the system is solved.
    """
    if penalty <= 0:
        raise ValueError(
            "without a positive penalty, the effects of hosts and places cannot be told apart"
        )
    key = "neighbourhood_id"
    host_window = Window.partitionBy("pseudo_host_id")
    listings = F.col("listings")
    ratings = F.col("ratings")
    weight = F.col("pull")
    host_stats = materialise(
        facts.filter(has_valid_rating(rules))
        .groupBy("pseudo_host_id", key)
        .agg(
            F.count("*").alias("listings"), rating_sum().cast("double").alias("ratings")
        )
        .withColumns(
            {
                "host_listings": F.sum(listings).over(host_window),
                "host_ratings": F.sum(ratings).over(host_window),
            }
        )
        # Fraction of a change in the neighbourhood effect that is offset by the host effect.
        .withColumn("pull", listings / (F.col("host_listings") + penalty))
    )
    mean = host_stats.agg(F.sum(ratings) / F.sum(listings)).scalar()
    host_residual = F.col("host_ratings") - F.col("host_listings") * F.col("mean")
    equations = materialise(
        host_stats.withColumn("mean", mean)
        .groupBy(key)
        .agg(
            F.first("mean").alias("mean"),
            F.sum(listings).alias("rated_listings"),
            (F.sum(ratings) / F.sum(listings)).alias("mean_rating"),
            F.sum(ratings - listings * F.col("mean") - weight * host_residual).alias(
                "target"
            ),
            (penalty + F.sum(listings * (1 - weight))).alias("diagonal"),
            (penalty * (1 + F.sum(weight))).alias("margin"),
        )
    )
    is_shared_host = listings < F.col("host_listings")
    shared_hosts = materialise(
        host_stats.filter(is_shared_host).select(
            "pseudo_host_id", key, listings, weight
        )
    )

    def multiply_off_diagonal(effects: DataFrame) -> DataFrame:
        own_offset = weight * F.col("value")
        other_offsets = F.sum(own_offset).over(host_window) - own_offset
        return lookup_join(shared_hosts, effects, key).select(
            key, (-listings * other_offsets).alias("product")
        )

    effects = conjugate_gradient(
        equations, key, multiply_off_diagonal, ADJUSTMENT_TOLERANCE
    )
    return equations.join(effects, key).selectExpr(
        key, "rated_listings", "mean_rating", "mean + solution as adjusted_rating"
    )


class RatingModel:
    """Predicts a rating from room type, neighbourhood and host.

    Each feature is fitted to the residuals of the previous ones. Unseen or null values have no
    effect, and without training data the prediction is the midpoint of the rating scale.
    """

    def __init__(self, listings: DataFrame, rules: CleaningRules = DEFAULT_RULES):
        rating = F.col("review_scores_rating").cast("double")
        training = listings.filter(has_valid_rating(rules)).select(
            *PRIOR_LISTINGS, rating.alias("rating")
        )
        mean = training.agg(F.avg("rating")).first()[0]
        self.rules = rules
        self.mean = (
            (rules.lowest_rating + rules.highest_rating) / 2 if mean is None else mean
        )
        self.effects: dict[str, DataFrame] = {}
        for feature, prior_listings in PRIOR_LISTINGS.items():
            effect = F.sum(F.col("rating") - F.col("predicted_rating")) / (
                F.count("*") + prior_listings
            )
            predictions = self.predict(training.filter(F.isnotnull(feature)))
            self.effects[feature] = materialise(
                predictions.groupBy(feature).agg(effect.alias("effect"))
            )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a `predicted_rating` column, clipped to the rating scale."""
        prediction = F.col("predicted_rating")
        scored = listings.withColumn("predicted_rating", F.lit(self.mean))
        for feature, effects in self.effects.items():
            scored = lookup_join(scored, effects, feature)
            scored = scored.withColumn(
                "predicted_rating", prediction + F.zeroifnull("effect")
            ).drop("effect")
        min_rating = F.lit(self.rules.lowest_rating)
        max_rating = F.lit(self.rules.highest_rating)
        return scored.withColumn(
            "predicted_rating", F.least(F.greatest(prediction, min_rating), max_rating)
        )


def unstaged_listings(
    raw: DataFrame, staged: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest row of each listing not in staging; `actual_rating` is null for invalid rows."""
    rows = raw.filter(F.isnotnull("id")).select(*LOAD_ORDER, *CORE_FIELDS)
    staged_ids = staged.select(F.col("listing_id").alias("id"))
    unstaged = last_per_key(rows, ["id"], LOAD_ORDER).join(
        staged_ids, "id", "left_anti"
    )
    actual_rating = F.when(F.col("is_valid"), F.col("review_scores_rating")).alias(
        "actual_rating"
    )
    return parse_rows(unstaged, rules).select(
        "listing_id", *PRIOR_LISTINGS, actual_rating
    )
