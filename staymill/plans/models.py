"""Jobs that fit models and generate predictions."""

from pyspark.sql import DataFrame, SparkSession

from staymill.concurrency import run_concurrently
from staymill.functions.numbers import decimals_as_doubles
from staymill.models import ratings
from staymill.models.delisting import delisting_risk
from staymill.models.segments import assign_segments, host_features
from staymill.models.supply import forecast_supply
from staymill.operators.snapshots import states_and_snapshots
from staymill.rules import DEFAULT_RULES, SHORT_TERM_NIGHTS, CleaningRules
from staymill.schema import LISTING_FACTS, RAW_LISTINGS, STAGED_LISTINGS, STAY_COLUMNS
from staymill.sources.scratch import materialise
from staymill.sources.tables import read_table, read_tables


def host_adjusted_ratings(
    spark: SparkSession, data_dir: str, *, penalty: float = 5.0
) -> DataFrame:
    """Estimate each neighbourhood's rating, controlling for host effects.

    Host and neighbourhood effects are fitted by ridge regression, with `penalty` as the L2
    regularisation strength.
    """
    return ratings.host_adjusted_ratings(
        read_table(spark, data_dir, LISTING_FACTS), penalty
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Train on staged listings and predict ratings for new listings, to improve on mean imputation.

    `actual_rating` is included for evaluation only and does not affect the prediction.
    """
    staged, raw = read_tables(spark, data_dir, STAGED_LISTINGS, RAW_LISTINGS)
    model, new_listings = run_concurrently(
        spark,
        lambda: ratings.RatingModel(staged, rules),
        lambda: materialise(ratings.unstaged_listings(raw, staged, rules)),
    )
    predictions = model.predict(new_listings).select(
        "listing_id", "predicted_rating", "actual_rating"
    )
    return decimals_as_doubles(predictions)


def predict_delisting(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Train a model to predict delisting by the next snapshot, and score listings in the second-latest one.

    The `delisted` label is included for evaluation only and does not affect `probability`.
    """
    return delisting_risk(read_table(spark, data_dir, RAW_LISTINGS), rules)


def segment_hosts(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster hosts by portfolio size, entire-home share and short-term rental share."""
    return assign_segments(
        host_features(read_table(spark, data_dir, LISTING_FACTS)), segments, seed
    )


def forecast_short_term_supply(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks_ahead: int = 4,
    night_limit: int = SHORT_TERM_NIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each neighbourhood's count of short-term entire homes at a horizon of `weeks_ahead` weeks.

    Fits a least-squares linear trend over all snapshots. Negative forecasts are clipped to zero.
    """
    states, snapshots = states_and_snapshots(
        read_table(spark, data_dir, RAW_LISTINGS), STAY_COLUMNS, rules
    )
    return decimals_as_doubles(
        forecast_supply(states, snapshots, weeks_ahead, night_limit)
    )
