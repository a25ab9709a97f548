"""Column expressions for review ratings, which are stored with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymill.rules import DEFAULT_RULES, CleaningRules


def has_valid_rating(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether the rating is within the valid range; return null if the rating is null."""
    return F.col("review_scores_rating").between(
        rules.lowest_rating, rules.highest_rating
    )


def rating_sum() -> Column:
    """Sum ratings exactly, using a wider decimal. The stored type's sum would overflow at 200 billion rows."""
    return F.sum(F.col("review_scores_rating").cast("decimal(8,2)"))
