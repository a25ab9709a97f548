"""Classify listings by their minimum length of stay."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymill.rules import ENTIRE_HOME, SHORT_TERM_NIGHTS


def is_short_term(night_limit: int = SHORT_TERM_NIGHTS) -> Column:
    """Check whether the minimum stay is below `night_limit`; return false if it is null."""
    nights = F.col("minimum_nights")
    return nights.isNotNull() & (nights < night_limit)


def stay_period(night_limit: int = SHORT_TERM_NIGHTS) -> Column:
    return F.when(is_short_term(night_limit), "short-term").otherwise("long-term")


def is_entire_home() -> Column:
    return F.col("room_type") == ENTIRE_HOME


def is_short_term_home(night_limit: int = SHORT_TERM_NIGHTS) -> Column:
    """Check whether a listing is a short-term entire home, which takes a dwelling off the residential market."""
    return is_entire_home() & is_short_term(night_limit)
