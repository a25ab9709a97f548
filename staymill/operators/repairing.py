"""Repair unambiguous formatting errors in raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.functions.text import collapse_spaces
from staymill.rules import DEFAULT_RULES, CleaningRules

NIGHTS_WITH_UNIT = r"(?i)\A *([0-9]+) *nights? *\z"
# Applied only to ratings. In nights, a comma could also be a thousands separator.
DECIMAL_COMMA = r"\A *([0-9]+),([0-9]+) *\z"


def _repaired_values(rules: CleaningRules) -> dict[str, Column]:
    normalised = F.lower(collapse_spaces(F.col("room_type")))
    normalised_matches = (
        F.when(normalised == room_type.lower(), room_type)
        for room_type in rules.room_types
    )
    exact_match = F.when(F.col("room_type").isin(*rules.room_types), F.col("room_type"))
    return {
        "room_type": F.coalesce(exact_match, *normalised_matches, "room_type"),
        "minimum_nights": F.regexp_replace("minimum_nights", NIGHTS_WITH_UNIT, "$1"),
        "review_scores_rating": F.regexp_replace(
            "review_scores_rating", DECIMAL_COMMA, "$1.$2"
        ),
    }


def repair_rows(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return all raw rows, repaired where possible, with any changed columns in `repaired_columns`.

    Values that pass validation are never modified, so the result can be loaded in place of `raw_df`.
    """
    repairs = _repaired_values(rules)
    repaired_cols = F.concat_ws(
        ",", *(F.when(value != F.col(name), name) for name, value in repairs.items())
    )
    return raw_df.withColumns({**repairs, "repaired_columns": repaired_cols})
