"""Parse raw text into typed columns and validate each row.

A row is *malformed* if one of its values cannot be stored in its column. It is *valid* if it is
complete and well formed, and has a known room type, non-zero nights and a rating within range.

Validation runs on the exact parsed numbers, before nights are rounded to integers and ratings to
two decimal places.
"""

from decimal import Decimal
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.functions.numbers import parse_id, parse_number, round_to_int
from staymill.functions.records import record
from staymill.functions.text import is_missing
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import CORE_FIELDS, CORE_TEXT_COLUMNS, RATING_TYPE, Table

ID_FIELDS = ("id", "host_id")

QUARANTINE = Table(
    "quarantined_rows",
    {"line_id": "bigint", "load_no": "int", **CORE_TEXT_COLUMNS},
    key="line_id",
    restricted=True,
)


def _has_text_ids(raw_df: DataFrame) -> bool:
    """Return whether IDs are strings (as in file records) rather than numeric (as in landed rows)."""
    return dict(raw_df.dtypes)["id"] == "string"


def listing_id_of(raw_df: DataFrame) -> Column:
    """Return the same `listing_id` as `parse_rows`, without parsing the other fields."""
    return parse_id(F.col("id")) if _has_text_ids(raw_df) else F.col("id")


@cache
def _parse_numbers(text_ids: bool) -> Column:
    """Return a generator expression that adds the parsed numbers as new columns.

    The generator ensures each string is parsed only once. With plain columns, the optimiser would
    inline the parsing into every condition that references it.
    """
    parsed_struct = record(
        exact_nights=parse_number(F.col("minimum_nights")),
        exact_rating=parse_number(F.col("review_scores_rating")),
        **{
            f"parsed_{field}": parse_id(F.col(field)) for field in ID_FIELDS if text_ids
        },
    )
    return F.inline(F.array(parsed_struct))


@cache
def _value_and_validation_columns(
    text_ids: bool, rules: CleaningRules
) -> tuple[Column, ...]:
    missing = {
        field: is_missing(F.col(field), rules.missing_tokens) for field in CORE_FIELDS
    }
    if not text_ids:
        missing |= {field: F.isnull(field) for field in ID_FIELDS}
    neighbourhood = F.col("neighbourhood_cleansed")
    room_type = F.col("room_type")
    exact_nights = F.col("exact_nights")
    exact_rating = F.col("exact_rating")
    nights = round_to_int(exact_nights)
    rating = exact_rating.try_cast(RATING_TYPE)
    parsed = {
        **{
            field: F.col(f"parsed_{field}" if text_ids else field)
            for field in ID_FIELDS
        },
        "minimum_nights": nights,
        "review_scores_rating": exact_rating,
    }

    is_too_long = neighbourhood.isNotNull() & (
        F.length(neighbourhood) > rules.max_text_length
    )
    is_malformed = reduce(
        or_,
        (value.isNull() & ~missing[field] for field, value in parsed.items()),
        is_too_long,
    )
    is_known_room_type = room_type.isNotNull() & room_type.isin(*rules.room_types)
    min_rating, max_rating = (
        F.lit(Decimal(str(bound)))
        for bound in (rules.lowest_rating, rules.highest_rating)
    )
    is_rating_in_range = exact_rating.isNotNull() & exact_rating.between(
        min_rating, max_rating
    )
    is_valid_except_rating = reduce(
        and_,
        (
            *(parsed[field].isNotNull() for field in (*ID_FIELDS, "minimum_nights")),
            ~missing["neighbourhood_cleansed"],
            ~is_too_long,
            is_known_room_type,
            exact_nights != 0,
        ),
    )
    rejection_reason = (
        F.when(reduce(or_, missing.values()), "missing_field")
        .when(is_malformed, "malformed")
        .when(~is_known_room_type, "bad_room_type")
        .when(exact_nights == 0, "zero_nights")
        .when(~is_rating_in_range, "rating_out_of_range")
    )
    was_rounded = ~(exact_nights.eqNullSafe(nights) & exact_rating.eqNullSafe(rating))
    unrounded = F.concat_ws(
        "/", exact_nights.cast("string"), exact_rating.cast("string")
    )

    return (
        F.struct(*CORE_FIELDS).alias("raw"),
        parsed["id"].alias("listing_id"),
        parsed["host_id"].alias("host_id"),
        F.when(~missing["neighbourhood_cleansed"], neighbourhood).alias(
            "neighbourhood_name"
        ),
        F.when(is_known_room_type | ~missing["room_type"], room_type).alias(
            "room_type"
        ),
        nights.alias("minimum_nights"),
        rating.alias("review_scores_rating"),
        (is_valid_except_rating & is_rating_in_range).alias("is_valid"),
        (is_valid_except_rating & missing["review_scores_rating"]).alias(
            "is_valid_but_unrated"
        ),
        missing["review_scores_rating"].alias("is_unrated"),
        is_malformed.alias("is_malformed"),
        rejection_reason.alias("rejection"),
        F.when(was_rounded, unrounded).alias("unrounded"),
    )


def parse_rows(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse and validate all raw rows without dropping any.

    The core fields become the typed listing columns, null where a value is missing or does not fit.
    Other columns pass through. The following columns are added:

    - `raw`: the original core fields;
    - `is_valid`, `is_malformed`, `is_unrated`, and `is_valid_but_unrated`;
    - `rejection`: the first rule that the row violates, null if it is valid;
    - `unrounded`: the exact numbers if rounding changed one of them, else null.
    """
    text_ids = _has_text_ids(raw_df)
    other_cols = (column for column in raw_df.columns if column not in CORE_FIELDS)
    return raw_df.select("*", _parse_numbers(text_ids)).select(
        *other_cols, *_value_and_validation_columns(text_ids, rules)
    )


def valid_rows(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid rows in the `parse_rows` schema, including duplicates."""
    return parse_rows(raw_df, rules).filter("is_valid")


def malformed_rows(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the malformed rows for the quarantine table, with their original core fields."""
    return (
        parse_rows(raw_df, rules)
        .filter("is_malformed")
        .select("line_id", "load_no", "raw.*")
    )
