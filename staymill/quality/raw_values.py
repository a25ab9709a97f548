"""Validation and profiling of raw column values."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymill.functions.numbers import is_number, parse_number, sum_if, round_to_int
from staymill.functions.records import explode_records, record
from staymill.functions.text import normalise_name, is_missing
from staymill.operators.cleaning import DEDUP_KEY
from staymill.operators.counting import count_values
from staymill.operators.merging import sum_counts_by_key
from staymill.operators.parsing import QUARANTINE, parse_rows
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import CORE_FIELDS, RATING_TYPE

DOMAIN_VIOLATION_ROWS = replace(QUARANTINE, name="unfit_rows")

# Validation rules applied before and after deduplication.
PRE_DEDUP_RULES = ("missing_field", "malformed")
POST_DEDUP_RULES = ("bad_room_type", "zero_nights", "rating_out_of_range")


def _domain_violation_reasons(rules: CleaningRules) -> dict[str, Column]:
    """Map each raw text field to the reason its value does not fit the warehouse column (null if it fits)."""

    def check_text(name: str) -> Column:
        return F.when(F.length(name) > rules.max_text_length, "too_long")

    def check_number(name: str, cast_value: Column) -> Column:
        reason = F.when(is_number(F.col(name)), "too_large").otherwise("not_a_number")
        return F.when(
            cast_value.isNull() & ~is_missing(F.col(name), rules.missing_tokens), reason
        )

    nights = "minimum_nights"
    rating = "review_scores_rating"
    return {
        "neighbourhood_cleansed": check_text("neighbourhood_cleansed"),
        "room_type": check_text("room_type"),
        nights: check_number(nights, round_to_int(parse_number(F.col(nights)))),
        rating: check_number(rating, parse_number(F.col(rating)).try_cast(RATING_TYPE)),
    }


def unfit_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return raw rows with a value that violates its warehouse column's type or length limit."""
    return DOMAIN_VIOLATION_ROWS.conform(raw).filter(
        F.coalesce(*_domain_violation_reasons(rules).values()).isNotNull()
    )


def find_domain_violations(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per value that violates its warehouse column's type or length limit, with the reason."""
    check_results = (
        record(
            column_name=name,
            load_no=F.col("load_no"),
            problem=reason,
            raw_value=F.col(name),
        )
        for name, reason in _domain_violation_reasons(rules).items()
    )
    return explode_records(raw, check_results, keep=["line_id"]).filter(
        F.isnotnull("problem")
    )


def count_rejections(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count the rows rejected by each rule and the rows retained per load, counting each row once.

    Rules apply in output column order, so an extra copy of a row with an unknown room type counts
    as a duplicate, while every copy of an incomplete row counts as `missing_field`.
    """
    rejection = F.col("rejection")
    row_count = F.col("count")
    is_dedup_candidate = rejection.isNull() | rejection.isin(*POST_DEDUP_RULES)
    # Null out the keys of the other rows so that map-side aggregation combines them before the shuffle.
    dedup_columns = (
        F.when(is_dedup_candidate, F.col(name))
        for name in DEDUP_KEY
        if name != "load_no"
    )
    return (
        parse_rows(raw, rules)
        .groupBy("load_no", "rejection", *dedup_columns)
        .count()
        .groupBy("load_no")
        .agg(
            F.sum(row_count).alias("rows_read"),
            *(
                sum_if(rejection == rule, row_count).alias(rule)
                for rule in PRE_DEDUP_RULES
            ),
            sum_if(is_dedup_candidate, row_count - 1).alias("repeated"),
            *(F.count_if(rejection == rule).alias(rule) for rule in POST_DEDUP_RULES),
            F.count_if(rejection.isNull()).alias("kept"),
        )
    )


def profile_columns(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Profile each core field per load, evaluating each distinct value only once."""
    value_counts = count_values(raw, "load_no", list(CORE_FIELDS))

    text = F.col("text")
    is_present = ~is_missing(text, rules.missing_tokens)
    is_numeric = is_present & is_number(text)
    inferred_type = (
        F.when(~F.bool_or(is_present), "empty")
        .when(F.count_if(is_numeric) < F.count_if(is_present), "text")
        .when(F.bool_or(is_present & text.contains(".")), "decimal")
        .otherwise("integer")
    )
    return value_counts.groupBy("load_no", "column_name").agg(
        F.sum("copies").alias("row_count"),
        sum_if(~is_present, "copies").alias("missing_rows"),
        F.count_if(is_present).alias("distinct_values"),
        sum_if(is_numeric, "copies").alias("number_rows"),
        F.max(F.when(is_present, F.length(text))).alias("max_length"),
        inferred_type.alias("inferred_type"),
    )


def find_name_variants(valid_df: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Find neighbourhood names that differ only in case, whitespace or Unicode form.

    The preferred spelling is the most frequent one, with registered names taking priority.
    """
    name_column = "neighbourhood_name"
    name_counts = sum_counts_by_key(
        [name_column],
        valid_df.select(name_column, F.lit(1).alias("valid_rows")),
        neighbourhoods.filter(F.isnotnull(name_column)).select(
            name_column, F.lit(1).alias("registrations")
        ),
    ).select(
        name_column,
        normalise_name(F.col(name_column)).alias("folded_name"),
        "valid_rows",
        (F.col("registrations") > 0).alias("is_registered"),
    )
    variant_window = (
        Window.partitionBy("folded_name")
        .orderBy(F.desc("is_registered"), F.desc("valid_rows"), name_column)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    variants = name_counts.withColumns(
        {
            "preferred_name": F.first(name_column).over(variant_window),
            "spellings": F.count("*").over(variant_window),
        }
    )
    return variants.filter(F.col("spellings") > 1).drop("spellings")
