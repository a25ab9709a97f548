"""Reducing raw rows to the ones that count.

A valid row is *clean* unless it repeats the six core values of an earlier row of the same load. The
*winner* of a listing in a load is its last clean row there, so rows A, B, A give B: the second A is
a repeat.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.functions.numbers import exact_ratio
from staymill.functions.ratings import rating_sum
from staymill.operators.merging import last_per_key
from staymill.operators.parsing import listing_id_of, parse_rows, valid_rows
from staymill.operators.skew import find_hot_keys, lookup_join, partition_by_key
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import (
    CORE_FIELDS,
    LISTING_COLUMNS,
    LISTING_VALUES,
    RATING_TYPE,
    Table,
)
from staymill.sources.scratch import materialise

CLEANED_CSV = Table(
    "cleaned_listings",
    {"line_id": "bigint", "load_no": "int", **LISTING_COLUMNS},
    restricted=True,
    format="csv",
)
CLASSIFIED_ROWS = Table(
    "sorted_out_rows",
    {
        **CLEANED_CSV.columns,
        "raw": f"struct<{', '.join(f'{name}: string' for name in CORE_FIELDS)}>",
    },
    key="line_id",
    restricted=True,
)

# Rows repeat each other if they agree in these columns of `parse_rows`.
LISTING_LOAD_KEY = ("listing_id", "load_no")
EXACT_VALUES = (*LISTING_VALUES, "unrounded")
DEDUP_KEY = LISTING_LOAD_KEY + EXACT_VALUES


def find_hot_listings(raw: DataFrame) -> list[int]:
    hot = find_hot_keys(raw.filter("id is not null"), listing_id_of(raw))
    return [listing_id for listing_id in hot if listing_id is not None]


def _deduplicate(parsed: DataFrame) -> DataFrame:
    first_lines = parsed.groupBy(*DEDUP_KEY).agg(F.min("line_id").alias("line_id"))
    return first_lines.select("line_id", "load_no", *LISTING_COLUMNS)


def clean_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return _deduplicate(valid_rows(raw, rules))


def clean_and_malformed_rows(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Both from one pass. The malformed rows, none of which counts as a repeat, have their `raw` fields."""
    malformed = F.when(F.col("is_malformed"), F.struct("line_id", "raw")).alias(
        "malformed"
    )
    groups = (
        parse_rows(raw, rules)
        .filter("is_valid or is_malformed")
        .groupBy(*DEDUP_KEY, malformed)
    )
    return groups.agg(F.min("line_id").alias("line_id")).withColumn(
        "raw", F.col("malformed.raw")
    )


def _mark_winners(valid: DataFrame) -> DataFrame:
    """The clean rows among the `valid` ones, with `is_winner`, from one sort.

    All rows that a listing has in one load meet in one task, so none of the listings may be hot.
    """
    in_load = f"partition by {', '.join(LISTING_LOAD_KEY)}"
    equal_rows_together = f"{in_load} order by {', '.join(EXACT_VALUES)}, line_id"
    is_repeat = " and ".join(
        f"{name} <=> lag({name}) over ({equal_rows_together})" for name in EXACT_VALUES
    )
    return (
        valid.withColumn("is_repeat", F.expr(is_repeat))
        .filter("not is_repeat")
        .withColumn("is_winner", F.expr(f"line_id = max(line_id) over ({in_load})"))
        .drop("is_repeat", "unrounded")
    )


def _mark_hot_winners(valid: DataFrame) -> DataFrame:
    """Like `_mark_winners`, by two aggregations and a join on the line, which all spread a listing's rows."""
    # The join would add this filter to one side only, and the two could then not share their shuffle.
    clean = _deduplicate(valid.filter("listing_id is not null and load_no is not null"))
    last_lines = clean.groupBy(*LISTING_LOAD_KEY).agg(F.max("line_id").alias("line_id"))
    marks = last_lines.withColumn("is_winner", F.lit(True))
    return clean.join(marks, last_lines.columns, "left").fillna({"is_winner": False})


def clean_rows_and_winners(
    raw: DataFrame, hot: Sequence[int], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """The clean rows with `is_winner`. `hot` is the result of `hot_listings`."""
    valid = valid_rows(raw, rules).select("line_id", *DEDUP_KEY)
    if not hot:
        return _mark_winners(valid)
    is_hot = F.col("listing_id").isin(*hot)
    return _mark_winners(valid.filter(~is_hot)).unionByName(
        _mark_hot_winners(valid.filter(is_hot))
    )


def _winner_candidates(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """The valid rows, partitioned by listing, each standing for some `clean_rows` unless it repeats.

    That is one, except for hot listings, which arrive as their winners.
    """

    def winners(valid: DataFrame) -> DataFrame:
        count = F.count("*").alias("clean_rows")
        return last_per_key(_deduplicate(valid), LISTING_LOAD_KEY, ["line_id"], count)

    valid = valid_rows(raw, rules).selectExpr("line_id", *DEDUP_KEY, "1 as clean_rows")
    return partition_by_key(valid, "listing_id", find_hot_listings(raw), winners)


def select_winners_per_load(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """The winner of each listing in each load, with the number of its `clean_rows` there."""
    clean = _mark_winners(_winner_candidates(raw, rules))
    counted = clean.withColumn(
        "clean_rows", F.sum("clean_rows").over(Window.partitionBy(*LISTING_LOAD_KEY))
    )
    return counted.filter("is_winner").drop("is_winner", "line_id")


def select_final_winners(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """The winner of each listing in the last load that has one."""
    recency = F.rank().over(Window.partitionBy("listing_id").orderBy(F.desc("load_no")))
    in_last_load = (
        _winner_candidates(raw, rules)
        .withColumn("recency", recency)
        .filter("recency = 1")
    )
    return (
        _mark_winners(in_last_load)
        .filter("is_winner")
        .select("load_no", *LISTING_COLUMNS)
    )


def clean_rows_with_mean_fill(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean rows, plus the unrated ones with the mean rating of the clean rows of their load.

    `rating_filled` tells them apart. A load without a clean row has no mean and gives no rows.
    """
    rating = F.col("review_scores_rating")
    kept = materialise(
        _deduplicate(parse_rows(raw, rules).filter("is_valid or is_valid_but_unrated"))
    )
    means = (
        kept.filter(rating.isNotNull())
        .groupBy("load_no")
        .agg(exact_ratio(rating_sum(), F.count("*"), places=2).alias("mean"))
    )
    filled = lookup_join(kept, materialise(means), "load_no", "inner").withColumns(
        {
            "rating_filled": rating.isNull(),
            "review_scores_rating": F.coalesce(rating, F.col("mean").cast(RATING_TYPE)),
        }
    )
    return filled.select(*kept.columns, "rating_filled")
