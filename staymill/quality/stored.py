"""Data quality checks for the staging and fact tables."""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.functions.pseudonyms import PSEUDONYM_PATTERN
from staymill.functions.ratings import has_valid_rating
from staymill.functions.records import explode_records, record
from staymill.operators.merging import sum_counts_by_key
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import LISTING_VALUES, Table
from staymill.sources.literals import literal_rows


def _value_rules(rules: CleaningRules) -> dict[str, Column]:
    return {
        "room_type": F.col("room_type").isin(*rules.room_types),
        "minimum_nights": F.col("minimum_nights") != 0,
        "review_scores_rating": has_valid_rating(rules),
        "neighbourhood_name": F.length("neighbourhood_name") <= rules.max_text_length,
        "pseudo_host_id": F.col("pseudo_host_id").rlike(PSEUDONYM_PATTERN),
    }


def value_report(
    table: Table, df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the nulls and validation rule violations in each column, in a single scan."""
    column_rules = _value_rules(rules)

    def build_check(column: str) -> Column:
        is_required = column in table.required_columns
        null_count = F.count_if(F.isnull(column))
        invalid_count = F.count_if(~column_rules.get(column, F.lit(True)))
        return record(
            table_name=table.name,
            column_name=column,
            row_count=F.count("*"),
            null_rows=null_count,
            bad_rows=invalid_count,
            is_required=is_required,
            passed=(invalid_count + null_count if is_required else invalid_count) == 0,
        )

    return df.agg(F.array(*map(build_check, table.columns)).alias("checks")).select(
        F.inline("checks")
    )


def differences(staged_df: DataFrame, resolved_facts_df: DataFrame) -> DataFrame:
    """Reconcile staging with the facts, returning one row per unmatched listing or mismatched column value."""
    values = F.struct(*LISTING_VALUES)
    staged, fact = F.col("staged"), F.col("fact")
    mismatched_df = (
        staged_df.select("listing_id", values.alias("staged"))
        .join(
            resolved_facts_df.select("listing_id", values.alias("fact")),
            "listing_id",
            "full",
        )
        .filter(~staged.eqNullSafe(fact))
    )
    unmatched_side = F.when(fact.isNull(), "only_staged").when(
        staged.isNull(), "only_fact"
    )

    def build_diff(
        difference: Column | str, staged_value: Column | None, fact_value: Column | None
    ) -> Column:
        return record(
            difference=difference,
            staged_value=F.lit(staged_value).cast("string"),
            fact_value=F.lit(fact_value).cast("string"),
        )

    is_matched = unmatched_side.isNull()
    column_diffs = (
        F.when(
            is_matched & ~staged[name].eqNullSafe(fact[name]),
            build_diff(name, staged[name], fact[name]),
        )
        for name in LISTING_VALUES
    )
    unmatched_diff = F.when(~is_matched, build_diff(unmatched_side, None, None))
    return explode_records(
        mismatched_df, [unmatched_diff, *column_diffs], keep=["listing_id"]
    )


def _count_value_pairs(df: DataFrame, key: str) -> DataFrame:
    """Count rows per combination of non-null values for each pair of columns, identified by index.

    The key column is replaced with a constant: it is known to be unique, so its values need not be shuffled.
    """
    string_cols = [
        F.lit("") if name == key else F.col(name).cast("string") for name in df.columns
    ]
    string_df = df.select(
        *(col.alias(name) for col, name in zip(string_cols, df.columns))
    )
    pairs = (
        record(left=i, right=j, left_value=F.col(left), right_value=F.col(right))
        for (i, left), (j, right) in combinations(enumerate(df.columns), 2)
    )
    pairs_df = explode_records(string_df, pairs).dropna()
    return pairs_df.groupBy(*pairs_df.columns).count()


def dependency_report(df: DataFrame, key: str) -> DataFrame:
    """Measure the functional dependency between each ordered pair of columns.

    `rows_to_remove` is the minimum number of rows to delete for the dependency to hold: for each
    determinant value, all rows except those with its most frequent dependent value.
    """
    directions = (
        record(
            determinant=F.col("left"),
            dependent=F.col("right"),
            value=F.col("left_value"),
        ),
        record(
            determinant=F.col("right"),
            dependent=F.col("left"),
            value=F.col("right_value"),
        ),
    )
    pair_cols = ["determinant", "dependent"]
    determinant_is_key, dependent_is_key = (
        F.col(name) == df.columns.index(key) for name in pair_cols
    )
    row_count = F.sum("count")
    consistent_count = (
        F.when(determinant_is_key, row_count)
        .when(dependent_is_key, 1)
        .otherwise(F.max("count"))
    )
    value_stats_df = (
        explode_records(_count_value_pairs(df, key), directions, keep=["count"])
        .groupBy(*pair_cols, "value")
        .agg(
            row_count.alias("rows_compared"),
            F.when(determinant_is_key, row_count)
            .otherwise(1)
            .alias("determinant_values"),
            (consistent_count < row_count).cast("int").alias("violating_values"),
            (row_count - consistent_count).alias("rows_to_remove"),
        )
        .drop("value")
    )
    index_pairs = permutations(range(len(df.columns)), 2)
    all_pairs_df = literal_rows(
        df.sparkSession, (dict(zip(pair_cols, pair)) for pair in index_pairs)
    )
    return sum_counts_by_key(pair_cols, value_stats_df, all_pairs_df).withColumns(
        {
            **{
                name: F.get(F.lit(df.columns), F.col(name).cast("int"))
                for name in pair_cols
            },
            "holds": F.col("violating_values") == 0,
        }
    )
