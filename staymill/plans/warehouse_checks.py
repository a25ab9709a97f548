"""Data quality checks for warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from staymill.operators.merging import stack
from staymill.operators.resolving import RESOLUTION_TABLES, resolve_facts
from staymill.quality import constraints, stored
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import (
    LISTING_FACTS,
    RAW_LISTINGS,
    STAGED_LISTINGS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from staymill.sources.tables import read_table, read_tables


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check primary key and unique constraints, and count duplicate listing IDs within pending loads."""
    raw, *table_dfs = read_tables(spark, data_dir, RAW_LISTINGS, *WAREHOUSE_TABLES)
    key_reports = (
        constraints.key_report(table, df, column)
        for table, df in zip(WAREHOUSE_TABLES, table_dfs)
        for column in table.unique_columns
    )
    return stack(
        *key_reports,
        constraints.key_report(RAW_LISTINGS, raw, "id", within=["load_no"])
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values. The result is empty if referential integrity holds."""
    return constraints.find_orphaned_keys(
        dict(zip(STAR_TABLES, read_tables(spark, data_dir, *STAR_TABLES)))
    )


def check_stored_values(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count null and invalid values in each column of the staging and fact tables."""
    staged, facts = read_tables(spark, data_dir, STAGED_LISTINGS, LISTING_FACTS)
    return stack(
        stored.value_report(STAGED_LISTINGS, staged, rules),
        stored.value_report(LISTING_FACTS, facts, rules),
    )


def reconcile_facts_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between staging and facts after resolving host IDs and neighbourhood names."""
    staged, *star_dfs = read_tables(
        spark, data_dir, STAGED_LISTINGS, *RESOLUTION_TABLES
    )
    return stored.differences(staged, resolve_facts(*star_dfs))


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies between staging columns. In 3NF, the key is the only determinant."""
    return stored.dependency_report(
        read_table(spark, data_dir, STAGED_LISTINGS), STAGED_LISTINGS.key
    )
