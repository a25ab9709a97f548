"""Restore referential integrity by inserting missing parent rows. Existing rows are not modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.loading.registration import register_mapped_hosts
from staymill.operators.merging import find_unmatched_values, stack
from staymill.operators.skew import lookup_join
from staymill.schema import (
    HOST_MAPPINGS,
    HOST_TABLES,
    LISTING_FACTS,
    NEIGHBOURHOODS,
    PSEUDO_HOSTS,
    STAGED_LISTINGS,
    WAREHOUSE_TABLES,
    Table,
)
from staymill.sources.scratch import materialise, temporary_results
from staymill.sources.warehouse import Draft


def _restore_missing_keys(draft: Draft, table: Table, child_rows: DataFrame) -> None:
    """Insert the keys of `child_rows` that are missing from `table`, inferring values from staging where possible.

    A key's candidates are the staged values of its facts that are not already in the table. A candidate
    is used only if the match between key and value is one-to-one; otherwise the value is null.
    """
    key, value = table.columns
    existing = draft.read(table)
    missing = materialise(find_unmatched_values(child_rows, existing, key))
    orphans = lookup_join(
        draft.read(LISTING_FACTS).select("listing_id", key), missing, key, "left_semi"
    )
    staged_pairs = (
        orphans.join(draft.read(STAGED_LISTINGS), "listing_id")
        .select(key, value)
        .dropna()
        .distinct()
    )
    candidates = materialise(staged_pairs.join(existing, value, "left_anti"))

    def select_unique(agg_col: str, group_col: str) -> DataFrame:
        counts = candidates.groupBy(group_col).agg(
            F.min(agg_col).alias(agg_col), F.count("*").alias("count")
        )
        return counts.filter("count = 1").drop("count")

    draft.append(
        table,
        missing.join(
            select_unique(value, key).join(select_unique(key, value), [key, value]),
            key,
            "left",
        ),
    )


def add_missing_parents(draft: Draft) -> None:
    """Insert missing rows into the neighbourhood table and the three host tables so that all foreign keys resolve."""
    draft.require(*WAREHOUSE_TABLES)
    facts = draft.read(LISTING_FACTS)
    with temporary_results(draft.spark):
        run_concurrently(
            draft.spark,
            lambda: _restore_missing_keys(draft, NEIGHBOURHOODS, facts),
            lambda: _restore_missing_keys(
                draft, HOST_MAPPINGS, stack(facts, draft.read(PSEUDO_HOSTS))
            ),
        )
    register_mapped_hosts(draft)


def describe_added_parents(draft: Draft) -> DataFrame:
    """Return the `table_name`, `key_text` and `recovered_value` of each inserted parent row."""

    def describe(table: Table) -> DataFrame:
        value_expr = next(iter(table.unique), "null")
        return draft.read_added(table).selectExpr(
            f"'{table.name}' as table_name",
            f"string({table.key}) as key_text",
            f"string({value_expr}) as recovered_value",
        )

    return stack(*map(describe, (NEIGHBOURHOODS, *HOST_TABLES)))
