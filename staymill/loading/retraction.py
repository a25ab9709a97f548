"""Retract previously applied loads from a warehouse.

Only listings with a winner in the retracted loads are recomputed, from their rows in the remaining
loads, and only their buckets are rewritten. Hosts and neighbourhoods stay registered.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.loading.merge import LISTING_LOADS
from staymill.loading.rows import LOAD_LOG, RETRACTED_MARK, exclude_retracted
from staymill.operators.backlog import ChangedDeliveryError
from staymill.operators.cleaning import select_winners_per_load
from staymill.operators.merging import stack
from staymill.operators.parsing import valid_rows
from staymill.operators.skew import lookup_join
from staymill.rules import CleaningRules
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_DETAILS,
    LISTING_FACTS,
    LISTING_VALUES,
    NEIGHBOURHOODS,
    STAGED_LISTINGS,
    Table,
)
from staymill.sources.scratch import materialise, temporary_results
from staymill.sources.warehouse import Draft, Version

COMPARED_COLUMNS = ("fact_host_id", "staged_host_id", *LISTING_DETAILS)


def _get_active_loads(
    version: Version, raw: DataFrame, requested_loads: Collection[int]
) -> list[int]:
    """Return the `requested_loads` that are active. If any are, raise when `raw` row counts conflict with the log."""
    load_no = F.col("load_no")
    raw_count = F.zeroifnull("count")
    logged_count = F.col("rows_read")
    is_requested = load_no.isin(list(requested_loads))
    has_changed = (raw_count < logged_count) | (
        (raw_count > logged_count) & ~is_requested
    )
    loads = exclude_retracted(version, version.read(LOAD_LOG)).join(
        raw.groupBy("load_no").count(), "load_no", "left"
    )
    active, changed = loads.agg(
        F.collect_set(F.when(is_requested, load_no)),
        F.min(F.when(has_changed, load_no)),
    ).first()
    if active and changed is not None:
        raise ChangedDeliveryError(
            f"nothing was retracted: the raw rows of load {changed} are not those loaded"
        )
    return active


def _remaining_winners(
    draft: Draft, raw: DataFrame, affected_ids: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return the latest values, first host and load statistics of each affected listing that still has a winner."""
    affected_rows = lookup_join(raw, affected_ids.toDF("id"), "id", "left_semi").drop(
        "title", "description", "host_name"
    )
    active_loads = exclude_retracted(draft, draft.read(LOAD_LOG)).select("load_no")
    winners = select_winners_per_load(
        lookup_join(materialise(affected_rows), active_loads, "load_no", "left_semi"),
        rules,
    )
    summary = winners.groupBy("listing_id").agg(
        F.max_by(F.struct(*LISTING_VALUES), "load_no").alias("latest"),
        F.min_by("host_id", "load_no").alias("first_host_id"),
        F.min("load_no").alias("first_load_no"),
        F.max("load_no").alias("last_load_no"),
        F.count("*").alias("load_count"),
    )
    return materialise(summary.select("*", "latest.*").drop("latest"))


def retract(
    draft: Draft, raw: DataFrame, loads: Collection[int], rules: CleaningRules
) -> None:
    """Recompute the staging and fact tables as if `loads` had never been applied, and mark those loads as retracted."""
    if not (loads := _get_active_loads(draft, raw, loads)):
        return
    draft.marks[RETRACTED_MARK] = sorted({*draft.marks.get(RETRACTED_MARK, ()), *loads})
    with temporary_results(draft.spark):
        retracted_rows = valid_rows(raw.filter(F.col("load_no").isin(loads)), rules)
        affected_ids = materialise(retracted_rows.select("listing_id").distinct())
        buckets = draft.parts_of(LISTING_FACTS, affected_ids)
        imported_listings = draft.read(LISTING_LOADS, buckets).filter(
            "first_load_no is null"
        )
        if not imported_listings.join(
            affected_ids, "listing_id", "left_semi"
        ).isEmpty():
            raise ValueError(
                "nothing was retracted: some listings were taken over, so no load has their start"
            )

        def replace_affected_rows(table: Table, df: DataFrame) -> None:
            unaffected = lookup_join(
                draft.read(table, buckets), affected_ids, "listing_id", "left_anti"
            )
            draft.replace(table, stack(unaffected, table.conform(df)), buckets)

        listings = _remaining_winners(draft, raw, affected_ids, rules)
        with_first_host = listings.withColumn("host_id", F.col("first_host_id"))
        with_neighbourhood_id = lookup_join(
            with_first_host, draft.read(NEIGHBOURHOODS), "neighbourhood_name"
        )
        facts = lookup_join(with_neighbourhood_id, draft.read(HOST_MAPPINGS), "host_id")
        changes = {
            STAGED_LISTINGS: listings,
            LISTING_LOADS: listings,
            LISTING_FACTS: facts,
        }
        run_concurrently(
            draft.spark,
            *(partial(replace_affected_rows, *change) for change in changes.items()),
        )


def _listing_states(version: Version, alias: str) -> DataFrame:
    facts = version.read(LISTING_FACTS).select("listing_id", "pseudo_host_id")
    fact_hosts = lookup_join(facts, version.read(HOST_MAPPINGS), "pseudo_host_id")
    return (
        version.read(STAGED_LISTINGS)
        .withColumnRenamed("host_id", "staged_host_id")
        .join(version.read(LISTING_LOADS), "listing_id")
        .join(
            fact_hosts.withColumnRenamed("host_id", "fact_host_id"),
            "listing_id",
            "left",
        )
        .select(
            "listing_id",
            F.col("last_load_no").alias(f"{alias}_load_no"),
            F.struct(*COMPARED_COLUMNS).alias(alias),
        )
    )


def compare_listings(before: Version, after: Version) -> DataFrame:
    """Return the `after` state of each listing loaded in `before`, labelled 'removed', 'changed' or 'unchanged'."""
    states = _listing_states(before, "old").join(
        _listing_states(after, "new"), "listing_id", "left"
    )
    outcome = "case when new is null then 'removed' when new = old then 'unchanged' else 'changed' end"
    return states.selectExpr(
        "listing_id", f"{outcome} as outcome", "int(new_load_no) as load_no", "new.*"
    )
