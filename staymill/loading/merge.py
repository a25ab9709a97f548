"""Merge cleaned loads into the six warehouse tables.

The result is equivalent to applying the loads sequentially with these rules:

1. each listing's winner (the row kept by deduplication within a load) replaces its staged row;
2. new neighbourhood names in staging are assigned an id, and new hosts a pseudonym;
3. every staged row with a neighbourhood name and a host is upserted into the fact table. An existing
   fact keeps its pseudonym, so a listing whose host changes stays linked to its first host.

Nothing is deleted. Any number of loads can be merged in one pass with the same result, because a
fact depends only on the earliest host and the latest values among the listing's winners.

The tables are consistent after a load, so the next load cannot change a listing it has no winner
for. It therefore reads and rewrites only the buckets that contain a winner. All buckets are merged
only when pre-existing tables were imported, or another job has written to them since the last load.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.loading.registration import (
    add_new_hosts,
    register_mapped_hosts,
    map_hosts,
    register_names,
)
from staymill.operators.merging import stack
from staymill.operators.skew import lookup_join
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_FACTS,
    LISTING_VALUES,
    NEIGHBOURHOODS,
    STAGED_LISTINGS,
    WAREHOUSE_TABLES,
    Table,
)
from staymill.sources.scratch import materialise
from staymill.sources.warehouse import Draft, PartitionIds, Version

# Tracks the loads that had a winner for each listing, so that out-of-order loads are merged
# correctly. `first_load_no` is null for listings that predate this table.
LISTING_LOADS = Table(
    "listing_loads",
    {
        "listing_id": "bigint",
        "first_load_no": "bigint",
        "last_load_no": "bigint",
        "load_count": "bigint",
    },
    key="listing_id",
    split_by="listing_id",
)
# Metadata key for the fingerprint of the six tables after the last load.
RECONCILED_MARK = "reconciled"


class MergeResult(NamedTuple):
    """The merged state of all `listings` in the affected `buckets`."""

    listings: DataFrame
    buckets: PartitionIds


def create_tables(draft: Draft, tables: tuple[Table, ...] = WAREHOUSE_TABLES) -> None:
    """Create any missing `tables` as empty tables with their declared schemas."""
    missing_tables = [table for table in tables if not draft.holds(table)]
    run_concurrently(
        draft.spark, *(partial(draft.create, table) for table in missing_tables)
    )


def claim_load_numbers(draft: Draft, source: str) -> None:
    """Restrict the warehouse to a single `source` of load numbers, since they determine row precedence."""
    registered_source = draft.marks.setdefault("loaded_from", source)
    if registered_source != source:
        raise ValueError(
            f"{draft.root} is loaded from {registered_source}, so it cannot be loaded from {source}"
        )


def _collect_merge_inputs(
    version: Version, winners: DataFrame, buckets: PartitionIds
) -> DataFrame:
    """Combine the new loads and the stored tables into one row per listing, shuffling each input once."""
    values = F.struct(*LISTING_VALUES)
    facts = version.read(LISTING_FACTS, buckets)
    return (
        stack(
            winners.select("listing_id", "load_no", "loads", values.alias("winner")),
            version.read(STAGED_LISTINGS, buckets).select(
                "listing_id", values.alias("stored")
            ),
        )
        .groupBy("listing_id")
        .agg(
            F.max("stored").alias("stored"),
            F.min("load_no").alias("earliest_load"),
            F.min_by("winner", "load_no").alias("earliest"),
            F.max("load_no").alias("latest_load"),
            F.max_by("winner", "load_no").alias("latest"),
            F.sum("loads").alias("new_loads"),
        )
        .join(version.read(LISTING_LOADS, buckets), "listing_id", "left")
        .join(
            facts.select("listing_id", F.struct(*facts.columns[1:]).alias("fact")),
            "listing_id",
            "full",
        )
    )


def _is_fact_eligible(struct_col: str) -> str:
    return f"({struct_col}.host_id is not null and {struct_col}.neighbourhood_name is not null)"


def merge_listings(
    version: Version, winners: DataFrame, min_load_no: int
) -> MergeResult:
    """Compute the merged state of every listing in the affected buckets and materialise it for `write_tables`.

    `min_load_no` is the lowest new load number, with or without winners. Each winner carries a `loads`
    count, so the winners between a listing's earliest and latest may be omitted.

    - `staged` is the listing's final row.
    - `carried` is its stored row, unless the first load overwrites it. A carried row is registered
      and becomes a fact before any winner does.
    - `pseudo_host_id` comes from its existing fact. It is null if there is no fact yet, or if the load
      that should have created the fact arrived late; the fact is then assigned to `first_host_id`.
    - `untouched_fact` is its existing fact if no staged row is eligible to update it.
    - `differs` indicates whether the winner of `earliest_load` differs from the stored row, if any.
    """
    is_reconciled = version.marks.get(RECONCILED_MARK) == version.fingerprint(
        *WAREHOUSE_TABLES
    )
    buckets = version.parts_of(LISTING_FACTS, winners) if is_reconciled else None
    listings = materialise(
        _collect_merge_inputs(version, winners, buckets)
        .selectExpr(
            "*",
            "coalesce(latest_load > last_load_no, latest_load is not null) as overwrites",
            "coalesce(earliest_load < first_load_no, false) as is_reopened",
            "if(overwrites, latest, stored) as staged",
            f"if(overwrites and earliest_load = {min_load_no:d}, null, stored) as carried",
        )
        .selectExpr(
            "listing_id",
            "staged",
            "struct(carried.host_id, carried.neighbourhood_name) as carried",
            "if(is_reopened, null, fact.pseudo_host_id) as pseudo_host_id",
            f"if({_is_fact_eligible('carried')} and not is_reopened, carried, earliest).host_id as first_host_id",
            f"if({_is_fact_eligible('staged')}, null, fact) as untouched_fact",
            "earliest_load",
            "earliest <> stored as differs",
            "if((stored is null and fact is null) or is_reopened, earliest_load, first_load_no) as first_load_no",
            "greatest(last_load_no, latest_load) as last_load_no",
            "coalesce(load_count, 0) + coalesce(new_loads, 0) as load_count",
        )
    )
    return MergeResult(listings, buckets)


def _build_facts(draft: Draft, listings: DataFrame) -> DataFrame:
    """Build the updated fact rows. Only facts without a pseudonym are joined to the host mapping."""
    eligible = (
        listings.filter(_is_fact_eligible("staged"))
        .select("listing_id", "pseudo_host_id", "first_host_id", "staged.*")
        .withColumn("host_id", F.col("first_host_id"))
    )
    new_facts = eligible.filter("pseudo_host_id is null").drop("pseudo_host_id")
    pseudonymised = stack(
        eligible.filter("pseudo_host_id is not null"),
        lookup_join(new_facts, draft.read(HOST_MAPPINGS), "host_id"),
    )
    return stack(
        lookup_join(pseudonymised, draft.read(NEIGHBOURHOODS), "neighbourhood_name"),
        listings.filter("untouched_fact is not null").select(
            "listing_id", "untouched_fact.*"
        ),
    )


def write_tables(draft: Draft, merge_result: MergeResult, winners: DataFrame) -> None:
    """Write all tables from the result of `merge_listings`.

    The hosts and neighbourhoods of all `winners` are registered, even if a later load overwrites the row.
    """
    spark, (listings, buckets) = draft.spark, merge_result

    def write_facts() -> None:
        draft.replace(LISTING_FACTS, _build_facts(draft, listings), buckets)

    def reconcile_star_schema() -> None:
        dim_keys = stack(
            winners.select("host_id", "neighbourhood_name"),
            listings.select("carried.*"),
        )
        run_concurrently(
            spark,
            lambda: register_names(draft, dim_keys),
            lambda: map_hosts(draft, dim_keys),
        )
        run_concurrently(spark, write_facts, lambda: register_mapped_hosts(draft))

    def update_star_schema_incrementally() -> None:
        run_concurrently(
            spark,
            lambda: register_names(draft, winners),
            lambda: add_new_hosts(draft, winners),
        )
        write_facts()

    staged = listings.filter("staged is not null").select("listing_id", "staged.*")
    run_concurrently(
        spark,
        reconcile_star_schema if buckets is None else update_star_schema_incrementally,
        lambda: draft.replace(STAGED_LISTINGS, staged, buckets),
        lambda: draft.replace(
            LISTING_LOADS, listings.filter("load_count > 0"), buckets
        ),
    )
    draft.marks[RECONCILED_MARK] = draft.fingerprint(*WAREHOUSE_TABLES)
