"""Incremental loading of raw rows, with a load log that lets a run resume where the last one stopped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.loading.merge import (
    claim_load_numbers,
    create_tables,
    merge_listings,
    write_tables,
)
from staymill.operators.backlog import find_pending_rows
from staymill.operators.cleaning import select_winners_per_load
from staymill.operators.merging import sum_counts_by_key
from staymill.operators.parsing import QUARANTINE, malformed_rows
from staymill.quality.constraints import verify_constraints
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import (
    LISTING_VALUES,
    NEIGHBOURHOODS,
    RAW_LISTINGS,
    REAL_HOSTS,
    STAGED_LISTINGS,
    Table,
)
from staymill.sources.scratch import materialise, temporary_results
from staymill.sources.warehouse import Draft, Version, Warehouse

LOAD_COUNTS = ("rows_read", "clean_rows", "inserted", "updated", "unchanged")

# Maps each running total in the log to (per-load increment, baseline table, baseline column).
LOAD_TOTALS = {
    "listings_total": ("inserted", STAGED_LISTINGS, "listing_id"),
    "hosts_total": ("new_hosts", REAL_HOSTS, "host_id"),
    "neighbourhoods_total": ("new_names", NEIGHBOURHOODS, "neighbourhood_name"),
}

LOAD_LOG = Table(
    "load_log",
    {"load_no": "int", **dict.fromkeys((*LOAD_COUNTS, *LOAD_TOTALS), "bigint")},
    key="load_no",
)
# Metadata key for the retracted load numbers. Retracted loads remain in the log.
RETRACTED_MARK = "retracted_loads"


class MalformedRowError(ValueError):
    """Raised in strict mode when a value does not fit its column's type."""


def exclude_retracted(version: Version, df: DataFrame) -> DataFrame:
    retracted = version.marks.get(RETRACTED_MARK)
    return df.filter(~F.col("load_no").isin(retracted)) if retracted else df


def _raise_if_malformed(raw: DataFrame, rules: CleaningRules) -> None:
    if row := malformed_rows(raw, rules).first():
        raise MalformedRowError(
            f"nothing was loaded: line {row.line_id} of load {row.load_no} is malformed"
        )


def _compare_loads(winners: DataFrame) -> DataFrame:
    """Detect changes between each listing's winning rows across loads.

    `differs` flags a change from the previous winner and is null for the first. `loads` is the number
    of loads a row represents: 1 for the first winner, all remaining loads for the last, and 0 otherwise.
    """
    listing_window = "over (partition by listing_id order by load_no)"
    differs = " or ".join(
        f"{name} <> lag({name}) {listing_window}" for name in LISTING_VALUES
    )
    return winners.selectExpr(
        "*",
        f"{differs} as differs",
        f"""case when lag(load_no) {listing_window} is null then 1
                 when lead(load_no) {listing_window} is null then row_number() {listing_window} - 1
                 else 0 end as loads""",
    )


def _find_first_seen_keys(
    base: Version, winners: DataFrame, count_col: str, table: Table, key: str
) -> DataFrame:
    first_seen = winners.groupBy(key).agg(F.min("load_no").alias("load_no"))
    return first_seen.join(base.read(table), key, "left_anti").selectExpr(
        "load_no", f"1 as {count_col}"
    )


def _build_load_log(
    base: Version, raw: DataFrame, winners: DataFrame, listings: DataFrame
) -> DataFrame:
    """Build a log entry for each load in `raw`, as if the loads had been applied one at a time.

    Totals count the listings, hosts and neighbourhoods in `base` or in winning rows up to that load.
    """
    outcomes = ("int(differs) as updated", "int(not differs) as unchanged")
    changes = winners.filter("differs is not false")
    load_counts = sum_counts_by_key(
        ["load_no"],
        raw.selectExpr("load_no", "1 as rows_read"),
        winners.selectExpr("load_no", "clean_rows", *outcomes),
        listings.filter("earliest_load is not null").selectExpr(
            "earliest_load as load_no", "int(differs is null) as inserted", *outcomes
        ),
        _find_first_seen_keys(base, changes, *LOAD_TOTALS["hosts_total"]),
        _find_first_seen_keys(base, changes, *LOAD_TOTALS["neighbourhoods_total"]),
    )
    cumulative_window = Window.orderBy("load_no")
    return load_counts.withColumns(
        {
            total: base.read(table).agg(F.count(column)).scalar()
            + F.sum(increment).over(cumulative_window)
            for total, (increment, table, column) in LOAD_TOTALS.items()
        }
    )


def _merge_and_log(
    draft: Draft, pending: DataFrame, first_load: int, rules: CleaningRules
) -> None:
    winners = materialise(_compare_loads(select_winners_per_load(pending, rules)))
    merged = merge_listings(draft, winners.filter("loads > 0"), first_load)
    run_concurrently(
        draft.spark,
        lambda: write_tables(draft, merged, winners.filter("differs is not false")),
        lambda: draft.append(
            LOAD_LOG, _build_load_log(draft.base, pending, winners, merged.listings)
        ),
    )


def write_loads(
    draft: Draft,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> None:
    """Write the next version from the loads in `raw` that have not been logged yet.

    Raises if the row count of a logged load has changed. Malformed rows are quarantined, or raise
    `MalformedRowError` if `strict` is set.
    """
    with temporary_results(draft.spark):
        pending, first_load = find_pending_rows(
            exclude_retracted(draft, raw), draft.read(LOAD_LOG), "load_no", "rows_read"
        )
        if strict:
            _raise_if_malformed(pending, rules)
        if first_load is not None:
            claim_load_numbers(draft, RAW_LISTINGS.name)
            run_concurrently(
                draft.spark,
                lambda: _merge_and_log(draft, pending, first_load, rules),
                lambda: draft.append_absent(QUARANTINE, malformed_rows(pending, rules)),
            )
    create_tables(draft)


def load_rows(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> Version:
    """Merge pending loads, verify constraints, and publish all tables atomically."""
    draft = warehouse.draft()
    write_loads(draft, raw, rules, strict)
    verify_constraints(draft)
    return draft.publish()
