"""Incrementally maintain stay shares from the latest state of each listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.analysis.stays import COUNT, PROPORTION, ROOM_TYPE_COUNT, with_proportions
from staymill.functions.records import explode_records, record
from staymill.functions.stays import stay_period
from staymill.operators.merging import sum_counts_by_key
from staymill.operators.parsing import valid_rows
from staymill.rules import CleaningRules
from staymill.schema import LOAD_ORDER, Table
from staymill.sources.warehouse import Draft
from staymill.streaming.latest import LatestRecordTable

GROUP = {"neighbourhood_name": "string", "room_type": "string", "stay_period": "string"}

STAY_SHARES = Table(
    "stay_shares",
    {**GROUP, COUNT: "bigint", ROOM_TYPE_COUNT: "bigint", PROPORTION: "decimal(8,5)"},
)
LISTING_GROUPS = LatestRecordTable(
    Table(
        "listing_groups",
        {
            "listing_id": "bigint",
            "snapshot_date": "date",
            "load_no": "int",
            "line_id": "bigint",
            **GROUP,
        },
    ),
    keys=("listing_id",),
    order=("snapshot_date", *LOAD_ORDER),
    # Each snapshot supersedes nearly all rows.
    batches_per_rewrite=4,
)


def build_group_updates(
    raw: DataFrame, night_limit: int, rules: CleaningRules
) -> DataFrame:
    classified_df = valid_rows(raw, rules).withColumn(
        "stay_period", stay_period(night_limit)
    )
    return LISTING_GROUPS.table.conform(classified_df)


def update_shares(draft: Draft, batch: DataFrame) -> None:
    """Update shares by moving each listing with a newer state from its old group to its new group."""
    updates_df = LISTING_GROUPS.add(draft, batch)
    existing_df = LISTING_GROUPS.of_listings(draft.base, updates_df)
    state = F.struct(*LISTING_GROUPS.order, *GROUP)
    changes_df = (
        updates_df.select("listing_id", state.alias("new"))
        .join(
            existing_df.select("listing_id", state.alias("old")), "listing_id", "left"
        )
        .filter("old is null or new > old")
    )
    count_deltas = (
        F.when(
            state_col.isNotNull(),
            record(**{name: state_col[name] for name in GROUP}, **{COUNT: delta}),
        )
        for state_col, delta in ((F.col("new"), 1), (F.col("old"), -1))
    )
    counts_df = sum_counts_by_key(
        list(GROUP),
        draft.read(STAY_SHARES).select(*GROUP, COUNT),
        explode_records(changes_df, count_deltas),
    )
    draft.replace(
        STAY_SHARES,
        with_proportions(counts_df.filter(F.col(COUNT) > 0), "neighbourhood_name"),
    )
