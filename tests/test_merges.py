from staymill.functions.numbers import decimals_as_doubles
from staymill.operators.merging import upsert
from staymill.plans import merges, merges_sql
from staymill.schema import (
    LISTING_FACTS,
    LISTING_COLUMNS,
    NEIGHBOURHOODS,
    RAW_LISTINGS,
    STAGED_LISTINGS,
)
from staymill.sources.literals import literal_rows
from staymill.sources.tables import read_table
from tests.support.compare import assert_same_rows, bag, run_sql
from tests.support.plain_load import exact_values
from tests.support.tables import read_rows, make_stored_row


def test_upsert_applies_source_nulls_and_preserves_keep_columns(spark):
    def make_df(*rows):
        return literal_rows(
            spark, (dict(zip(("key", "kept", "value"), row)) for row in rows)
        )

    target_df = make_df((1, "old", 1), (2, None, 2), (3, "old", None), (4, "old", 4))
    source_df = make_df(
        (1, "new", None), (2, "new", 9), (3, "new", None), (5, "new", 5)
    )
    expected = [
        (1, "old", None, "updated"),
        (2, None, 9, "updated"),
        (3, "old", None, "unchanged"),
        (4, "old", 4, "absent"),
        (5, "new", 5, "inserted"),
    ]
    assert_same_rows(upsert(target_df, source_df, "key", keep=["kept"]), expected)


def write_raw_subset(source_dir, tables, predicate) -> str:
    raw_rows = [row for row in read_rows(source_dir, RAW_LISTINGS) if predicate(row)]
    return tables(
        raw_listings=raw_rows, staged_listings=read_rows(source_dir, STAGED_LISTINGS)
    )


def test_incremental_upsert_matches_single_run(
    spark, awkward_dir, tables, warehouse_dir
):
    for predicate in (lambda row: row["load_no"] < 5, lambda row: row["load_no"] >= 5):
        merges.upsert_staging(
            spark,
            write_raw_subset(awkward_dir, tables, predicate),
            warehouse_dir=warehouse_dir,
        )
    expected = (row[:6] for row in run_sql(merges_sql.UPSERT_STAGING, awkward_dir)[1])
    assert_same_rows(
        decimals_as_doubles(read_table(spark, warehouse_dir, STAGED_LISTINGS)), expected
    )


def test_merge_handles_out_of_order_snapshots(
    spark, awkward_dir, tables, warehouse_dir
):
    for predicate in (
        lambda row: row["snapshot_date"].month > 3,
        lambda row: row["snapshot_date"].month <= 3,
    ):
        subset_dir = write_raw_subset(awkward_dir, tables, predicate)
        merged_df = merges.merge_in_snapshot_order(
            spark, subset_dir, warehouse_dir=warehouse_dir
        )
    assert_same_rows(
        merged_df, run_sql(merges_sql.MERGE_IN_SNAPSHOT_ORDER, awkward_dir)[1]
    )


def test_merge_delete_missing_writes_all_but_deleted_rows(
    spark, awkward_dir, warehouse_dir
):
    merged_df = merges.merge_delete_missing(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    )
    assert not merged_df.filter("outcome = 'deleted'").isEmpty()
    written_df = decimals_as_doubles(read_table(spark, warehouse_dir, STAGED_LISTINGS))
    assert_same_rows(
        written_df, merged_df.filter("outcome <> 'deleted'").select(*LISTING_COLUMNS)
    )


def test_merge_delete_missing_deletes_nothing_without_snapshot(spark, tables):
    merged_df = merges.merge_delete_missing(
        spark, tables(staged_listings=[make_stored_row()])
    )
    assert_same_rows(merged_df.select("outcome"), [("kept",)])


def test_register_neighbourhoods_assigns_ids_above_max_and_is_idempotent(
    spark, awkward_dir, warehouse_dir
):
    existing_rows = read_rows(awkward_dir, NEIGHBOURHOODS)
    ids = {row["neighbourhood_name"]: row["neighbourhood_id"] for row in existing_rows}
    first_loads = {}
    for row in sorted(
        filter(exact_values, read_rows(awkward_dir, RAW_LISTINGS)),
        key=lambda r: r["load_no"],
    ):
        first_loads.setdefault(row["neighbourhood_cleansed"], row["load_no"])

    result_df = merges.register_neighbourhoods(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    )
    expected = (
        (name, ids.get(name), first_loads.get(name))
        for name in {*ids, *first_loads} - {None}
    )
    assert_same_rows(result_df.drop("neighbourhood_id"), expected)
    assert result_df.filter("neighbourhood_id <> previous_id").isEmpty()
    new_ids = sorted(
        row.neighbourhood_id
        for row in result_df.filter("previous_id is null").collect()
    )
    max_id = max(
        row["neighbourhood_id"]
        for row in existing_rows + read_rows(awkward_dir, LISTING_FACTS)
    )
    assert new_ids == list(
        range(max_id + 1, max_id + 1 + len(set(first_loads) - set(ids)))
    )

    written_rows = bag(read_table(spark, warehouse_dir, NEIGHBOURHOODS))
    assert bag(row.values() for row in existing_rows) <= written_rows
    merges.register_neighbourhoods(spark, awkward_dir, warehouse_dir=warehouse_dir)
    assert bag(read_table(spark, warehouse_dir, NEIGHBOURHOODS)) == written_rows
