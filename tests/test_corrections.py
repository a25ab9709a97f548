import re

import pytest

from staymill.loading import registration
from staymill.loading.rotation import ROTATED_PSEUDONYMS, ROTATION_TABLES
from staymill.operators.backlog import ChangedDeliveryError
from staymill.plans.corrections import (
    repair_references,
    retract_loads,
    rotate_pseudonyms,
)
from staymill.plans.loads import load_warehouse
from staymill.plans.warehouse_checks import check_references
from staymill.quality.constraints import ConstraintError
from staymill.schema import HOST_MAPPINGS, LISTING_FACTS
from staymill.sources.warehouse import Warehouse
from staymill.streaming.jobs import stream_pseudonymise
from staymill.streaming.pseudonyms import PSEUDONYMISED_ROWS
from tests.support.compare import assert_same_rows
from tests.support.tables import make_raw_row, read_rows, make_stored_row


def test_repair_recovers_only_unambiguous_names_and_hosts(spark, tables, warehouse_dir):
    # Each tuple holds a fact's pseudonym and neighbourhood ID, then its staged row's host ID and neighbourhood name.
    listings = [
        ("sole", 2, 20, "Hill"),
        ("sole", 2, 1, "Harbour"),
        ("torn", 3, 30, "North"),
        ("torn", 3, 40, "South"),
        ("rival", 4, 40, None),
    ]
    columns = ("pseudo_host_id", "neighbourhood_id", "host_id", "neighbourhood_name")
    rows = [make_stored_row(**dict(zip(columns, listing))) for listing in listings]
    data_dir = tables(
        listing_facts=rows,
        staged_listings=rows,
        neighbourhoods=[make_stored_row()],
        host_mappings=[{"pseudo_host_id": "known", "host_id": 1}],
        pseudo_hosts=[
            {"pseudo_host_id": name} for name in ("known", "torn", "rival", "unused")
        ],
    )
    expected = [
        *(
            ("neighbourhoods", *row)
            for row in (("2", "Hill"), ("3", None), ("4", None))
        ),
        *(
            ("host_mappings", *row)
            for row in (
                ("sole", "20"),
                ("torn", None),
                ("rival", None),
                ("unused", None),
            )
        ),
        ("pseudo_hosts", "sole", None),
        ("real_hosts", "1", None),
        ("real_hosts", "20", None),
    ]
    assert_same_rows(
        repair_references(spark, data_dir, warehouse_dir=warehouse_dir), expected
    )
    assert check_references(spark, warehouse_dir).isEmpty()
    assert repair_references(spark, data_dir, warehouse_dir=warehouse_dir).isEmpty()


def test_retracted_loads_are_rolled_back_and_not_reloaded(spark, tables, warehouse_dir):
    # Each tuple is (load_no, listing_id, host_id, minimum_nights).
    history = [
        (1, 1, 10, 2),
        (2, 1, 11, 3),
        (3, 1, 12, 4),
        (1, 2, 10, 2),
        (2, 3, 13, 2),
        (3, 3, 13, 2),
    ]
    rows = [
        make_raw_row(load_no=load, id=key, host_id=host, minimum_nights=str(n))
        for load, key, host, n in history
    ]
    data_dir = tables(raw_listings=rows)
    warehouse = Warehouse(spark, warehouse_dir)
    load_warehouse(spark, data_dir, warehouse_dir=warehouse_dir)
    mappings_df = warehouse.current().read(HOST_MAPPINGS)

    def retract(source_dir: str, *loads: int):
        result_df = retract_loads(
            spark, source_dir, warehouse_dir=warehouse_dir, loads=loads
        )
        return result_df.select(
            "listing_id",
            "outcome",
            "load_no",
            "fact_host_id",
            "staged_host_id",
            "minimum_nights",
        )

    with pytest.raises(ValueError, match="name the loads"):
        retract(data_dir)
    with pytest.raises(ChangedDeliveryError, match="raw rows of load 3"):
        retract(tables(raw_listings=rows[:-1]), 1)
    expected = [
        (1, "changed", 3, 11, 12, 4),
        (2, "removed", *[None] * 4),
        (3, "unchanged", 3, 13, 13, 2),
    ]
    assert_same_rows(retract(data_dir, 1, 99), expected)
    assert_same_rows(
        retract(data_dir, 1, 3),
        [(1, "changed", 2, 11, 11, 3), (3, "unchanged", 2, 13, 13, 2)],
    )

    late_row_dir = tables(raw_listings=[*rows, make_raw_row(load_no=1, id=4)])
    facts_df = load_warehouse(spark, late_row_dir, warehouse_dir=warehouse_dir)
    assert_same_rows(
        facts_df.select("listing_id", "host_id", "minimum_nights"),
        [(1, 11, 3), (3, 13, 2)],
    )
    assert_same_rows(warehouse.current().read(HOST_MAPPINGS), mappings_df)


@pytest.mark.parametrize("table", ["staged_listings", "listing_facts"])
def test_retraction_fails_for_preexisting_listing(spark, tables, warehouse_dir, table):
    data_dir = tables(raw_listings=[make_raw_row()], **{table: [make_stored_row()]})
    load_warehouse(spark, data_dir, warehouse_dir=warehouse_dir)
    with pytest.raises(ValueError, match="taken over"):
        retract_loads(spark, data_dir, warehouse_dir=warehouse_dir, loads=[1])


def test_rotation_changes_only_pseudonyms(spark, awkward_dir, warehouse_dir):
    streamed_df = stream_pseudonymise(spark, awkward_dir, warehouse_dir=warehouse_dir)
    rotation_log = rotate_pseudonyms(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    ).collect()
    old_to_new = {
        row.old_pseudo_host_id: row.new_pseudo_host_id for row in rotation_log
    }
    assert len({*old_to_new, *old_to_new.values()}) == 2 * len(rotation_log)
    assert all(
        re.fullmatch("[0-9a-f]{32}", pseudonym) for pseudonym in old_to_new.values()
    )

    warehouse = Warehouse(spark, warehouse_dir)
    after = warehouse.current()
    before = warehouse.version(after.number - 1)
    assert streamed_df.count() and "/restricted/" in after.paths(ROTATED_PSEUDONYMS)[0]
    for table in (*ROTATION_TABLES, PSEUDONYMISED_ROWS):
        rows = before.read(table).collect()
        expected = (
            row.asDict() | {"pseudo_host_id": old_to_new[row.pseudo_host_id]}
            for row in rows
        )
        assert_same_rows(after.read(table), (row.values() for row in expected))

    mappings, pseudo_hosts, _ = (
        before.read(table).collect() for table in ROTATION_TABLES
    )
    for old, _, *details in rotation_log:
        ids = [
            fact["listing_id"]
            for fact in read_rows(awkward_dir, LISTING_FACTS)
            if fact["pseudo_host_id"] == old
        ]
        hosts = dict(mappings)
        assert details == [
            old in hosts,
            (old,) in pseudo_hosts,
            hosts.get(old),
            len(ids),
            min(ids, default=None),
        ]


def test_rotation_does_not_publish_when_pseudonym_is_reused(
    spark, tables, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(
        registration, "random_pseudonym", lambda _: registration.F.lit("a" * 32)
    )
    with pytest.raises(ConstraintError, match="old or issued twice"):
        rotate_pseudonyms(
            spark,
            tables(listing_facts=[make_stored_row()]),
            warehouse_dir=warehouse_dir,
        )
    assert not Warehouse(spark, warehouse_dir).current().holds(ROTATED_PSEUDONYMS)
