import re
from decimal import Decimal
from hashlib import sha256

import pytest

from staymill.plans import privacy
from staymill.rules import ENTIRE_HOME
from staymill.schema import (
    HOST_MAPPINGS,
    HOST_TABLES,
    LISTING_FACTS,
    PSEUDO_HOSTS,
    RAW_LISTINGS,
    REAL_HOSTS,
    STAGED_LISTINGS,
)
from staymill.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows, bag
from tests.support.plain_load import exact_values
from tests.support.tables import make_raw_row, read_rows, make_stored_row, to_dataframe


def test_new_hosts_get_persistent_random_pseudonyms(spark, awkward_dir, warehouse_dir):
    mapping_rows = read_rows(awkward_dir, HOST_MAPPINGS)
    existing_mappings = {row["host_id"]: row["pseudo_host_id"] for row in mapping_rows}
    host_rows = (*mapping_rows, *read_rows(awkward_dir, REAL_HOSTS))
    host_rows += tuple(filter(exact_values, read_rows(awkward_dir, RAW_LISTINGS)))
    host_ids = {row["host_id"] for row in host_rows} - {None}

    result = privacy.pseudonymise_new_hosts(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    )
    expected = (
        (host_id, existing_mappings.get(host_id), host_id not in existing_mappings)
        for host_id in host_ids
    )
    assert_same_rows(result.drop("pseudo_host_id"), expected)
    assert result.filter("pseudo_host_id <> previous_pseudo_host_id").isEmpty()
    new_pseudonyms = {row.pseudo_host_id for row in result.filter("is_new").collect()}
    assert len(new_pseudonyms) == len(host_ids - set(existing_mappings)) > 0
    assert all(re.fullmatch("[0-9a-f]{32}", pseudonym) for pseudonym in new_pseudonyms)

    written = real_hosts, mappings, pseudonyms = list(
        map(bag, read_tables(spark, warehouse_dir, *HOST_TABLES))
    )
    assert real_hosts == bag((host_id,) for host_id in host_ids)
    assert mappings == bag(result.select("pseudo_host_id", "host_id")) | bag(
        row.values() for row in mapping_rows
    )
    existing_pseudonyms = bag(read_table(spark, awkward_dir, PSEUDO_HOSTS))
    assert pseudonyms == bag(mapping[:1] for mapping in mappings) | existing_pseudonyms

    rerun_df = privacy.pseudonymise_new_hosts(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    )
    assert rerun_df.filter("is_new").isEmpty()
    assert list(map(bag, read_tables(spark, warehouse_dir, *HOST_TABLES))) == written

    independent_run_df = privacy.pseudonymise_new_hosts(spark, awkward_dir)
    assert not new_pseudonyms & {
        row.pseudo_host_id for row in independent_run_df.collect()
    }


def test_secret_is_read_from_session_config_and_not_exposed_in_query_plan(
    spark, tables, configure, monkeypatch
):
    # Dummy secret, used only in this test.
    secret = "grünes Geheimnis"
    data_dir = tables(staged_listings=[make_stored_row(host_id=-42)])
    configure(privacy.SECRET_SETTING, secret)
    result = privacy.pseudonymise_keyed(spark, data_dir)
    assert (
        result.collect()[0].pseudo_host_id
        == sha256(f"{secret}-42".encode()).hexdigest()[:32]
    )
    assert secret not in result._jdf.queryExecution().toString()

    monkeypatch.delenv(privacy.SECRET_VARIABLE, raising=False)
    spark.conf.unset(privacy.SECRET_SETTING)
    with pytest.raises(ValueError, match="without a secret"):
        privacy.pseudonymise_keyed(spark, data_dir)
    configure(privacy.SECRET_SETTING, "")
    with pytest.raises(ValueError, match="without a secret"):
        privacy.pseudonymise_keyed(spark, data_dir)


def test_reassignment_updates_only_pseudonyms_and_is_idempotent(
    spark, awkward_dir, warehouse_dir
):
    transfers = privacy.reassign_transferred_listings(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    ).collect()
    updates = {
        transfer.listing_id: {"pseudo_host_id": transfer.new_pseudo_host_id}
        for transfer in transfers
    }
    assert updates
    expected = (
        fact | updates.get(fact["listing_id"], {})
        for fact in read_rows(awkward_dir, LISTING_FACTS)
    )
    assert_same_rows(
        read_table(spark, warehouse_dir, LISTING_FACTS), map(dict.values, expected)
    )
    assert privacy.reassign_transferred_listings(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    ).isEmpty()


def test_purge_removes_only_departed_host_ids(spark, awkward_dir, warehouse_dir):
    purged = privacy.purge_departed_hosts(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    ).collect()
    departed_ids = {row.host_id for row in purged}
    assert departed_ids

    for table in (REAL_HOSTS, HOST_MAPPINGS):
        remaining = (
            row.values()
            for row in read_rows(awkward_dir, table)
            if row["host_id"] not in departed_ids
        )
        assert_same_rows(read_table(spark, warehouse_dir, table), remaining)
    staged_rows = read_rows(awkward_dir, STAGED_LISTINGS)
    redacted_rows = (
        row | {"host_id": None} if row["host_id"] in departed_ids else row
        for row in staged_rows
    )
    assert_same_rows(
        read_table(spark, warehouse_dir, STAGED_LISTINGS),
        map(dict.values, redacted_rows),
    )
    assert_same_rows(
        *(
            read_table(spark, directory, LISTING_FACTS)
            for directory in (warehouse_dir, awkward_dir)
        )
    )
    assert privacy.purge_departed_hosts(
        spark, awkward_dir, warehouse_dir=warehouse_dir
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [privacy.reassign_transferred_listings, privacy.purge_departed_hosts]
)
def test_missing_table_raises_instead_of_reading_as_empty(spark, tmp_path, job):
    to_dataframe(spark, RAW_LISTINGS, [make_raw_row()]).write.parquet(
        str(tmp_path / "raw_listings.parquet")
    )
    with pytest.raises(FileNotFoundError, match="lacks the tables listing_facts"):
        job(spark, str(tmp_path))


def test_anonymous_release_generalises_or_suppresses_small_groups(spark, tables):
    facts = [
        *(make_stored_row(pseudo_host_id=host) for host in "aab"),
        make_stored_row(pseudo_host_id="a", review_scores_rating=None),
        make_stored_row(pseudo_host_id="c", review_scores_rating=Decimal("4.49")),
        *(
            make_stored_row(pseudo_host_id=host, neighbourhood_id=key)
            for key, host in enumerate("de", start=2)
        ),
        *(make_stored_row(pseudo_host_id="f", room_type=None) for _ in range(9)),
    ]
    expected = [
        ("rating", 1, ENTIRE_HOME, "short-term", 4.5, 3, 2),
        ("neighbourhood", 1, ENTIRE_HOME, "short-term", None, 2, 2),
        ("city", None, ENTIRE_HOME, "short-term", None, 2, 2),
    ]
    assert_same_rows(
        privacy.anonymous_release(spark, tables(listing_facts=facts), safe_crowd=2),
        expected,
    )
