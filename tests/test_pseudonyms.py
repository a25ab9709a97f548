"""Test that random pseudonyms cannot be derived from anything Spark displays or logs."""

import pytest
from pyspark.sql import functions as F

from staymill.loading import registration
from staymill.sources.warehouse import Draft, Warehouse
from tests.support.compare import get_executed_plan

HOST_COUNT = 20_000


@pytest.fixture
def issue(spark):
    hosts_df = spark.range(HOST_COUNT, numPartitions=8).toDF("host_id")
    return lambda: registration.issue_pseudonyms(Warehouse(spark).draft(), hosts_df)


def test_pseudonyms_differ_across_runs_with_same_uuid_seed(issue, monkeypatch):
    monkeypatch.setattr(F, "uuid", lambda: F.expr("uuid(1)"))
    assert (
        issue().union(issue()).select("pseudo_host_id").distinct().count()
        == 2 * HOST_COUNT
    )


def test_per_run_secret_is_not_exposed_in_query_plan(issue, monkeypatch):
    # Dummy secret, used only in this test.
    monkeypatch.setattr(registration.secrets, "token_hex", lambda _: "feedfacefeedface")
    monkeypatch.setattr(Draft, "append", lambda draft, table, rows: rows)
    mappings_df = issue()
    assert len(mappings_df.collect()) == HOST_COUNT
    assert (
        "feedface"
        not in get_executed_plan(mappings_df)
        + mappings_df._jdf.queryExecution().toString()
    )
