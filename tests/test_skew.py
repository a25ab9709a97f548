"""Test that results stay correct and tasks stay balanced when a hot key holds a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from staymill.catalog import JOBS
from staymill.operators import skew
from staymill.operators.cleaning import clean_rows_and_winners, find_hot_listings
from staymill.operators.numbering import hash_bucket, number_rows, running_total
from staymill.sources.scratch import materialise
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    get_reference_sql,
)

ROWS = 240_000


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 5000)
    return materialise(spark.range(ROWS, numPartitions=8).withColumn("key", key))


def max_partition_rows(rows) -> int:
    counts_df = rows.groupBy(F.spark_partition_id()).count()
    return counts_df.agg(F.max("count")).first()[0]


def max_file_rows(rows) -> int:
    """Return the maximum number of rows written by one task, materialising to prevent column pruning."""
    counts_df = materialise(rows).groupBy("_metadata.file_name").count()
    return counts_df.agg(F.max("count")).first()[0]


def sum_per_kind(rows):
    return rows.groupBy("key", "kind").agg(F.sum("amount").alias("amount"))


def test_detects_hot_keys(lopsided, as_if_large):
    assert skew.find_hot_keys(lopsided, F.col("key")) == [7, None]
    assert skew.find_hot_keys(lopsided, F.col("id")) == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_and_balances_partitions(
    spark, lopsided, as_if_large, how
):
    lookup_df = materialise(
        spark.range(3000).selectExpr("nullif(id, 0) as key", "id * 2 as value")
    )
    joined_df = skew.lookup_join(lopsided, lookup_df, "key", how)
    expected_df = lopsided.join(lookup_df, "key", how)
    checksum = F.count("*"), F.sum(F.hash(*expected_df.columns))
    assert joined_df.agg(*checksum).first() == expected_df.agg(*checksum).first()
    assert max_partition_rows(joined_df) < ROWS / 8


def test_lookup_join_broadcasts_only_small_tables(spark, lopsided, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    small_df, large_df = (
        materialise(spark.range(size, numPartitions=1).toDF("id"))
        for size in (10, ROWS)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.lookup_join(lopsided, small_df, "id")
    )
    assert "Broadcast" not in get_executed_plan(
        skew.lookup_join(lopsided, large_df, "id")
    )
    assert_same_rows(
        skew.lookup_join(small_df, lopsided, "id"),
        small_df.join(lopsided, "id", "left"),
    )


def test_small_files_with_many_rows_broadcast_join_keys_and_stay_balanced(
    spark, lopsided, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    configure("spark.sql.adaptive.enabled", False)
    df = materialise(lopsided.selectExpr("if(id % 3 = 0, 7, id % 60) as key"))
    assert skew.fits_broadcast(df)
    joined_df = skew.lookup_join(
        df,
        materialise(spark.range(ROWS).selectExpr("id as key", "-id as value")),
        "key",
    )
    assert re.search(
        r"BroadcastExchange.*\n.*HashAggregate\(keys=\[key",
        get_executed_plan(joined_df),
    )
    assert joined_df.filter("value = -key").count() == ROWS
    assert max_partition_rows(joined_df.filter("key = 7")) < ROWS / 8


@pytest.mark.parametrize(("hot", "shuffles"), [([], 1), ([7, None], 2)])
def test_chained_aggregations_shuffle_non_hot_keys_once(lopsided, hot, shuffles):
    def apply_aggregations(rows):
        return (
            rows.groupBy("key", "kind")
            .agg(F.sum("amount").alias("sum"))
            .groupBy("key")
            .agg(F.max("sum"))
        )

    df = lopsided.selectExpr("key", "id % 7 as kind", "id as amount")
    partitioned_df = skew.partition_by_key(df, "key", hot, sum_per_kind)
    assert (
        get_executed_plan(apply_aggregations(partitioned_df)).count("Exchange")
        == shuffles
    )
    assert_same_rows(apply_aggregations(partitioned_df), apply_aggregations(df))


def test_hot_keys_are_pre_aggregated_before_repartitioning(lopsided, as_if_large):
    df = lopsided.selectExpr("key", "id % 7 as kind", "id as amount")
    partitioned_df = skew.partition_by_key(
        df, "key", skew.find_hot_keys(df, F.col("key")), sum_per_kind
    )
    assert max_partition_rows(partitioned_df) < ROWS / 8


def test_hot_listing_cleaning_is_distributed_across_tasks(lopsided, as_if_large):
    records_df = lopsided.selectExpr(
        "id as line_id",
        "1 as load_no",
        "concat(key, if(id % 2 = 0, '', '.0')) as id",
        "string(id % 150000) as host_id",
        "'Harbour' as neighbourhood_cleansed",
        "'Hotel room' as room_type",
        "'2' as minimum_nights",
        "'4.5' as review_scores_rating",
    )
    assert find_hot_listings(records_df) == [7]
    balanced_df, skewed_df = (
        clean_rows_and_winners(records_df, hot_keys) for hot_keys in ([7], [])
    )
    checksum = F.count("*"), F.count_if("is_winner"), F.sum(F.hash(*skewed_df.columns))
    assert balanced_df.agg(*checksum).first() == skewed_df.agg(*checksum).first()
    assert max_file_rows(balanced_df) < ROWS / 8 < max_file_rows(skewed_df)


def test_rows_are_numbered_without_gaps(spark):
    numbered_df = number_rows(spark.range(5000), "number", hash_bucket("id"), ["id"])
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 5001))


def test_running_totals_continue_across_buckets(spark):
    df = spark.range(200).withColumn("group", F.col("id") % 2)
    totals_df = running_total(
        df, "total", F.col("id"), F.floor(F.col("id") / 30), ["id"], ["group"]
    )
    assert_same_rows(
        totals_df, ((n, n % 2, sum(range(n % 2, n + 1, 2))) for n in range(200))
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_fill_mean_rating",
        "host_portfolios",
        "host_transfer_networks",
        "late_loads",
        "listing_history",
        "load_warehouse",
        "purge_departed_hosts",
        "reconcile_facts_with_staging",
        "stay_period_switches",
        "stream_conversion_alerts",
        "upsert_staging",
    ],
)
def test_hot_key_code_paths_match_reference_sql(
    spark, tables, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "LEAST_HOT_DRAWS", 2)
    rows_by_table = generate_edge_case_tables(seed=2)
    for row in rows_by_table["raw_listings"][::3]:
        row["id"] = 100
    for row in (
        *rows_by_table["raw_listings"][1::3],
        *rows_by_table["staged_listings"][::3],
    ):
        row["host_id"] = 10
    data_dir = tables(**rows_by_table)
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(get_reference_sql(JOBS[name]), data_dir)[1]
    )
