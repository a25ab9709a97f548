from collections import Counter, defaultdict
from math import sqrt
from statistics import mean

import pytest
from pyspark.sql import functions as F

from staymill.analysis.estimates import estimate_listings_per_host, sample_homes
from staymill.operators.frequent import find_frequent_values
from staymill.plans import estimates
from staymill.rules import ENTIRE_HOME
from staymill.schema import LISTING_FACTS, RAW_LISTINGS
from staymill.sources.tables import read_table
from tests.support.compare import bag
from tests.support.plain_load import exact_values
from tests.support.tables import read_rows

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def group_rows(rows, key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


@parametrize_datasets
def test_host_estimates_are_within_tolerance(spark, data_dir):
    facts = read_rows(data_dir, LISTING_FACTS)
    groups = group_rows(facts, "neighbourhood_id")
    result_df = estimates.approx_listings_per_host(spark, data_dir)
    for key, listings, total, hosts, per_host, weighted in result_df.collect():
        group = groups.pop(key)
        assert (listings, total) == (len(group), len(facts))
        assert 1 <= hosts <= listings and hosts == approx_count(
            len({row["pseudo_host_id"] for row in group})
        )
        assert (per_host, weighted) == pytest.approx(
            (listings / hosts, listings**2 / hosts / total)
        )
    assert not groups


def test_host_estimates_are_within_tolerance_with_saturated_sketches(spark):
    facts_df = spark.range(900_000).selectExpr(
        "id % 3 as neighbourhood_id", "hex(id div 6) as pseudo_host_id"
    )
    host_estimates = [
        row.host_estimate for row in estimate_listings_per_host(facts_df).collect()
    ]
    assert host_estimates == [approx_count(150_000)] * 3


@parametrize_datasets
def test_rolling_estimates_are_within_tolerance(spark, data_dir):
    valid_rows = list(filter(exact_values, read_rows(data_dir, RAW_LISTINGS)))
    groups = group_rows(valid_rows, "neighbourhood_cleansed")
    result = estimates.approx_active_hosts(spark, data_dir).collect()
    row_counts = Counter(
        (row["snapshot_date"], row["neighbourhood_cleansed"]) for row in valid_rows
    )
    assert bag(row[:3] for row in result) == bag(
        (*key, count) for key, count in row_counts.items()
    )
    for date, name, _, recent_hosts, recent_listings, cumulative_hosts in result:
        cumulative_rows = [row for row in groups[name] if row["snapshot_date"] <= date]
        recent_rows = [
            row for row in cumulative_rows if (date - row["snapshot_date"]).days < 28
        ]
        assert recent_hosts == approx_count(
            len({row["host_id"] for row in recent_rows})
        )
        assert recent_listings == approx_count(len({row["id"] for row in recent_rows}))
        assert cumulative_hosts == approx_count(
            len({row["host_id"] for row in cumulative_rows})
        )


@pytest.mark.parametrize("data_dir", ["large", "awkward"], indirect=True)
def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for fact in read_rows(data_dir, LISTING_FACTS):
        for measure in ("minimum_nights", "review_scores_rating"):
            if fact[measure] is not None:
                values[fact["neighbourhood_id"], measure].append(float(fact[measure]))

    result = estimates.approx_neighbourhood_quantiles(spark, data_dir).collect()
    assert bag(row[:3] for row in result) == bag(
        (*key, p) for key in values for p in estimates.PERCENTILES
    )
    for key, measure, percentile, count, estimate in result:
        group = values[key, measure]
        assert count == len(group) and estimate in group
        assert (
            sum(value < estimate for value in group)
            <= (percentile + 1) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in group)
            >= (percentile - 1) / 100 * count - 1
        )


def assert_heavy_hitters(actual, counts: Counter) -> None:
    total = counts.total()
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for value, estimate, total_rows in actual:
        assert total_rows == total and counts[value] >= 0.004 * total
        assert abs(estimate - counts[value]) <= 0.001 * total


@parametrize_datasets
def test_finds_heavy_hitter_hosts(spark, data_dir):
    host_ids = (row["host_id"] for row in read_rows(data_dir, RAW_LISTINGS))
    counts = Counter(host_id for host_id in host_ids if host_id is not None)
    assert_heavy_hitters(
        estimates.approx_heavy_hosts(spark, data_dir).collect(), counts
    )


def test_distinguishes_near_threshold_values_in_high_cardinality_data(spark):
    value_expr = "case when id % 200 = 0 then -1 when id % 260 = 1 then -2 when id < 4100 then -3 else id end"
    df = spark.range(800_000, numPartitions=5).select(F.expr(value_expr).alias("value"))
    counts = Counter(df.toArrow()["value"].to_pylist())
    heavy_hitters = find_frequent_values(df, "value", 0.005).collect()
    assert {row.value for row in heavy_hitters} == {-1, -3}
    assert_heavy_hitters(heavy_hitters, counts)


def test_sample_is_stratified_uniform_and_reproducible(spark, large_dir):
    homes = (
        fact
        for fact in read_rows(large_dir, LISTING_FACTS)
        if fact["room_type"] == ENTIRE_HOME
        if fact["minimum_nights"] is not None and fact["minimum_nights"] < 30
    )
    strata = group_rows(homes, "neighbourhood_id")
    sample = estimates.inspection_sample(spark, large_dir).collect()
    sample_counts = Counter(row.neighbourhood_id for row in set(sample))
    assert sample_counts == {
        key: min(len(stratum), 20) for key, stratum in strata.items()
    }

    relative_ranks = []
    for listing_id, key, _, stratum_size, weight in sample:
        ids = sorted(fact["listing_id"] for fact in strata[key])
        assert (stratum_size, weight) == (len(ids), len(ids) / sample_counts[key])
        relative_ranks.append((ids.index(listing_id) + 0.5) / stratum_size)
    assert mean(relative_ranks) == pytest.approx(0.5, abs=1.5 / sqrt(len(sample)))

    shuffled_df = read_table(spark, large_dir, LISTING_FACTS).repartition(
        5, "pseudo_host_id"
    )
    assert (
        bag(sample_homes(shuffled_df, 20, seed=1))
        == bag(sample)
        != bag(sample_homes(shuffled_df, 20, seed=2))
    )


def test_summaries_update_idempotently_without_earlier_raw_loads(
    spark, awkward_dir, tables, warehouse_dir
):
    raw_rows = read_rows(awkward_dir, RAW_LISTINGS)
    first_batch = [
        row for row in raw_rows if row["load_no"] <= 2 or row["load_no"] == 9
    ]
    second_batch = [row for row in raw_rows if row["load_no"] >= 2]
    for rows in (first_batch, second_batch, second_batch):
        result_df = estimates.approx_active_hosts(
            spark, tables(raw_listings=rows), warehouse_dir=warehouse_dir
        )
    assert bag(result_df) == bag(estimates.approx_active_hosts(spark, awkward_dir))
