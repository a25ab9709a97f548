"""Tests that value counts are exact and that values per task stay bounded as the table grows."""

import re

import pytest

from staymill.catalog import JOBS
from staymill.operators import counting
from staymill.quality.raw_values import profile_columns
from staymill.schema import CORE_FIELDS
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    get_reference_sql,
)


@pytest.fixture
def tiny_tasks(configure, monkeypatch):
    """Shrink batch and task sizes so duplicates span many Arrow batches and each column spans many tasks."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(counting, "LEAST_TASK_ROWS", 10)


@pytest.mark.parametrize("millions", [10, 40])
def test_profile_bounds_values_per_task_as_table_grows(spark, millions):
    fields = (f"string(id) as {name}" for name in CORE_FIELDS)
    raw_df = spark.range(millions * 1_000_000, numPartitions=2).selectExpr(
        "1 as load_no", *fields
    )
    pre_shuffle_plan = get_executed_plan(profile_columns(raw_df)).rpartition(
        "Exchange"
    )[2]
    assert "Aggregate" not in pre_shuffle_plan
    assert re.search(rf"text#\d+, {millions}\), REPARTITION_BY_NUM", pre_shuffle_plan)


def test_value_counts_are_summed_across_batches(spark, tiny_tasks):
    rows = [
        (1, 2**63 - 1, "3"),
        (1, 2**63 - 2, "3.0"),
        (1, 3, "3"),
        (None, None, ""),
        (None, None, None),
    ]
    df = spark.createDataFrame(
        rows * 20, "load_no int, id long, nights string"
    ).coalesce(2)
    ids = [(1, "id", str(value), 20) for value in (2**63 - 1, 2**63 - 2, 3)] + [
        (None, "id", None, 40)
    ]
    nights = [
        (1, "nights", "3", 40),
        (1, "nights", "3.0", 20),
        (None, "nights", "", 20),
        (None, "nights", None, 20),
    ]
    assert_same_rows(
        counting.count_values(df, "load_no", ["id", "nights"]), ids + nights
    )


def test_profile_is_independent_of_batch_and_task_size(spark, awkward_dir, tiny_tasks):
    job = JOBS["profile_raw_columns"]
    assert_same_rows(
        job(spark, awkward_dir), run_sql(get_reference_sql(job), awkward_dir)[1]
    )
