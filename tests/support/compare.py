"""Helpers for comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staymill.catalog import Job


def bag(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, with doubles rounded to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = bag(actual), bag(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        actual == expected
    ), f"{len(extra)} surplus: {extra[:5]}; {len(missing)} lacking: {missing[:5]}"


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query from its sibling `_sql` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
