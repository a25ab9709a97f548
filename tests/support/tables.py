"""Helpers for writing and reading small test tables without Spark."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staymill.rules import ENTIRE_HOME
from staymill.schema import INPUT_TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(4,2)": pa.decimal128(4, 2),
}

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def week(offset: int) -> date:
    return date(2025, 3, 1) + timedelta(weeks=offset)


def make_raw_row(**overrides) -> dict:
    """Build a raw row from valid defaults, with `overrides` applied."""
    return {
        "load_no": 1,
        "snapshot_date": week(0),
        "received_at": NOON,
        "id": 1,
        "host_id": 1,
        "neighbourhood_cleansed": "Harbour",
        "room_type": ENTIRE_HOME,
        "minimum_nights": "2",
        "review_scores_rating": "4.5",
        **overrides,
    }


def add_sequential_keys(
    rows: Iterable[dict], key_column: str = "line_id"
) -> list[dict]:
    return [
        {key_column: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def make_stored_row(**overrides) -> dict:
    """Build a row compatible with both the staging and fact table schemas."""
    return {
        "host_id": 1,
        "pseudo_host_id": "a" * 32,
        "neighbourhood_name": "Harbour",
        "neighbourhood_id": 1,
        "room_type": ENTIRE_HOME,
        "minimum_nights": 2,
        "review_scores_rating": Decimal("4.50"),
        **overrides,
    }


def to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table, using the row number as the key where none is given."""
    schema = pa.schema(
        (name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()
    )
    return pa.Table.from_pylist(add_sequential_keys(rows, table.key), schema)


def to_dataframe(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def write_tables(output_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, rows_by_table.get(table.name, ())),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
