"""Build small DataFrames from literal values without starting a Python worker."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from staymill.schema import Table


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimiser prunes from joins and unions."""
    columns = (
        f"cast(null as {data_type}) as {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"select {', '.join(columns)} where false")


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def redacted_literal(spark: SparkSession, value: str) -> Column:
    """Return a constant column whose value, unlike a literal, does not appear in query plans or event logs."""
    return literal_rows(spark, [{"hidden": value}]).scalar()
