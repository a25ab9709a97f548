"""Schema metadata and row counts for warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.operators.merging import stack
from staymill.schema import Table
from staymill.sources.literals import literal_rows
from staymill.sources.warehouse import Version


def describe_tables(version: Version, tables: Iterable[Table]) -> DataFrame:
    """Return one row per column, with its recorded data type and constraints and the table's row count."""
    definitions = [version.definitions()[table.name] for table in tables]
    column_metadata = (
        {
            "table_name": table.name,
            "column_name": column,
            "column_no": position,
            "data_type": data_type,
            "is_key": column == table.key,
            "is_unique": column in table.unique_columns,
            "is_required": column in table.required_columns,
            "parent_table": table.parents.get(column),
        }
        for table in definitions
        for position, (column, data_type) in enumerate(table.columns.items(), start=1)
    )
    row_counts = (
        version.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in definitions
    )
    metadata_df = literal_rows(version.spark, column_metadata).withColumn(
        "column_no", F.col("column_no").cast("int")
    )
    return metadata_df.join(stack(*row_counts), "table_name")
