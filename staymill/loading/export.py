"""Export the warehouse as CSV files and an SQL script for loading into a relational database.

    <folder>/shared/<table>/<run>/       load files and rejected rows without real host ids
    <folder>/restricted/<table>/<run>/   load files and rejected rows with real host ids
    <folder>/load.sql                    table DDL and copy commands for the latest export

Every run writes new folders and then replaces the script atomically, so the script always describes
one complete export.
"""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.operators.merging import stack
from staymill.operators.skew import lookup_join
from staymill.schema import (
    LISTING_FACTS,
    NEIGHBOURHOODS,
    PSEUDO_HOSTS,
    STAGED_LISTINGS,
    WAREHOUSE_TABLES,
    Table,
)
from staymill.sources import storage
from staymill.sources.warehouse import Version, Warehouse

SCRIPT_NAME = "load.sql"
MAX_STAGED_TEXT_LENGTH = 100

LOAD_FILES = {
    table: replace(table, format="csv", split_by=None) for table in WAREHOUSE_TABLES
}
REJECT_FILES = {
    table: replace(
        LOAD_FILES[table],
        name=f"refused_{table.name}",
        columns=table.columns | {"outcome": "string"},
    )
    for table in (STAGED_LISTINGS, LISTING_FACTS)
}


def _with_rejection_reasons(
    tables: Mapping[Table, DataFrame],
) -> dict[Table, DataFrame]:
    """Return the staging and fact tables with `outcome`: the reason a database would reject the row, or null."""
    facts = tables[LISTING_FACTS]
    reasons = {NEIGHBOURHOODS: "unknown_neighbourhood", PSEUDO_HOSTS: "unknown_host"}
    for parent, reason in reasons.items():
        facts = lookup_join(
            facts,
            tables[parent].select(parent.key, F.lit(False).alias(reason)),
            parent.key,
        )
    fk_violation = F.coalesce(
        *(F.when(F.isnull(reason), reason) for reason in reversed(reasons.values()))
    )
    max_length = F.greatest(F.length("neighbourhood_name"), F.length("room_type"))
    staged = tables[STAGED_LISTINGS].withColumn(
        "outcome", F.when(max_length > MAX_STAGED_TEXT_LENGTH, "too_long")
    )
    return {
        STAGED_LISTINGS: staged,
        LISTING_FACTS: facts.withColumn("outcome", fk_violation),
    }


def table_definition(table: Table) -> str:
    text_type = (
        f"varchar({MAX_STAGED_TEXT_LENGTH})" if table is STAGED_LISTINGS else "text"
    )

    def column_definition(name: str, data_type: str) -> str:
        clauses = [name, (text_type if data_type == "string" else data_type).upper()]
        clauses += ["PRIMARY KEY"] * (name == table.key) + ["UNIQUE"] * (
            name in table.unique
        )
        if name in table.parents:
            clauses.append(f"NOT NULL REFERENCES {table.parents[name]} ({name})")
        return " ".join(clauses)

    columns = ",\n    ".join(
        column_definition(*column) for column in table.columns.items()
    )
    return f"CREATE TABLE {table.name} (\n    {columns}\n);"


def _script_lines(export: Version) -> Iterator[str]:
    yield f"-- Run from this folder, on an empty schema: psql --single-transaction --file {SCRIPT_NAME}"
    yield from map(table_definition, WAREHOUSE_TABLES)
    for table in LOAD_FILES.values():
        for path in storage.matches(export.spark, f"{export.paths(table)[0]}/part-*"):
            yield rf"\copy {table.name} FROM '{path.removeprefix(f'{export.root}/')}' (FORMAT csv, HEADER)"


def write_export(tables: Mapping[Table, DataFrame], target: Warehouse) -> Version:
    """Write the six `tables` as a new export under `target`. The script loads parent tables before child tables."""
    draft = target.draft()
    if any(table.format != "csv" for table in draft.definitions().values()):
        raise ValueError(f"{target.root} is a warehouse; export to a folder of its own")
    validated = _with_rejection_reasons(tables)
    accepted = {
        **tables,
        **{table: df.filter("outcome is null") for table, df in validated.items()},
    }
    outputs = {LOAD_FILES[table]: df for table, df in accepted.items()}
    outputs |= {
        REJECT_FILES[table]: df.filter("outcome is not null")
        for table, df in validated.items()
    }
    run_concurrently(
        draft.spark, *(partial(draft.replace, *output) for output in outputs.items())
    )
    export = draft.publish()
    script = "".join(f"{line}\n" for line in _script_lines(export))
    storage.write_text_atomic(
        draft.spark, f"{export.root}/{SCRIPT_NAME}", script, replace=True
    )
    return export


def read_export(export: Version) -> DataFrame:
    """Return all exported and rejected rows, with `table_name`, `row_key` and `outcome` columns."""

    def add_row_identifiers(table: Table, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' as table_name", f"string({table.key}) as row_key", "*"
        )

    exported = stack(
        *(
            add_row_identifiers(table, export.read(csv_table))
            for table, csv_table in LOAD_FILES.items()
        )
    )
    rejected = (
        add_row_identifiers(table, export.read(csv_table))
        for table, csv_table in REJECT_FILES.items()
    )
    return stack(exported.withColumn("outcome", F.lit("exported")), *rejected)
