"""Read and write CSV with a header and RFC 4180 quoting, so that any string round-trips losslessly."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymill.concurrency import run_concurrently
from staymill.sources import storage
from staymill.sources.scratch import scratch_folder

logger = logging.getLogger(__name__)

DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# Spark trims whitespace on write by default.
WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    **DIALECT,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    # Fail on a header or value that does not match the schema, instead of reading by position.
    "enforceSchema": False,
    "mode": "FAILFAST",
    # With a null sentinel that never occurs, an unquoted empty field is null and a quoted one is an empty string.
    "nullValue": "\uffff\ufffe",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files to a new directory in parallel, each with a header."""
    rows.write.options(**WRITE_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files written by this module."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(list(paths))


def write_single_files(
    tables: Mapping[str, DataFrame], folder: str | None
) -> dict[str, DataFrame]:
    """Write each small table to a single file, `<folder>/<name>.csv`, and return its rows as written.

    All files are fully written to hidden temporary paths before any is renamed over a previous run's output.
    If `folder` is not set, a new directory under the shared checkpoint directory is used.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = folder or scratch_folder(spark)
    staging_dirs = {name: scratch_folder(spark) for name in tables}
    run_concurrently(
        spark,
        *(
            partial(write_csv, tables[name].coalesce(1), staging_dirs[name])
            for name in tables
        ),
    )
    temp_paths = {name: f"{folder}/.{name}.{uuid4().hex}.unfinished" for name in tables}
    for name, staging_dir in staging_dirs.items():
        storage.copy_file(
            spark,
            storage.find_last_match(spark, f"{staging_dir}/part-*"),
            temp_paths[name],
        )
    for name in tables:
        storage.rename(spark, temp_paths[name], f"{folder}/{name}.csv", replace=True)
        logger.info("wrote %s/%s.csv", folder, name)
    return {
        name: read_csv(spark, [staging_dirs[name]], df.schema)
        for name, df in tables.items()
    }
