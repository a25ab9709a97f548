"""Locate and read a job's input tables.

A data directory contains `<table>.parquet` files or directories, a published warehouse, or both. If a
table exists in both, the warehouse takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from staymill.schema import INPUT_TABLES, Table
from staymill.sources import storage
from staymill.sources.warehouse import Version, Warehouse


def _get_parquet_path(version: Version, table: Table) -> str:
    return f"{version.root}/{table.name}.parquet"


def _table_exists(version: Version, table: Table) -> bool:
    return version.holds(table) or storage.exists(
        version.spark, _get_parquet_path(version, table)
    )


def _read_published_table(version: Version, table: Table) -> DataFrame:
    if version.holds(table):
        return version.read(table)
    return version.spark.read.schema(table.ddl).parquet(
        _get_parquet_path(version, table)
    )


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return _table_exists(Warehouse(spark, data_dir).current(), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas, all from the same warehouse version."""
    version = Warehouse(spark, data_dir).current()
    return [_read_published_table(version, table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def register_views(
    spark: SparkSession,
    data_dir: str,
    version_no: int | None = None,
    include_restricted: bool = False,
) -> list[str]:
    """Register the tables in `data_dir` as temporary views for `spark.sql` and return their names."""
    warehouse = Warehouse(spark, data_dir)
    version = (
        warehouse.current() if version_no is None else warehouse.version(version_no)
    )
    tables = {table.name: table for table in INPUT_TABLES} | version.definitions()
    allowed_tables = (
        table for table in tables.values() if include_restricted or not table.restricted
    )
    existing_tables = [
        table for table in allowed_tables if _table_exists(version, table)
    ]
    for table in existing_tables:
        _read_published_table(version, table).createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    files_per_batch: int | None = None,
    polling: bool = False,
) -> DataFrame:
    """Stream the Parquet files of a landing table as they arrive.

    For a warehouse table, the stream only sees files that were already published when it started.
    """
    path = f"{data_dir}/{table.name}.parquet"
    version = Warehouse(spark, data_dir).current()
    if version.holds(table):
        if polling:
            raise ValueError(
                f"a running stream would miss new {table.name}; start it after each landing instead"
            )
        parent_dirs, _, dir_names = zip(
            *(folder.rpartition("/") for folder in version.paths(table))
        )
        path = f"{parent_dirs[0]}/{{{','.join(dir_names)}}}"
    elif storage.is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = f"{data_dir}/{{{table.name}}}.parquet"
    return create_stream_reader(spark, files_per_batch).schema(table.ddl).parquet(path)


def open_warehouse(
    spark: SparkSession, warehouse_dir: str | None, data_dir: str, *tables: Table
) -> Warehouse:
    """Open a warehouse, bootstrapping any missing `tables` from `data_dir` where available.

    A job's first run starts from the tables in `data_dir` without modifying them, and later runs
    resume from what it published. A table that was created but never populated counts as missing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    draft = warehouse.draft()
    source_version = Warehouse(spark, data_dir).current()
    for table in tables:
        if draft.has_content(table):
            continue
        if source_version.has_content(table):
            draft.attach(table, source_version.paths(table))
        elif storage.exists(spark, _get_parquet_path(source_version, table)):
            draft.attach(table, [_get_parquet_path(source_version, table)])
    draft.publish()
    return warehouse
