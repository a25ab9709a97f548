"""Ad hoc queries and warehouse maintenance. Here `data_dir` is the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from staymill.loading.compaction import compact
from staymill.sources.tables import register_views
from staymill.sources.warehouse import Warehouse


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    version: int | None = None,
    with_restricted: bool = False,
) -> DataFrame:
    """Register the tables of one warehouse version as views and run a Spark SQL statement.

    Tables that identify hosts are registered only if `with_restricted` is set. This only prevents
    accidental exposure; to enforce access control, set permissions on the `restricted` directory.
    """
    register_views(spark, data_dir, version, with_restricted)
    return spark.sql(statement)


def compact_tables(
    spark: SparkSession, data_dir: str, *, least_folders: int = 32
) -> DataFrame:
    """Compact tables fragmented across many directories by small appends, without changing any rows.

    Returns the compacted tables with their directory counts before compaction.
    """
    draft = Warehouse(spark, data_dir).draft()
    folder_counts = [
        (table.name, draft.base.most_folders(table))
        for table in compact(draft, least_folders)
    ]
    draft.publish()
    return spark.createDataFrame(folder_counts, "table_name string, merged_folders int")


def superseded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data directories not referenced by the current version, without deleting them.

    They contain older versions and drafts from failed or running jobs. Apply your storage retention
    policy to them only when no job is running and no reader needs an older version.
    """
    folders = Warehouse(spark, data_dir).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
