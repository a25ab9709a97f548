"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.session import changed_settings
from staymill.sources.scratch import materialise

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are not needed once the table is written, so remove them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Keep row groups small: text compresses well, and a row group is the smallest unit a downstream task can read.
ROW_GROUP_BYTES = 8 << 20


def low_footprint_write_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that configures writes for low memory and disk usage."""
    return changed_settings(spark, _WRITE_CONF)


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint directory, clean up its shuffle files, and read it back."""
    with low_footprint_write_conf(df.sparkSession):
        return materialise(df, ROW_GROUP_BYTES)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key(docs: DataFrame) -> Column:
    """Build the key for joining results back to documents. Unlike `doc_id`, it handles null and duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Materialise and return the values of `key` with more than `threshold` rows, flagged as `crowded`."""
    counts = df.groupBy(key).count()
    return stored(
        counts.filter(F.col("count") > threshold).select(
            key, F.lit(True).alias("crowded")
        )
    )


def deterministic_random(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the values of `columns`."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
