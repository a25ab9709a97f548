"""Checkpointing for long-running steps, so an interrupted run can resume without recomputing completed ones."""

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.llm.frames import ROW_GROUP_BYTES, low_footprint_write_conf
from staymill.operators.merging import stack
from staymill.sources import storage
from staymill.sources.scratch import temporary_results

logger = logging.getLogger(__name__)


def fingerprint_input_files(*tables: DataFrame) -> str:
    """Return a hash that changes when a non-empty file of these file-backed tables is added, removed or rewritten."""

    def hash_file_metadata(table: DataFrame) -> DataFrame:
        file = table.metadataColumn("_metadata")
        return table.select(
            F.xxhash64(
                file.file_path, file.file_size, file.file_modification_time
            ).alias("file")
        )

    file_hashes = stack(*map(hash_file_metadata, tables)).distinct()
    return file_hashes.agg(F.lower(F.hex(F.zeroifnull(F.bit_xor("file"))))).first()[0]


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the checkpoint in `folder`, first writing the result of `compute` if no complete checkpoint exists.

    Each attempt writes to its own subfolder, so nothing is overwritten and partial output is never
    read. The step's intermediate tables are deleted as soon as it finishes.
    """
    if success_marker := storage.find_last_match(
        spark, f"{storage.escape_glob(folder)}/attempt-*/_SUCCESS"
    ):
        attempt_path = success_marker.removesuffix("/_SUCCESS")
        logger.info("reusing %s", attempt_path)
    else:
        attempt_path = f"{folder}/attempt-{uuid4().hex}"
        with temporary_results(spark):
            df = compute()
            with low_footprint_write_conf(spark):
                df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                    attempt_path
                )
        logger.info("wrote %s", attempt_path)
    return spark.read.parquet(storage.escape_glob(attempt_path))
