"""Intermediate results, stored under `restricted` in the shared checkpoint directory as they may contain host IDs."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staymill.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "STAYMILL_LOCAL_SCRATCH"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. A fallback is only allowed in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return os.environ.get(LOCAL_SCRATCH_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def _application_folder(spark: SparkSession) -> str:
    return f"{_checkpoint_folder(spark).rstrip('/')}/restricted/staymill-{spark.sparkContext.applicationId}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique directory path on storage that is shared by all executors and survives executor loss."""
    return f"{_temporary_folder.get() or _application_folder(spark)}/{uuid4().hex}"


def materialise(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and lets downstream steps prune columns and
    choose join strategies from the actual size. A row group is the smallest unit a task can read, so
    small row groups let many tasks read a single task's output in parallel.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _use_temporary_folder(folder: str) -> Iterator[None]:
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories created within this context."""
    with storage.temporary_folder(
        spark, _application_folder(spark)
    ) as folder, _use_temporary_folder(folder):
        yield


@contextmanager
def lasting_results_under(folder: str) -> Iterator[None]:
    """Create scratch directories under `folder`, unless an enclosing context already manages them."""
    with _use_temporary_folder(_temporary_folder.get() or folder):
        yield
