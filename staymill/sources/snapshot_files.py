"""Read downloaded snapshots: gzip CSV files stored as table rows or in a directory.

In both cases, `files_df` has one row per file, with either its `gz_bytes` or its `location`.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staymill.operators.skew import lookup_join
from staymill.schema import CORE_FIELDS
from staymill.sources import gzip_csv, storage
from staymill.sources.scratch import materialise
from staymill.sources.tables import create_stream_reader

cloudpickle.register_pickle_by_value(gzip_csv)

FOLDER_OPTIONS = {"pathGlobFilter": "*.gz", "recursiveFileLookup": True}
BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
UNPACKED_ROW_GROUP_BYTES = 1 << 21

_VERDICT = ("sha256", "status", "missing_columns")


class ParsedFiles(NamedTuple):
    """Parsed `records` from readable files (strings, null if empty) and per-file validation `findings`.

    In `findings`, `status` is the reason a file is unreadable, or null if it is readable.
    """

    records: DataFrame
    findings: DataFrame


def _to_download_metadata(listing: DataFrame) -> DataFrame:
    path_date = F.regexp_extract("path", r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast(
        "date"
    )
    received_date = F.expr(
        "date_from_unix_date(int(unix_seconds(modificationTime) div 86400))"
    )
    return listing.select(
        F.col("path").alias("file_name"),
        F.coalesce(path_date, received_date).alias("snapshot_date"),
        F.col("modificationTime").alias("received_at"),
        F.col("_metadata.file_path").alias("location"),
    )


def list_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one metadata row per `*.gz` file under `folder`, without opening files or assigning file IDs.

    `snapshot_date` is the last YYYY-MM-DD date in the file's path, falling back to its UTC modification date.
    """
    return _to_download_metadata(
        spark.read.format("binaryFile").options(**FOLDER_OPTIONS).load(folder)
    )


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same metadata as `list_snapshot_files` as files arrive."""
    reader = (
        create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(BINARY_FILE_COLUMNS)
    )
    return _to_download_metadata(reader.options(**FOLDER_OPTIONS).load(folder))


def _read_file_chunks(files_df: DataFrame) -> DataFrame:
    """Read each file's bytes as consecutive rows. Files in a directory come in small chunks regardless of size."""
    if "gz_bytes" in files_df.columns:
        return files_df.selectExpr(
            "file_id", "length(gz_bytes) as size", "gz_bytes as piece"
        )

    # Safe to collect: Spark keeps a file list of the same size on the driver to plan the scan.
    spark = files_df.sparkSession
    file_metadata = files_df.select("file_name", "location", "file_id").toArrow()
    paths = [
        storage.escape_glob(name) for name in file_metadata["file_name"].to_pylist()
    ]
    lines_df = spark.read.options(**storage.get_raw_read_options(spark, ".gz")).text(
        paths, lineSep="\n"
    )
    chunks_df = lines_df.selectExpr(
        "_metadata.file_path as location",
        "_metadata.file_size as size",
        "binary(value) as piece",
    )
    file_ids_df = F.broadcast(
        spark.createDataFrame(file_metadata.select(["location", "file_id"]))
    )
    return chunks_df.join(file_ids_df, "location").drop("location")


def parse_snapshot_files(
    files_df: DataFrame, optional_fields: Sequence[str] = ()
) -> ParsedFiles:
    """Parse the core fields, and any `optional_fields` present, in a single pass over each file.

    Gzip is not splittable, so each file is decompressed by one task. Its records are written in small
    row groups so that downstream steps can process even a single file in parallel without a shuffle.
    """
    fields = (*CORE_FIELDS, *optional_fields)
    schema = StructType(
        [StructField(name, LongType()) for name in ("file_id", "record_no")]
        + [StructField(name, StringType()) for name in (*fields, *_VERDICT)]
    )
    parse_batches = partial(
        gzip_csv.unpack_batches,
        fields=fields,
        required=tuple(CORE_FIELDS),
        schema=to_arrow_schema(schema),
    )
    parsed_df = materialise(
        _read_file_chunks(files_df).mapInArrow(parse_batches, schema),
        UNPACKED_ROW_GROUP_BYTES,
    )
    validation_df = parsed_df.where("record_no is null").select("file_id", *_VERDICT)
    findings_df = materialise(
        files_df.drop("gz_bytes", "location").join(validation_df, "file_id")
    )

    field_exprs = (f"nullif({name}, '') as {name}" for name in fields)
    records_df = parsed_df.where("record_no is not null").selectExpr(
        "file_id", "record_no", *field_exprs
    )
    corrupt_files_df = findings_df.where("status = 'corrupt'").select("file_id")
    return ParsedFiles(
        lookup_join(records_df, corrupt_files_df, "file_id", "left_anti"), findings_df
    )


def read_file_contents(files_df: DataFrame) -> DataFrame:
    """Add contents to `files_df` as rows whose `gz_bytes`, concatenated in `part_no` order, reproduce each file."""
    if "gz_bytes" in files_df.columns:
        return files_df.withColumn("part_no", F.lit(1))
    parts_df = _read_file_chunks(files_df).mapInArrow(
        gzip_csv.copy_batches, "file_id long, part_no long, gz_bytes binary"
    )
    return parts_df.join(F.broadcast(files_df), "file_id")
