"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@cache
def _get_hadoop_class(jvm, name: str):
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark._jvm, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    statuses = _glob(spark, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def get_raw_read_options(spark: SparkSession, extension: str) -> dict[str, str]:
    """Return reader options that disable decompression and splitting for files with this extension."""
    codec = "org.apache.hadoop.io.compress.PassthroughCodec"
    # The name of this option differs between Hadoop builds.
    return {
        "io.compression.codecs": codec,
        getattr(spark._jvm, codec).OPT_EXTENSION: extension,
    }


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> None:
    """Rename `source` to `target`. Raise FileExistsError if `target` exists, unless `replace` is set."""
    fs, source_path = _resolve(spark, source)
    # Unlike FileSystem.rename, FileContext.rename handles an existing target consistently across file systems.
    file_context = _get_hadoop_class(spark._jvm, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    rename_enum = _get_hadoop_class(spark._jvm, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    try:
        file_context.rename(source_path, _resolve(spark, target)[1], options)
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            == "FileAlreadyExistsException"
        ):
            raise FileExistsError(target) from error
        raise


def write_text_atomic(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    """Write a text file atomically. See `rename` for how an existing file is handled."""
    temp_path = f"{path}.{uuid4().hex}.unfinished"
    fs, hadoop_path = _resolve(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path, replace)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file `source` to `target`, overwriting any existing file."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    _get_hadoop_class(spark._jvm, "FileUtil").copy(
        *_resolve(spark, source), *_resolve(spark, target), False, hadoop_conf
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete only that directory on exit."""
    temp_dir = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
