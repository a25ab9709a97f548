"""A versioned, file-based warehouse with atomic multi-table commits.

    <root>/shared/<table>/<run>/       data that analysts may read
    <root>/restricted/<table>/<run>/   data that identifies hosts
    <root>/versions/<number>.json      manifest listing the directories of each table

A job writes new directories through a `Draft`, then commits by publishing one small manifest. Data
files are immutable, so readers get snapshot isolation, a failed job leaves only unreferenced
directories, and only the first of two concurrent writers can commit.

A partitioned table has one `part=<number>` directory per partition under the run directory. The
manifest lists these individually, so a version can combine partitions from different runs.
"""

import hashlib
import json
import logging
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from copy import deepcopy
from dataclasses import asdict, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.schema import Table
from staymill.sources import storage
from staymill.sources.csv_files import read_csv, write_csv
from staymill.sources.literals import empty_table
from staymill.sources.scratch import lasting_results_under, scratch_folder

logger = logging.getLogger(__name__)

# A warehouse's hash bucket count is fixed on first use. Aim for about 1 GB per bucket.
BUCKETS_SETTING = "spark.staymill.buckets"
DEFAULT_BUCKETS = 8

# The partition IDs to select from a partitioned table; None selects the whole table.
PartitionIds = Collection[int] | None


class ConcurrentUpdateError(RuntimeError):
    """Another job has published since the draft was opened. The job is safe to retry."""


def _get_version_path(root: str, number: int) -> str:
    return f"{root}/versions/{number:010d}.json"


def _parse_partition_id(path: str) -> int | None:
    """Return a stored path's partition ID, or None if it may span partitions, as attached files do."""
    _, separator, number = path.rpartition("/part=")
    return int(number) if separator and ":/" not in path else None


class Version:
    """A snapshot of the warehouse. `marks` holds small metadata values committed with the tables."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, tables: dict, marks: dict
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.marks = marks
        self._tables = tables
        self._opened: dict[tuple, DataFrame] = {}

    def holds(self, table: Table) -> bool:
        return table.name in self._tables

    def has_content(self, table: Table) -> bool:
        """Return whether a table has been written or attached, rather than only created."""
        return self.holds(table) and not self._tables[table.name].get("blank")

    def require(self, *tables: Table) -> None:
        """Raise unless all `tables` exist, for jobs that must not treat a missing table as empty."""
        if missing := [table.name for table in tables if not self.holds(table)]:
            raise FileNotFoundError(
                f"{self.root} lacks the tables {', '.join(missing)}"
            )

    def definitions(self) -> dict[str, Table]:
        """Return the table definitions in the manifest, keyed by name."""
        table_defs = (entry["definition"] for entry in self._tables.values())
        return {
            fields["name"]: Table(**fields | {"unique": tuple(fields["unique"])})
            for fields in table_defs
        }

    def _stored_paths(self, table: Table) -> list[str]:
        return self._tables[table.name]["paths"] if self.holds(table) else []

    def _absolute(self, stored_paths: Sequence[str]) -> list[str]:
        return [
            path if ":/" in path else f"{self.root}/{path}" for path in stored_paths
        ]

    def paths(self, table: Table, partition_ids: PartitionIds = None) -> list[str]:
        selected_ids = {None, *(partition_ids or ())}
        stored_paths = self._stored_paths(table)
        return self._absolute(
            [
                path
                for path in stored_paths
                if partition_ids is None or _parse_partition_id(path) in selected_ids
            ]
        )

    def most_folders(self, table: Table) -> int:
        """Return the maximum number of directories that any single partition spans."""
        dir_counts = Counter(map(_parse_partition_id, self._stored_paths(table)))
        return dir_counts.pop(None, 0) + max(dir_counts.values(), default=0)

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash that is stable until any of `tables` is written to."""
        return hashlib.sha256(
            json.dumps([self._stored_paths(table) for table in tables]).encode()
        ).hexdigest()

    def _part(self, table: Table) -> Column:
        if table.columns[table.split_by] == "date":
            return F.zeroifnull(F.unix_date(table.split_by))
        num_buckets = self.marks.setdefault(
            "buckets", int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )
        return F.pmod(F.xxhash64(table.split_by), F.lit(num_buckets))

    def parts_of(self, table: Table, df: DataFrame) -> list[int]:
        """Collect the distinct partition IDs of `df`. There is at most one per bucket or day."""
        return df.agg(F.collect_set(self._part(table))).first()[0]

    def read(self, table: Table, partition_ids: PartitionIds = None) -> DataFrame:
        """Read a table or selected partitions. The result is empty if the table has not been written.

        File listings are cached, and pruned partitions are never listed.
        """
        cache_key = (table, tuple(self.paths(table, partition_ids)))
        if cache_key not in self._opened:
            self._opened[cache_key] = self._read_paths(*cache_key)
        if partition_ids is None or not self.paths(table, ()):
            return self._opened[cache_key]
        return self._opened[cache_key].filter(
            self._part(table).isin(list(partition_ids))
        )

    def _read_paths(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table)
        if table.format == "csv":
            return read_csv(self.spark, paths, table.ddl)
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Draft(Version):
    """The uncommitted next version. Its writes are visible to its own reads, but not to `base`.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Version):
        super().__init__(
            base.spark,
            base.root,
            base.number + 1,
            deepcopy(base._tables),
            dict(base.marks),
        )
        self.base = base

    def attach(self, table: Table, paths: Sequence[str]) -> None:
        """Register existing files as a table's data without copying or modifying them."""
        self._record(table, [storage.qualify_path(self.spark, path) for path in paths])

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema."""
        self._record(
            table,
            self._write(replace(table, split_by=None), empty_table(self.spark, table)),
        )
        self._tables[table.name]["blank"] = True

    def share(self, table: Table, source_table: Table) -> None:
        """Point `table` at the files of `source_table`, which must have a superset of its columns."""
        self._record(table, self._stored_paths(source_table))

    def replace(
        self, table: Table, df: DataFrame, partition_ids: PartitionIds = None
    ) -> DataFrame:
        """Overwrite a table, or the given partitions, which must cover `df`, and return the stored rows."""
        retained_paths = []
        if partition_ids is not None:
            replaced_ids = {None, *partition_ids}
            retained_paths = [
                path
                for path in self._stored_paths(table)
                if _parse_partition_id(path) not in replaced_ids
            ]
            unpartitioned_df = self._read_paths(table, self.paths(table, ()))
            df = table.conform(df).union(
                unpartitioned_df.filter(~self._part(table).isin(list(partition_ids)))
            )
        self._record(table, retained_paths + self._write(table, df))
        return self.read(table, partition_ids)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` without rewriting the table, and return the appended rows as stored."""
        new_paths = self._write(table, df)
        self._record(table, self._stored_paths(table) + new_paths)
        return self._read_paths(table, self._absolute(new_paths))

    def append_absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Like `append`, but skip rows whose key already exists in the table."""
        return self.append(table, df.join(self.read(table), table.key, "left_anti"))

    def read_added(self, table: Table) -> DataFrame:
        """Read the rows that this draft has written to a table."""
        base_paths = set(self.base.paths(table))
        return self._read_paths(
            table, [path for path in self.paths(table) if path not in base_paths]
        )

    def read_touched(self, table: Table) -> DataFrame:
        """Read the rows that this draft has written to a table, plus those it has overwritten."""
        return self._read_paths(
            table, sorted(set(self.paths(table)) ^ set(self.base.paths(table)))
        )

    def has_changed(self, table: Table) -> bool:
        return self.paths(table) != self.base.paths(table)

    def has_rewritten(self, table: Table) -> bool:
        return self.has_changed(table) and set(self.paths(table)).isdisjoint(
            self.base.paths(table)
        )

    def publish(self) -> Version:
        """Commit all changes atomically. This is a no-op if the draft has no changes."""
        if (self._tables, self.marks) == (self.base._tables, self.base.marks):
            return self.base
        manifest = json.dumps({"tables": self._tables, "marks": self.marks}, indent=1)
        try:
            storage.write_text_atomic(
                self.spark, _get_version_path(self.root, self.number), manifest
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"version {self.number} of {self.root} already exists"
            ) from error
        logger.info("published version %d of %s", self.number, self.root)
        return Version(self.spark, self.root, self.number, **json.loads(manifest))

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        area = "restricted" if table.restricted else "shared"
        run_dir = f"{area}/{table.name}/v{self.number}-{uuid4().hex[:16]}"
        output_path = f"{self.root}/{run_dir}"
        df = table.conform(df)
        if table.split_by:
            # Rebalance so a small partition gets one file and a large one is spread across tasks.
            partitioned_df = df.withColumn("part", self._part(table)).hint(
                "rebalance", "part"
            )
            partitioned_df.write.parquet(output_path, partitionBy="part")
            partition_paths = storage.matches(self.spark, f"{output_path}/part=*")
            return [f"{run_dir}/{path.rpartition('/')[2]}" for path in partition_paths]
        if table.format == "csv":
            write_csv(df, output_path)
        else:
            df.write.parquet(output_path)
        return [run_dir]

    def _record(self, table: Table, paths: list[str]) -> None:
        self._tables[table.name] = {"definition": asdict(table), "paths": paths}


class Warehouse:
    """Manages the versions under a root, by default a new one in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = storage.qualify_path(spark, root or scratch_folder(spark))

    def current(self) -> Version:
        latest_path = storage.find_last_match(
            self.spark, f"{self.root}/versions/*.json"
        )
        return self.version(
            int(latest_path.rpartition("/")[2].removesuffix(".json"))
            if latest_path
            else 0
        )

    def version(self, number: int) -> Version:
        """Load a published version. Version 0 is the empty warehouse."""
        if number == 0:
            return Version(self.spark, self.root, 0, {}, {})
        manifest = storage.read_text(self.spark, _get_version_path(self.root, number))
        return Version(self.spark, self.root, number, **json.loads(manifest))

    def draft(self) -> Draft:
        return Draft(self.current())

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table with `df`, publish the change and return the stored rows."""
        draft = self.draft()
        draft.replace(table, df)
        return draft.publish().read(table)

    def restricted_scratch(self) -> AbstractContextManager:
        """Return a context in which intermediate results backing a job's output go to the restricted area."""
        return lasting_results_under(f"{self.root}/restricted/intermediate")

    def superseded_folders(self) -> list[str]:
        """List data directories from old versions and abandoned drafts that the current version does not use."""
        current = self.current()
        active_paths = {
            path
            for table in current.definitions().values()
            for path in current.paths(table)
        }
        active_partitioned_dirs = {
            path.rpartition("/part=")[0] for path in active_paths
        }
        run_dirs = storage.matches(self.spark, f"{self.root}/{{restricted,shared}}/*/*")
        paths_by_run = (
            (
                storage.matches(self.spark, f"{run_dir}/part=*")
                if run_dir in active_partitioned_dirs
                else [run_dir]
            )
            for run_dir in run_dirs
        )
        return [
            path for paths in paths_by_run for path in paths if path not in active_paths
        ]
