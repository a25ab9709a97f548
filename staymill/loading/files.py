"""Validate and load snapshot files, one load per file. A bad file is rejected in full without affecting others."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.loading.merge import (
    claim_load_numbers,
    create_tables,
    merge_listings,
    write_tables,
)
from staymill.operators.backlog import find_pending_rows
from staymill.operators.cleaning import clean_rows_and_winners, find_hot_listings
from staymill.operators.numbering import running_total
from staymill.operators.parsing import parse_rows
from staymill.operators.skew import lookup_join
from staymill.quality.constraints import verify_constraints
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import CORE_TEXT_COLUMNS, LISTING_COLUMNS, SNAPSHOT_FILES, Table
from staymill.sources.scratch import materialise, temporary_results
from staymill.sources.snapshot_files import (
    ParsedFiles,
    read_file_contents,
    list_snapshot_files,
    parse_snapshot_files,
)
from staymill.sources.tables import has_table, read_table
from staymill.sources.warehouse import Draft, Version

logger = logging.getLogger(__name__)

FILE_COLUMNS = {"file_id": "bigint", "file_name": "string", "received_at": "timestamp"}
REASON_COLUMNS = {"status": "string", "missing_columns": "string"}
RECORD_COUNTS = ("record_count", "malformed_records", "valid_records")

FILE_LOG = Table(
    "file_log",
    {
        **FILE_COLUMNS,
        **REASON_COLUMNS,
        **dict.fromkeys(RECORD_COUNTS, "bigint"),
        "sha256": "string",
    },
    key="file_id",
)
FILE_OUTCOMES = replace(FILE_LOG, name="file_outcomes")
UNREADABLE_FILES = Table(
    "unreadable_files", {**FILE_COLUMNS, **REASON_COLUMNS}, key="file_id"
)
# To reassemble a file, concatenate its `gz_bytes` chunks in `part_no` order.
REJECTED_FILES = Table(
    "rejected_files",
    {
        **FILE_COLUMNS,
        **REASON_COLUMNS,
        "sha256": "string",
        "part_no": "bigint",
        "gz_bytes": "binary",
    },
    restricted=True,
)

RECORD_COLUMNS = {"file_id": "bigint", "record_no": "bigint"}
EXTRACTED_CSV = Table(
    "extracted_listings",
    RECORD_COLUMNS | CORE_TEXT_COLUMNS,
    restricted=True,
    format="csv",
)
EXTRACTED_BACKUP = replace(EXTRACTED_CSV, name="extracted_backup")
CLEANED_BACKUP = replace(
    EXTRACTED_CSV, name="cleaned_backup", columns=RECORD_COLUMNS | LISTING_COLUMNS
)

# Each file maps to a load, and each of its records to a line of that load.
FILE_TO_LOAD_COLUMNS = {"file_id": "load_no", "record_no": "line_id"}
LOAD_TO_FILE_COLUMNS = {
    load_col: file_col for file_col, load_col in FILE_TO_LOAD_COLUMNS.items()
}


def assign_file_ids(file_log: DataFrame, files: DataFrame) -> DataFrame:
    """Add a `file_id` to each file, reusing its id from `file_log` or assigning a new one.

    New ids continue from the highest logged id, ordered by arrival time, then name. A file rewritten
    under an existing name has a new arrival time, so it counts as a new delivery.
    """
    join_keys = ["received_at", "file_name"]
    joined = files.join(file_log.select(*join_keys, "file_id"), join_keys, "left")
    is_new = F.isnull("file_id").cast("int")
    numbered = running_total(
        joined, "number", is_new, F.date_trunc("minute", "received_at"), join_keys
    )
    next_id = F.col("number") + file_log.agg(F.zeroifnull(F.max("file_id"))).scalar()
    return materialise(
        numbered.withColumn("file_id", F.coalesce("file_id", next_id)).drop("number")
    )


def find_files(
    version: Version, data_dir: str, log_table: Table = FILE_LOG
) -> DataFrame:
    """Return the `snapshot_files` table in `data_dir`, falling back to listing all `*.gz` files under it."""
    if has_table(version.spark, data_dir, SNAPSHOT_FILES):
        return read_table(version.spark, data_dir, SNAPSHOT_FILES)
    return assign_file_ids(
        version.read(log_table), list_snapshot_files(version.spark, data_dir)
    )


def validate_files(
    parsed: ParsedFiles, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per file with its `status`: 'corrupt', 'missing_column', 'malformed' or 'ok'.

    The record counts are null for unreadable files.
    """
    counts = (
        parse_rows(parsed.records, rules)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("is_malformed").alias("malformed_records"),
            F.count_if("is_valid").alias("valid_records"),
        )
    )
    is_readable = F.isnull("status")
    outcome_columns = {
        "status": F.coalesce(
            "status",
            F.when(F.col("malformed_records") > 0, "malformed").otherwise("ok"),
        ),
        **{name: F.when(is_readable, F.zeroifnull(name)) for name in RECORD_COUNTS},
    }
    return FILE_LOG.conform(
        parsed.findings.join(counts, "file_id", "left").withColumns(outcome_columns)
    )


def mark_duplicate_files(outcomes: DataFrame, file_log: DataFrame) -> DataFrame:
    """Set `copy_of` on each duplicate to the lowest `file_id` with the same checksum in `outcomes` or `file_log`."""
    originals = (
        outcomes.unionByName(file_log)
        .groupBy("sha256")
        .agg(F.min("file_id").alias("original"))
    )
    copy_of = F.nullif("original", "file_id")
    return lookup_join(outcomes, originals, "sha256").select(
        *outcomes.columns, copy_of.alias("copy_of")
    )


def quarantine_files(draft: Draft, files: DataFrame, outcomes: DataFrame) -> None:
    """Store each file that is not 'ok' with its rejection reason, skipping files already quarantined."""
    # Don't join on `file_id`: for files listed from a folder, it can change until a load has logged it.
    join_keys = ["file_name", "received_at", "sha256"]
    failed = outcomes.filter("status <> 'ok'").join(
        draft.read(REJECTED_FILES), join_keys, "left_anti"
    )
    reasons = failed.select("file_id", "sha256", *REASON_COLUMNS)
    quarantined = draft.append(
        REJECTED_FILES,
        read_file_contents(lookup_join(files, reasons, "file_id", "inner")),
    )
    if count := quarantined.filter("part_no = 1").count():
        logger.warning(
            "%d file(s) cannot be loaded; %s has the reasons",
            count,
            REJECTED_FILES.name,
        )


def load_files(
    draft: Draft, files: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Write and validate the next version from the files that are not yet in the file log.

    A file that is unreadable or contains a malformed record is logged and quarantined, and none of its
    records are written to a table or a backup. The result does not depend on the order files are loaded in.
    """
    with temporary_results(draft.spark):
        if draft.holds(FILE_LOG):
            files, _ = find_pending_rows(files, draft.read(FILE_LOG), "file_id")
        parsed = parse_snapshot_files(files)
        if not parsed.findings.isEmpty():
            claim_load_numbers(draft, SNAPSHOT_FILES.name)
            _load_unpacked(draft, files, parsed, rules)
    create_tables(draft)


def _load_unpacked(
    draft: Draft, files: DataFrame, parsed: ParsedFiles, rules: CleaningRules
) -> None:
    outcomes, hot_listings = run_concurrently(
        draft.spark,
        lambda: draft.append(FILE_LOG, validate_files(parsed, rules)),
        lambda: find_hot_listings(parsed.records),
    )
    failed = outcomes.filter("status <> 'ok'").select("file_id")
    records = lookup_join(parsed.records, failed, "file_id", "left_anti")
    load_rows = records.withColumnsRenamed(FILE_TO_LOAD_COLUMNS)
    run_concurrently(
        draft.spark,
        lambda: _load_clean(
            draft, clean_rows_and_winners(load_rows, hot_listings, rules), outcomes
        ),
        lambda: draft.append(EXTRACTED_BACKUP, records),
        lambda: quarantine_files(draft, files, outcomes),
    )


def _load_clean(draft: Draft, flagged_rows: DataFrame, outcomes: DataFrame) -> None:
    cleaned, first_file_id = run_concurrently(
        draft.spark,
        lambda: materialise(flagged_rows),
        lambda: outcomes.filter("status = 'ok'").agg(F.min("file_id")).first()[0],
    )

    def merge() -> None:
        if first_file_id is not None:
            winners = cleaned.filter("is_winner").withColumn("loads", F.lit(1))
            write_tables(draft, merge_listings(draft, winners, first_file_id), winners)
            verify_constraints(draft)

    run_concurrently(
        draft.spark,
        merge,
        lambda: draft.append(
            CLEANED_BACKUP, cleaned.withColumnsRenamed(LOAD_TO_FILE_COLUMNS)
        ),
    )
