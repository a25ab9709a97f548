"""Jobs that ingest snapshot files and clean raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.numbers import decimals_as_doubles
from staymill.loading import files, landing
from staymill.operators.cleaning import (
    CLEANED_CSV,
    CLASSIFIED_ROWS,
    clean_and_malformed_rows,
    clean_rows_with_mean_fill,
)
from staymill.operators.parsing import QUARANTINE, valid_rows
from staymill.operators.repairing import repair_rows
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import LISTING_COLUMNS, RAW_LISTINGS
from staymill.sources.scratch import temporary_results
from staymill.sources.snapshot_files import parse_snapshot_files
from staymill.sources.tables import read_table
from staymill.sources.warehouse import Warehouse


def extract_snapshot_files(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse gzip CSV snapshots and extract the six core fields of each record by header name.

    `data_dir` contains `*.gz` files or the table `snapshot_files`. Values remain strings. The records
    are written as CSV to `extracted_listings`. A file that is corrupt or missing a required column
    yields no records and is logged in `unreadable_files`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    draft = warehouse.draft()
    with warehouse.restricted_scratch():
        parsed = parse_snapshot_files(files.find_files(draft, data_dir))
    run_concurrently(
        spark,
        lambda: draft.replace(files.EXTRACTED_CSV, parsed.records),
        lambda: draft.replace(
            files.UNREADABLE_FILES, parsed.findings.filter(F.isnotnull("status"))
        ),
    )
    draft.publish()
    return parsed.records


def land_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest new gzip CSV snapshots into `raw_listings` for the data quality, history and trend jobs.

    Pass the warehouse directory as `data_dir` to those jobs. Every record of a readable file is landed,
    even if invalid. Non-integer ids become null, and their raw text is written to `malformed_ids`.
    `landed_files` records each file's load, or why it is unreadable. Returns all landed rows with lineage.
    """
    draft = Warehouse(spark, warehouse_dir).draft()
    landing.land_files(
        draft, files.find_files(draft, data_dir, landing.LANDED_FILES), rules
    )
    return landing.read_with_lineage(draft.publish())


def snapshot_file_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each snapshot file and flag duplicate deliveries.

    Files that fail validation are copied to `rejected_files` with the rejection reason.
    """
    draft = Warehouse(spark, warehouse_dir).draft()
    with temporary_results(spark):
        input_files = files.find_files(draft, data_dir)
        outcomes = draft.replace(
            files.FILE_OUTCOMES,
            files.validate_files(parse_snapshot_files(input_files), rules),
        )
        files.quarantine_files(draft, input_files, outcomes)
    draft.publish()
    return files.mark_duplicate_files(outcomes, draft.read(files.FILE_LOG)).drop(
        "file_name", "received_at", "sha256"
    )


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse raw rows into typed listings, dropping incomplete, invalid and duplicate rows.

    The result is also written to the CSV backup `cleaned_listings`. Malformed rows, which contain a
    value that cannot be stored, are written unchanged to `quarantined_rows`.
    """
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    draft = Warehouse(spark, warehouse_dir).draft()
    classified = draft.replace(CLASSIFIED_ROWS, clean_and_malformed_rows(raw, rules))
    cleaned = classified.filter("raw is null").drop("raw")
    malformed = classified.filter("raw is not null").select(
        "line_id", "load_no", "raw.*"
    )
    run_concurrently(
        spark,
        lambda: draft.replace(CLEANED_CSV, cleaned),
        lambda: draft.append_absent(QUARANTINE, malformed),
    )
    draft.publish()
    return decimals_as_doubles(cleaned)


def clean_fill_mean_rating(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean raw rows, imputing missing ratings with the mean rating of their load."""
    return decimals_as_doubles(
        clean_rows_with_mean_fill(read_table(spark, data_dir, RAW_LISTINGS), rules)
    )


def repair_rejected_rows(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Recover rows that cleaning rejects only because of formatting errors.

    Repairs room types with incorrect case or whitespace, nights written as '2 nights', and ratings
    with a decimal comma. Returns the rows that are valid once repaired, with `repaired_columns`.
    """
    repaired = repair_rows(read_table(spark, data_dir, RAW_LISTINGS), rules).filter(
        "repaired_columns <> ''"
    )
    recovered = valid_rows(repaired, rules).select(
        "line_id", "load_no", *LISTING_COLUMNS, "repaired_columns"
    )
    return decimals_as_doubles(recovered)
