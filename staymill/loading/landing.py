"""Land downloaded files in `raw_listings` without filtering invalid rows. Each readable file is one load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.functions.numbers import parse_id
from staymill.functions.text import is_missing
from staymill.loading.files import FILE_COLUMNS, REASON_COLUMNS
from staymill.operators.backlog import find_pending_rows
from staymill.operators.numbering import running_total
from staymill.operators.parsing import ID_FIELDS
from staymill.operators.skew import lookup_join
from staymill.rules import CleaningRules
from staymill.schema import RAW_LISTINGS, Table
from staymill.sources.scratch import temporary_results
from staymill.sources.snapshot_files import parse_snapshot_files
from staymill.sources.warehouse import Draft, Version

DESCRIPTIVE_FIELDS = ("title", "description", "host_name", "price")
# A line id holds the load number in its high bits and the record's position in its file in this many low bits.
RECORD_BITS = 32

LANDED_FILES = Table(
    "landed_files",
    {
        **FILE_COLUMNS,
        "snapshot_date": "date",
        **REASON_COLUMNS,
        "sha256": "string",
        "load_no": "int",
    },
    key="file_id",
)
MALFORMED_IDS = Table(
    "malformed_ids",
    {"line_id": "bigint", "load_no": "int", **dict.fromkeys(ID_FIELDS, "string")},
    key="line_id",
    restricted=True,
)


def _assign_load_numbers(version: Version, file_statuses: DataFrame) -> DataFrame:
    """Assign the next load numbers to the readable files, in `file_id` order."""
    is_readable = F.isnull("status")
    numbered = running_total(
        file_statuses,
        "number",
        is_readable.cast("int"),
        F.shiftright("file_id", 10),
        ["file_id"],
    )
    max_load_no = (
        version.read(LANDED_FILES).agg(F.zeroifnull(F.max("load_no"))).scalar()
    )
    return numbered.withColumn(
        "load_no", F.when(is_readable, F.col("number") + max_load_no)
    )


def land_files(draft: Draft, files: DataFrame, rules: CleaningRules) -> None:
    """Append the records of files not yet in `landed_files` to `raw_listings`, and log those files as landed."""
    with temporary_results(draft.spark):
        pending_files, first_file_id = find_pending_rows(
            files, draft.read(LANDED_FILES), "file_id"
        )
        if first_file_id is None:
            return
        parsed = parse_snapshot_files(pending_files, DESCRIPTIVE_FIELDS)
        loads = draft.append(LANDED_FILES, _assign_load_numbers(draft, parsed.findings))
        rows = lookup_join(
            parsed.records,
            loads.select("file_id", "load_no", "snapshot_date", "received_at"),
            "file_id",
        )
        rows = rows.withColumn(
            "line_id", F.expr(f"shiftleft(bigint(load_no), {RECORD_BITS}) + record_no")
        )

        parsed_ids = {name: parse_id(F.col(name)) for name in ID_FIELDS}
        is_malformed_id, is_malformed_host_id = (
            value.isNull() & ~is_missing(F.col(name), rules.missing_tokens)
            for name, value in parsed_ids.items()
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(RAW_LISTINGS, rows.withColumns(parsed_ids)),
            lambda: draft.append(
                MALFORMED_IDS, rows.filter(is_malformed_id | is_malformed_host_id)
            ),
        )


def read_with_lineage(version: Version) -> DataFrame:
    """Return the landed rows with their source `file_id` and `record_no`."""
    raw = version.read(RAW_LISTINGS)
    loads = version.read(LANDED_FILES).select("load_no", "file_id")
    record_no = F.col("line_id") % (1 << RECORD_BITS)
    return lookup_join(raw, loads, "load_no").select(
        "file_id", record_no.alias("record_no"), *raw.columns
    )
