"""Compact the small directories that batch loads and streams append to a table."""

from functools import partial

from staymill.concurrency import run_concurrently
from staymill.schema import RAW_LISTINGS, Table
from staymill.sources.warehouse import Draft


def _compact_table(draft: Draft, table: Table) -> None:
    # Sorting enables file skipping on the leading column. The other columns spread its skewed values across partitions.
    sort_columns = [
        name for name, data_type in table.columns.items() if data_type != "binary"
    ]
    draft.replace(
        table, draft.read(table).orderBy(*([table.key] if table.key else sort_columns))
    )


def compact(draft: Draft, min_folders: int) -> list[Table]:
    """Rewrite each table that has a part spanning at least `min_folders` directories, and return those tables.

    The raw listings table is skipped because a stream would ingest its rewritten files as new rows.
    """
    tables = (
        table
        for table in draft.definitions().values()
        if table.name != RAW_LISTINGS.name
    )
    fragmented_tables = [
        table for table in tables if draft.most_folders(table) >= min_folders
    ]
    run_concurrently(
        draft.spark,
        *(partial(_compact_table, draft, table) for table in fragmented_tables)
    )
    return fragmented_tables
