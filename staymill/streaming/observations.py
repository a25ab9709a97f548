"""Deduplicate listing observations across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.operators.parsing import QUARANTINE, parse_rows
from staymill.rules import CleaningRules
from staymill.schema import LISTING_COLUMNS, LOAD_ORDER, Table
from staymill.sources.scratch import materialise
from staymill.sources.warehouse import Draft

OBSERVATIONS = Table(
    "observations",
    {"snapshot_date": "date", **LISTING_COLUMNS},
    restricted=True,
    split_by="snapshot_date",
)


def validate_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return valid and malformed rows, with `raw` populated only for malformed ones."""
    raw_if_malformed = F.when(F.col("is_malformed"), F.col("raw")).alias("raw")
    parsed_df = parse_rows(raw_df, rules).filter("is_valid or is_malformed")
    return parsed_df.select(*LOAD_ORDER, *OBSERVATIONS.columns, raw_if_malformed)


def _filter_new_observations(draft: Draft, valid_df: DataFrame) -> DataFrame:
    """Return the distinct observations that are not yet in the table.

    The target table serves as the deduplication state, so a snapshot can be redelivered at any time.
    Only partitions for the batch's snapshot dates are listed and read; a new snapshot reads none.
    """
    observations_df = OBSERVATIONS.conform(valid_df).distinct()
    if not draft.holds(OBSERVATIONS):
        return observations_df
    existing_df = draft.read(OBSERVATIONS, draft.parts_of(OBSERVATIONS, valid_df))
    return observations_df.join(existing_df, observations_df.columns, "left_anti")


def append_observations(draft: Draft, batch: DataFrame) -> None:
    batch = materialise(batch)
    malformed_df = batch.filter(F.isnotnull("raw")).select(*LOAD_ORDER, "raw.*")
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            OBSERVATIONS, _filter_new_observations(draft, batch.filter(F.isnull("raw")))
        ),
        lambda: draft.append_absent(QUARANTINE, malformed_df),
    )
