"""Warehouse repair and recovery jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymill.functions.numbers import decimals_as_doubles
from staymill.loading import repair, retraction, rotation
from staymill.loading.rows import LOAD_LOG, load_rows
from staymill.quality.constraints import verify_constraints
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import RAW_LISTINGS, WAREHOUSE_TABLES
from staymill.sources.tables import open_warehouse, read_table
from staymill.sources.warehouse import Warehouse

# Default loads to retract in a dry run.
REHEARSAL_LOADS = (1, 8, 14)


def repair_references(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore referential integrity by inserting missing neighbourhoods, pseudonyms and hosts.

    A missing name or host is recovered from staging if the match is unambiguous, and is null otherwise.
    Returns the inserted rows. Afterwards `check_references` reports no violations.
    """
    draft = open_warehouse(spark, warehouse_dir, data_dir, *WAREHOUSE_TABLES).draft()
    repair.add_missing_parents(draft)
    verify_constraints(draft)
    draft.publish()
    return repair.describe_added_parents(draft)


def retract_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    loads: Sequence[int] = (),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Roll back `loads`, leaving the warehouse's listings as if those loads had never been applied.

    `raw_listings` in `data_dir` must still contain the rows of all active loads. Later runs skip the
    retracted loads, and unknown load numbers are ignored. Returns every loaded listing with its `outcome`:
    'removed', 'changed' or 'unchanged'. A dry run first loads all rows into an empty warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    if not warehouse_dir:
        load_rows(warehouse, raw_df, rules)
    elif not loads:
        raise ValueError("name the loads to retract")
    draft = warehouse.draft()
    if warehouse_dir:
        draft.require(LOAD_LOG)
    retraction.retract(draft, raw_df, loads or REHEARSAL_LOADS, rules)
    verify_constraints(draft)
    return decimals_as_doubles(retraction.compare_listings(draft.base, draft.publish()))


def rotate_pseudonyms(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace every pseudonym with a new random one after a mapping leak. Reports are unaffected.

    Returns the old-to-new mapping stored in the restricted `rotated_pseudonyms` table. Earlier versions
    retain the old pseudonyms until their directories, listed by `superseded_folders`, are deleted.
    """
    draft = open_warehouse(
        spark, warehouse_dir, data_dir, *rotation.ROTATION_TABLES
    ).draft()
    rotation.rotate(draft)
    return rotation.describe_rotation(draft.publish())
