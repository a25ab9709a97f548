"""Rotate every pseudonym in a warehouse to a new random value."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.concurrency import run_concurrently
from staymill.loading.registration import fresh_pseudonym
from staymill.operators.merging import sum_counts_by_key, stack
from staymill.operators.skew import lookup_join
from staymill.quality.constraints import ConstraintError
from staymill.schema import HOST_MAPPINGS, LISTING_FACTS, PSEUDO_HOSTS, Table
from staymill.sources.warehouse import Draft, Version

PSEUDONYM = "pseudo_host_id"
OLD = "old_pseudo_host_id"
NEW = "new_pseudo_host_id"
ROTATION_TABLES = (HOST_MAPPINGS, PSEUDO_HOSTS, LISTING_FACTS)

# Restricted because, combined with a leaked host mapping, this table re-identifies every host.
ROTATED_PSEUDONYMS = Table(
    "rotated_pseudonyms", {OLD: "string", NEW: "string"}, key=OLD, restricted=True
)


def _pseudonym_columns(table: Table) -> list[str]:
    is_rotation_log = table.name == ROTATED_PSEUDONYMS.name
    return [
        name
        for name in table.columns
        if name.endswith(PSEUDONYM) and not is_rotation_log
    ]


def _pseudonyms_in_use(version: Version) -> DataFrame:
    columns = (
        (table, name)
        for table in version.definitions().values()
        for name in _pseudonym_columns(table)
    )
    return stack(
        *(
            version.read(table).select(F.col(name).alias(PSEUDONYM))
            for table, name in columns
        )
    ).dropna()


def _replace_pseudonyms(draft: Draft, table: Table, pairs: DataFrame) -> None:
    df = draft.read(table)
    for name in _pseudonym_columns(table):
        df = (
            lookup_join(df, pairs.toDF(name, "successor"), name)
            .drop(name)
            .withColumnRenamed("successor", name)
        )
    draft.replace(table, df)


def _check_no_pseudonym_reuse(draft: Draft, pairs: DataFrame) -> None:
    counts = sum_counts_by_key(
        [PSEUDONYM],
        pairs.selectExpr(f"{OLD} as {PSEUDONYM}", "1 as retired"),
        pairs.selectExpr(f"{NEW} as {PSEUDONYM}", "1 as issued"),
        _pseudonyms_in_use(draft).withColumn("uses", F.lit(1)),
    )
    if violation_count := counts.filter(
        "issued > 1 or (retired > 0 and uses > 0)"
    ).count():
        raise ConstraintError(
            f"nothing was published, because {violation_count} pseudonym(s) are old or issued twice"
        )


def rotate(draft: Draft) -> None:
    """Generate a replacement for each pseudonym and apply it to every table with a pseudonym column."""
    draft.require(*ROTATION_TABLES)
    old_pseudonyms = _pseudonyms_in_use(draft).distinct().toDF(OLD)
    pairs = draft.replace(
        ROTATED_PSEUDONYMS, old_pseudonyms.withColumn(NEW, fresh_pseudonym(draft.spark))
    )
    tables = filter(_pseudonym_columns, draft.definitions().values())
    run_concurrently(
        draft.spark,
        *(partial(_replace_pseudonyms, draft, table, pairs) for table in tables),
    )
    _check_no_pseudonym_reuse(draft, pairs)


def describe_rotation(version: Version) -> DataFrame:
    """Return the last rotation's old/new pseudonym pairs, with each new pseudonym's usage in `ROTATION_TABLES`."""
    mappings, pseudo_hosts, facts = map(version.read, ROTATION_TABLES)
    occurrences = stack(
        version.read(ROTATED_PSEUDONYMS).withColumnRenamed(NEW, PSEUDONYM),
        mappings.withColumn("mapped", F.lit(True)),
        pseudo_hosts.withColumn("listed", F.lit(True)),
        facts.select(PSEUDONYM, "listing_id"),
    )
    summary = occurrences.groupBy(F.col(PSEUDONYM).alias(NEW)).agg(
        F.max(OLD).alias(OLD),
        (F.count("mapped") > 0).alias("is_mapped"),
        (F.count("listed") > 0).alias("is_listed"),
        F.min("host_id").alias("host_id"),
        F.count("listing_id").alias("fact_count"),
        F.min("listing_id").alias("lowest_listing_id"),
    )
    return summary.filter(F.isnotnull(OLD)).select(OLD, NEW, *summary.columns[2:])
