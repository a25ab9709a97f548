"""Key and foreign key validation. Parquet does not enforce constraints, so they are checked with counts."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.functions.numbers import sum_if
from staymill.operators.merging import sum_counts_by_key, stack
from staymill.operators.skew import fits_broadcast, lookup_join
from staymill.schema import (
    HOST_MAPPINGS,
    LISTING_FACTS,
    NEIGHBOURHOODS,
    PSEUDO_HOSTS,
    REAL_HOSTS,
    WAREHOUSE_TABLES,
    Table,
)
from staymill.sources.scratch import materialise, temporary_results
from staymill.sources.warehouse import Draft, Version


class ForeignKey(NamedTuple):
    """A constraint that every non-null value of `column` in `child` exists in that column of `parent`."""

    child: Table
    column: str
    parent: Table


# The declared foreign keys, plus the two that link the host tables.
FOREIGN_KEYS = (
    ForeignKey(LISTING_FACTS, "pseudo_host_id", PSEUDO_HOSTS),
    ForeignKey(LISTING_FACTS, "neighbourhood_id", NEIGHBOURHOODS),
    ForeignKey(HOST_MAPPINGS, "host_id", REAL_HOSTS),
    ForeignKey(PSEUDO_HOSTS, "pseudo_host_id", HOST_MAPPINGS),
)

CONSTRAINED_COLUMNS = sorted(
    {column for table in WAREHOUSE_TABLES for column in table.constrained_columns}
)


class ConstraintError(RuntimeError):
    """Raised when a draft introduces new key or foreign key violations."""


def key_report(
    table: Table, df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Summarise nulls and duplicates in one row for a column that should be unique per `within` group.

    Nulls are allowed only in columns that the table declares as `unique`.
    """
    row_count = F.col("count")
    is_null = F.isnull(column)
    is_duplicate = ~is_null & (row_count > 1)
    null_keys = sum_if(is_null, row_count)
    duplicate_keys = F.count_if(is_duplicate)
    return (
        df.groupBy(*within, column)
        .count()
        .agg(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            null_keys.alias("null_keys"),
            duplicate_keys.alias("repeated_keys"),
            sum_if(is_duplicate, row_count - 1).alias("surplus_rows"),
            (
                (duplicate_keys == 0)
                & ((null_keys == 0) | F.lit(column in table.unique))
            ).alias("passed"),
        )
    )


def find_orphaned_keys(
    tables: Mapping[Table, DataFrame], foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key and orphaned value, with the number of child rows."""

    def find_orphans(child: Table, column: str, parent: Table) -> DataFrame:
        key_counts = tables[child].filter(F.isnotnull(column)).groupBy(column).count()
        return key_counts.join(tables[parent], column, "left_anti").select(
            F.lit(child.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent.name).alias("parent_table"),
            F.col(column).cast("string").alias("dangling_value"),
            F.col("count").alias("child_rows"),
        )

    return stack(*(find_orphans(*foreign_key) for foreign_key in foreign_keys))


def _violation_conditions(
    column: str, tables: Sequence[Table]
) -> Iterator[tuple[str, str]]:
    """Yield a (description, SQL predicate) pair per violation type, based on per-table value counts."""
    for table in tables:
        if column in table.unique_columns:
            yield f"repeated in {table.name}.{column}", f"{column} is not null and {table.name} > 1"
        if column in table.required_columns:
            yield f"null in {table.name}.{column}", f"{column} is null and {table.name} > 0"
    for child, fk_column, parent in FOREIGN_KEYS:
        if fk_column == column:
            is_orphaned = (
                f"{column} is not null and {child.name} > 0 and {parent.name} = 0"
            )
            yield f"in {child.name}.{column} but not in {parent.name}", is_orphaned


def _as_value(column: str) -> str:
    return f"coalesce(cast({column} as string), '') as value"


def _tables_constraining(column: str) -> list[Table]:
    return [table for table in WAREHOUSE_TABLES if column in table.constrained_columns]


def _column_violations(
    version: Version, column: str, filter_values: DataFrame | None = None
) -> DataFrame:
    """Return a column's constraint violations, optionally limited to the values in `filter_values`.

    All checks on the column share one shuffle, which counts the rows per value in each table.
    """
    tables = _tables_constraining(column)
    value_expr = _as_value(column)

    def read_with_indicators(source: Table) -> DataFrame:
        indicators = (f"{int(table is source)} as {table.name}" for table in tables)
        return version.read(source).selectExpr(column, *indicators)

    counts = stack(*map(read_with_indicators, tables))
    if filter_values is not None:
        counts = lookup_join(
            counts.selectExpr("*", value_expr), filter_values, "value", "left_semi"
        ).drop("value")
    conditions = dict(_violation_conditions(column, tables))
    checks_sql = ", ".join(
        f"if({condition}, '{label}', null)" for label, condition in conditions.items()
    )
    return (
        sum_counts_by_key([column], counts)
        .filter(" or ".join(conditions.values()))
        .selectExpr(
            f"'{column}' as column_name",
            value_expr,
            f"explode(array_compact(array({checks_sql}))) as fault",
        )
    )


def find_violations(version: Version) -> DataFrame:
    """Return one row per uniqueness, not-null or foreign key violation."""
    return stack(
        *(_column_violations(version, column) for column in CONSTRAINED_COLUMNS)
    )


def _changed_value_violations(draft: Draft, column: str) -> DataFrame:
    """Return a column's potentially new violations. Only written or replaced values can introduce one.

    If few values changed, the tables are filtered to those values during the scan. If many changed, or
    a table was fully rewritten, filtering would cost as much as the shuffle it is meant to avoid.
    """
    tables = _tables_constraining(column)
    if any(map(draft.has_rewritten, tables)):
        return _column_violations(draft, column)
    changed_rows = stack(
        *(draft.read_touched(table).select(column) for table in tables)
    )
    changed_values = changed_rows.selectExpr(_as_value(column)).distinct()
    return _column_violations(
        draft, column, changed_values if fits_broadcast(changed_values) else None
    )


def verify_constraints(draft: Draft) -> None:
    """Raise `ConstraintError` if the draft has violations that the published version does not.

    Existing violations do not block a load. The published tables are read only if the draft has violations,
    and checked only for the offending values. The error message omits the values, which may be host IDs.
    """
    changed_columns = [
        column
        for column in CONSTRAINED_COLUMNS
        if any(map(draft.has_changed, _tables_constraining(column)))
    ]
    if not changed_columns:
        return
    with temporary_results(draft.spark):
        violations = materialise(
            stack(
                *(
                    _changed_value_violations(draft, column)
                    for column in changed_columns
                )
            )
        )
        columns = violations.agg(F.collect_set("column_name")).first()[0]
        if not columns:
            return
        existing = stack(
            *(
                _column_violations(draft.base, column, violations.select("value"))
                for column in columns
            )
        )
        new_counts = (
            violations.join(existing, violations.columns, "left_anti")
            .groupBy("fault")
            .count()
            .collect()
        )
    if new_counts:
        summary = "; ".join(f"{count} {label}" for label, count in sorted(new_counts))
        raise ConstraintError(
            f"nothing was published, because of new faulty values: {summary}"
        )
