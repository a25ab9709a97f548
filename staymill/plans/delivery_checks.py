"""Data quality checks on raw rows before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.operators.parsing import valid_rows
from staymill.quality import deliveries, raw_values
from staymill.rules import DEFAULT_RULES, CleaningRules
from staymill.schema import NEIGHBOURHOODS, RAW_LISTINGS
from staymill.sources.scratch import materialise
from staymill.sources.tables import read_table, read_tables
from staymill.sources.warehouse import Warehouse


def _read_loads(spark: SparkSession, data_dir: str, from_load: int | None) -> DataFrame:
    raw_df = read_table(spark, data_dir, RAW_LISTINGS)
    return raw_df if from_load is None else raw_df.filter(F.col("load_no") >= from_load)


def check_column_domains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    from_load: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """List raw values that would not fit their warehouse column, and save their rows to `unfit_rows`.

    The `problem` is 'too_long', 'not_a_number' or 'too_large'. A value that fits but violates a cleaning
    rule, such as a rating of 93, is not listed.
    """
    violations_df = materialise(
        raw_values.unfit_rows(_read_loads(spark, data_dir, from_load), rules)
    )
    draft = Warehouse(spark, warehouse_dir).draft()
    draft.append_absent(raw_values.DOMAIN_VIOLATION_ROWS, violations_df)
    draft.publish()
    return raw_values.find_domain_violations(violations_df, rules)


def reject_report(
    spark: SparkSession,
    data_dir: str,
    *,
    from_load: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the rows rejected by each cleaning rule and the rows retained, per load."""
    return raw_values.count_rejections(_read_loads(spark, data_dir, from_load), rules)


def profile_raw_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    from_load: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Profile the core fields of each load and infer their types to detect drift in the source."""
    return raw_values.profile_columns(_read_loads(spark, data_dir, from_load), rules)


def neighbourhood_name_variants(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find spelling variants that would load as separate neighbourhoods, and their canonical name."""
    raw_df, neighbourhoods_df = read_tables(
        spark, data_dir, RAW_LISTINGS, NEIGHBOURHOODS
    )
    return raw_values.find_name_variants(valid_rows(raw_df, rules), neighbourhoods_df)


def late_loads(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report late or re-sent deliveries and how many newer listings they would overwrite.

    A delivery is late if an earlier load contains a newer snapshot, and re-sent if an earlier load
    contains the same snapshot.
    """
    return deliveries.late_arrival_report(
        read_table(spark, data_dir, RAW_LISTINGS), rules
    )


def flag_suspect_loads(
    spark: SparkSession, data_dir: str, *, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Flag loads that look truncated or unusually dirty compared with the previous five loads.

    A load is `too_small` if its row count is below 80% of their median, and `too_dirty` if its
    percentage of valid rows is more than five points below their median.
    """
    return deliveries.detect_load_anomalies(
        read_table(spark, data_dir, RAW_LISTINGS), rules
    )
