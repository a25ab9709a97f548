"""Detection of batches that a job has not processed yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.operators.skew import lookup_join
from staymill.sources.scratch import materialise


class ChangedDeliveryError(ValueError):
    """Raised when a batch's row count has changed since it was processed."""


def find_pending_rows(
    df: DataFrame, log: DataFrame, key: str, row_count_col: str | None = None
) -> tuple[DataFrame, int | None]:
    """Return the rows whose batch number `key` is not in `log`, and the lowest such number, if any.

    Batch numbers increase with arrival. The lowest pending one is pushed down as a scan filter, so only
    the key column of earlier batches is read, and only the few log entries above it are joined.

    If `row_count_col` names a log column, a logged batch whose row count differs raises an error, since
    skipping it would lose late-arriving rows. A logged batch may be absent from `df` entirely.
    """
    batch_no, logged = F.col(key), log.select(key)
    batch_counts = (
        df.groupBy(key)
        .count()
        .join(log.withColumn("is_logged", F.lit(True)), key, "left")
    )
    is_changed = F.col("count") != F.col(row_count_col or "count")
    first_pending, first_changed = batch_counts.agg(
        F.min(F.when(F.isnull("is_logged"), batch_no)),
        F.min(F.when(is_changed, batch_no)),
    ).first()
    if first_changed is not None:
        raise ChangedDeliveryError(
            f"{key} {first_changed} had another number of rows when it was taken in; give late rows a new {key}"
        )
    if first_pending is None:
        return df.filter("false"), None
    recent = df.filter(batch_no >= first_pending)
    processed = logged.filter(batch_no > first_pending)
    return (
        recent
        if processed.isEmpty()
        else lookup_join(recent, materialise(processed), key, "left_anti")
    ), first_pending
