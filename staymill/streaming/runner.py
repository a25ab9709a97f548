"""Write a stream to the warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame

from staymill.session import changed_settings
from staymill.sources.scratch import temporary_results
from staymill.sources.warehouse import ConcurrentUpdateError, Draft, Version, Warehouse

BatchWriter = Callable[[Draft, DataFrame], object]

QUERY_ID_PROPERTY = "sql.streaming.queryId"
MAX_WRITE_RETRIES = 10


def _write_batch(
    draft: Draft,
    name: str,
    write_fn: BatchWriter,
    batch_df: DataFrame,
    commit_info: dict,
) -> Draft:
    last_commit = draft.marks.get(name, commit_info | {"batch_id": -1})
    if last_commit["query_id"] != commit_info["query_id"]:
        raise RuntimeError(
            f"the checkpoint of {name} is lost; going on would count rows twice"
        )
    if commit_info["batch_id"] <= last_commit["batch_id"]:
        # Consume the replayed batch: Spark only rebuilds its state while the rows are being read.
        batch_df.write.format("noop").mode("append").save()
        return draft
    with temporary_results(draft.spark):
        write_fn(draft, batch_df)
    draft.marks[name] = commit_info
    return draft


def publish_batch(
    warehouse: Warehouse,
    name: str,
    write_fn: BatchWriter,
    batch_df: DataFrame,
    query_id: str,
    batch_id: int,
) -> Version:
    """Idempotently commit everything `write_fn` writes for a micro-batch as a single version.

    The batch ID is committed with the tables. If the job fails before the commit, Spark replays the
    batch and it is written again; if it fails afterwards, the replay is detected and skipped. On a
    write conflict, the batch is retried on top of the other job's version.
    """
    commit_info = {"query_id": query_id, "batch_id": batch_id}
    for _ in range(MAX_WRITE_RETRIES):
        with suppress(ConcurrentUpdateError):
            return _write_batch(
                warehouse.draft(), name, write_fn, batch_df, commit_info
            ).publish()
    return _write_batch(
        warehouse.draft(), name, write_fn, batch_df, commit_info
    ).publish()


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_fn: BatchWriter,
    poll_seconds: int | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> Version:
    """Process the data that has arrived since the last run and return the resulting version.

    If `poll_seconds` is set, poll for new data at that interval until the query is stopped. `settings`
    apply only to this query.
    """
    sc = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_batch(
            warehouse,
            name,
            write_fn,
            batch_df,
            sc.getLocalProperty(QUERY_ID_PROPERTY),
            batch_id,
        )

    interval_trigger = {"processingTime": f"{poll_seconds} seconds"}
    trigger = {"availableNow": True} if poll_seconds is None else interval_trigger
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration when it starts.
    with changed_settings(warehouse.spark, settings or {}):
        query = writer.start()
    query.awaitTermination()
    return warehouse.current()
