"""Test that streaming results are independent of input order, batching and failures."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staymill.operators.parsing import QUARANTINE
from staymill.plans.privacy import purge_departed_hosts
from staymill.quality.constraints import find_violations
from staymill.schema import (
    HOST_MAPPINGS,
    NEIGHBOURHOODS,
    RAW_LISTINGS,
    REAL_HOSTS,
    SNAPSHOT_FILES,
    STAGED_LISTINGS,
    Table,
)
from staymill.sources.warehouse import Draft, Warehouse
from staymill.streaming import alerts, jobs, observations, shares
from staymill.streaming.runner import publish_batch
from tests.support.compare import assert_same_rows, bag, run_sql, get_reference_sql
from tests.support.files import write_snapshot_files, make_file_rows, to_gzip_csv
from tests.support.plain_load import PlainWarehouse, exact_values, is_malformed, winners
from tests.support.tables import (
    NOON,
    make_raw_row,
    read_rows,
    make_stored_row,
    to_arrow,
    week,
)


class LandingFolder:
    """A landing directory that receives a table's rows incrementally as shuffled Parquet part files."""

    def __init__(self, landing_dir: Path, source_dir: str, table: Table, parts: int):
        self.data_dir = str(landing_dir)
        self.table = table
        self.target = landing_dir / f"{table.name}.parquet"
        self.target.mkdir(parents=True)
        for static_table in (STAGED_LISTINGS, HOST_MAPPINGS, NEIGHBOURHOODS):
            pq.write_table(
                to_arrow(static_table, read_rows(source_dir, static_table)),
                landing_dir / f"{static_table.name}.parquet",
            )
        rows = read_rows(source_dir, table)
        Random(0).shuffle(rows)
        self.waiting = [rows[part::parts] for part in range(parts)]

    def arrive(self, parts: int) -> None:
        for _ in range(parts):
            rows = to_arrow(self.table, self.waiting.pop())
            temp_file = self.target / "_unfinished"
            pq.write_table(rows, temp_file)
            temp_file.rename(self.target / f"part-{len(self.waiting)}.parquet")


@pytest.fixture
def bumpy_run(spark, awkward_dir, tmp_path, warehouse_dir, monkeypatch):
    """Run a job over four micro-batches, injecting one failure before a publish and one just after.

    The runner returns the results after the first and last micro-batches.
    """
    original_publish = Draft.publish

    def fail_before_publish(draft: Draft):
        if draft.marks == draft.base.marks:
            return original_publish(draft)
        raise OSError("crash made up for the test")

    def fail_after_publish(draft: Draft):
        original_publish(draft)
        return fail_before_publish(draft)

    def run_with_failures(job, table: Table = RAW_LISTINGS):
        landing = LandingFolder(tmp_path / "landing", awkward_dir, table, parts=4)
        for module, state_attr in (
            (shares, "LISTING_GROUPS"),
            (alerts, "SNAPSHOT_STATES"),
        ):
            monkeypatch.setattr(
                module,
                state_attr,
                replace(getattr(module, state_attr), batches_per_rewrite=2),
            )

        def run_job():
            return job(
                spark, landing.data_dir, warehouse_dir=warehouse_dir, files_per_batch=1
            )

        landing.arrive(1)
        initial_df = run_job()
        landing.arrive(3)
        for failing_publish in (fail_before_publish, fail_after_publish):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made up"
            ):
                patch.setattr(Draft, "publish", failing_publish)
                run_job()
        return initial_df, run_job()

    return run_with_failures


@pytest.mark.parametrize(
    "job",
    [jobs.stream_stay_share, jobs.stream_load_quality, jobs.stream_conversion_alerts],
)
def test_streaming_result_matches_batch_query(bumpy_run, awkward_dir, job):
    initial_df, final_df = bumpy_run(job)
    assert bag(initial_df) and bag(initial_df) != bag(final_df)
    assert_same_rows(final_df, run_sql(get_reference_sql(job), awkward_dir)[1])


def test_in_order_rows_add_alerts_and_late_rows_update_or_retract_them(
    spark, tmp_path, warehouse_dir
):
    landing_dir = tmp_path / "raw_listings.parquet"
    landing_dir.mkdir()
    staged = to_arrow(
        STAGED_LISTINGS,
        [make_stored_row(minimum_nights=90), make_stored_row(minimum_nights=60)],
    )
    pq.write_table(staged, tmp_path / "staged_listings.parquet")
    # Each step pairs an input (listing, week, nights) with all expected alerts (listing, week, previous nights).
    steps = [
        ((1, 2, 3), [(1, 2, 90)]),
        ((1, 3, 30), [(1, 2, 90)]),
        ((1, 5, 29), [(1, 2, 90), (1, 5, 30)]),
        ((1, 1, 3), [(1, 1, 90), (1, 5, 30)]),
        ((2, 1, 3), [(1, 1, 90), (1, 5, 30), (2, 1, 60)]),
        ((1, 5, 31), [(1, 1, 90), (2, 1, 60)]),
        ((1, 6, 1), [(1, 1, 90), (1, 6, 31), (2, 1, 60)]),
    ]
    for line_id, ((listing_id, week_no, nights), expected) in enumerate(steps):
        row = make_raw_row(
            line_id=line_id,
            id=listing_id,
            snapshot_date=week(week_no),
            minimum_nights=str(nights),
        )
        pq.write_table(
            to_arrow(RAW_LISTINGS, [row]), landing_dir / f"{line_id}.parquet"
        )
        result_df = jobs.stream_conversion_alerts(
            spark, str(tmp_path), warehouse_dir=warehouse_dir
        )
        actual_df = result_df.select("listing_id", "snapshot_date", "previous_nights")
        assert_same_rows(
            actual_df,
            (
                (key, week(alert_week), previous_nights)
                for key, alert_week, previous_nights in expected
            ),
        )


def test_small_batch_writes_only_changed_rows(spark, tmp_path, warehouse_dir):
    landing_dir = tmp_path / "raw_listings.parquet"
    landing_dir.mkdir()
    history = [
        (listing_id, week_no, nights)
        for listing_id in range(300)
        for week_no, nights in enumerate(("40", "2", "40"))
    ]
    for batch_name, states in (("first", history), ("second", [(5, 3, "2")])):
        existing_files = set(Path(warehouse_dir).rglob("*.parquet"))
        rows = [
            make_raw_row(
                id=listing_id, snapshot_date=week(week_no), minimum_nights=nights
            )
            for listing_id, week_no, nights in states
        ]
        pq.write_table(
            to_arrow(RAW_LISTINGS, rows), landing_dir / f"{batch_name}.parquet"
        )
        result_df = jobs.stream_conversion_alerts(
            spark, str(tmp_path), warehouse_dir=warehouse_dir
        )
    new_files = set(Path(warehouse_dir).rglob("*.parquet")) - existing_files
    assert (
        result_df.count(),
        sum(pq.read_metadata(path).num_rows for path in new_files),
    ) == (301, 3)


def test_batch_reads_only_observations_for_its_snapshot_dates(
    spark, tables, warehouse_dir
):
    data_dir = tables(
        raw_listings=[make_raw_row(snapshot_date=week(week_no)) for week_no in range(3)]
    )
    stored_rows = jobs.stream_clean_listings(
        spark, data_dir, warehouse_dir=warehouse_dir
    ).collect()
    new_df = observations._filter_new_observations(
        Warehouse(spark, warehouse_dir).draft(), spark.createDataFrame(stored_rows[:1])
    )
    assert new_df.isEmpty()
    assert spark.read.parquet(*new_df.inputFiles()).collect() == stored_rows[:1]


def test_observations_are_appended_exactly_once(
    spark, bumpy_run, awkward_dir, warehouse_dir
):
    initial_df, final_df = bumpy_run(jobs.stream_clean_listings)
    assert_same_rows(
        final_df, run_sql(get_reference_sql(jobs.stream_clean_listings), awkward_dir)[1]
    )
    assert set(initial_df.inputFiles()) < set(final_df.inputFiles())
    quarantined_df = (
        Warehouse(spark, warehouse_dir).current().read(QUARANTINE).select("line_id")
    )
    malformed_rows = filter(is_malformed, read_rows(awkward_dir, RAW_LISTINGS))
    assert_same_rows(quarantined_df, ((row["line_id"],) for row in malformed_rows))


def test_hosts_map_one_to_one_to_pseudonyms(
    spark, bumpy_run, awkward_dir, warehouse_dir
):
    initial_df, final_df = bumpy_run(jobs.stream_pseudonymise)
    existing_pseudonyms = {
        row["host_id"]: row["pseudo_host_id"]
        for row in read_rows(awkward_dir, HOST_MAPPINGS)
    }
    neighbourhoods = read_rows(awkward_dir, NEIGHBOURHOODS)
    neighbourhood_ids = {
        row["neighbourhood_name"]: row["neighbourhood_id"] for row in neighbourhoods
    }
    mappings = (
        Warehouse(spark, warehouse_dir).current().read(HOST_MAPPINGS).dropna().collect()
    )
    pseudonyms = {host_id: pseudonym for pseudonym, host_id in mappings}
    assert len(mappings) == len(pseudonyms) == len(set(pseudonyms.values()))
    for host_id, pseudonym in pseudonyms.items():
        assert (
            pseudonym == existing_pseudonyms[host_id]
            if host_id in existing_pseudonyms
            else re.fullmatch("[0-9a-f]{32}", pseudonym)
        )

    expected = []
    for row in filter(exact_values, read_rows(awkward_dir, RAW_LISTINGS)):
        listing_id, host_id, neighbourhood, *attributes = winners([row])[row["id"]]
        expected.append(
            (
                row["line_id"],
                listing_id,
                pseudonyms[host_id],
                host_id in existing_pseudonyms,
                neighbourhood_ids.get(neighbourhood),
                *attributes,
            )
        )
    assert_same_rows(final_df, expected)
    assert bag(initial_df) < bag(final_df)


def expected_streamed_facts(files: list[dict]) -> list[tuple]:
    reference = PlainWarehouse.from_files(files)
    return [
        (*reference.facts[listing_id], loads[-1], len(loads))
        for listing_id, loads in reference.loads_of_listing.items()
    ]


def test_handles_out_of_order_files(spark, bumpy_run, awkward_dir, warehouse_dir):
    _, final_df = bumpy_run(jobs.stream_snapshot_files, SNAPSHOT_FILES)
    assert_same_rows(
        final_df, expected_streamed_facts(read_rows(awkward_dir, SNAPSHOT_FILES))
    )

    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.current().number == 4
    assert find_violations(warehouse.current()).isEmpty()
    for table in (HOST_MAPPINGS, NEIGHBOURHOODS):
        assert bag(warehouse.version(1).read(table)) <= bag(
            warehouse.current().read(table)
        )


def test_ingests_downloads_from_directory(spark, awkward_dir, tmp_path, warehouse_dir):
    downloads = [
        file for file in read_rows(awkward_dir, SNAPSHOT_FILES) if file["gz_bytes"]
    ]
    files = [
        file | {"file_id": file_id} for file_id, file in enumerate(downloads, start=1)
    ]
    for new_files in (files[:8], files[8:]):
        download_dir = write_snapshot_files(tmp_path / "downloads", new_files)
        result_df = jobs.stream_snapshot_files(
            spark, download_dir, warehouse_dir=warehouse_dir
        )
    assert_same_rows(result_df, expected_streamed_facts(files))


def test_ingests_download_exceeding_row_size_limit(spark, tmp_path, tiny_rows):
    files = make_file_rows(
        to_gzip_csv(make_raw_row(id=listing_id) for listing_id in range(300)),
        to_gzip_csv([make_raw_row(minimum_nights=40)]),
    )
    assert_same_rows(
        jobs.stream_snapshot_files(spark, write_snapshot_files(tmp_path, files)),
        expected_streamed_facts(files),
    )


def test_file_with_old_modification_time_is_not_skipped(
    spark, awkward_dir, tmp_path, warehouse_dir
):
    landing = LandingFolder(tmp_path / "landing", awkward_dir, RAW_LISTINGS, parts=2)
    landing.arrive(1)
    jobs.stream_load_quality(spark, landing.data_dir, warehouse_dir=warehouse_dir)
    landing.arrive(1)
    os.utime(landing.target / "part-0.parquet", (NOON.timestamp(),) * 2)
    result_df = jobs.stream_load_quality(
        spark, landing.data_dir, warehouse_dir=warehouse_dir
    )
    assert_same_rows(
        result_df, run_sql(get_reference_sql(jobs.stream_load_quality), awkward_dir)[1]
    )


def test_weekly_state_partition_count_is_independent_of_session_config(
    spark, small_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    jobs.stream_load_quality(spark, small_dir, warehouse_dir=str(tmp_path))
    assert len(list(tmp_path.glob("checkpoints/*/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_streams_do_not_reference_files_replaced_by_purge(
    spark, awkward_dir, warehouse_dir
):
    for job in (
        jobs.stream_pseudonymise,
        jobs.stream_conversion_alerts,
        purge_departed_hosts,
    ):
        job(spark, awkward_dir, warehouse_dir=warehouse_dir)
    published = Warehouse(spark, warehouse_dir).current()
    tables = published.definitions().values()
    referenced_files = {
        Path(path).name for table in tables for path in published.paths(table)
    }
    assert not referenced_files & {"host_mappings.parquet", "staged_listings.parquet"}


def test_polling_streams_share_warehouse_and_ingest_new_files(
    spark, awkward_dir, tmp_path, warehouse_dir
):
    landing = LandingFolder(tmp_path / "landing", awkward_dir, RAW_LISTINGS, parts=2)
    streaming_jobs = (jobs.stream_stay_share, jobs.stream_load_quality)
    options = {"warehouse_dir": warehouse_dir, "poll_seconds": 1}
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(job, spark, landing.data_dir, **options)
            for job in streaming_jobs
        ]
        try:
            while len(spark.streams.active) + sum(
                future.done() for future in futures
            ) < len(futures):
                time.sleep(0.1)
            while landing.waiting:
                landing.arrive(1)
                # Wait twice: the first call may return after a poll that started before the file arrived.
                for query in spark.streams.active * 2:
                    query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    for job, future in zip(streaming_jobs, futures):
        assert_same_rows(
            future.result(), run_sql(get_reference_sql(job), awkward_dir)[1]
        )


def test_batch_is_retried_after_concurrent_publish(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)

    def write_with_conflict(draft: Draft, batch_df) -> None:
        draft.append(REAL_HOSTS, batch_df)
        if draft.number == 1:
            warehouse.save(REAL_HOSTS, spark.range(7, 8).toDF("host_id"))

    publish_batch(
        warehouse,
        "hosts",
        write_with_conflict,
        spark.range(1).toDF("host_id"),
        "query",
        0,
    )
    assert_same_rows(warehouse.current().read(REAL_HOSTS), [(0,), (7,)])


def test_stream_fails_when_checkpoint_is_lost(spark, warehouse_dir):
    def publish_first_batch(query_id: str) -> None:
        publish_batch(
            Warehouse(spark, warehouse_dir),
            "counts",
            lambda *_: None,
            spark.range(1),
            query_id,
            0,
        )

    publish_first_batch("original")
    with pytest.raises(RuntimeError, match="checkpoint of counts is lost"):
        publish_first_batch("started afresh")
