"""Tests for snapshot file ingestion. All files are synthetic, and any corruption is intentional."""

import csv
import gzip
import hashlib
import io
from codecs import BOM_UTF8
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staymill.loading.files import (
    EXTRACTED_CSV,
    FILE_OUTCOMES,
    REJECTED_FILES,
    UNREADABLE_FILES,
)
from staymill.plans.intake import extract_snapshot_files, snapshot_file_outcomes
from staymill.plans.loads import weekly_etl_run
from staymill.schema import CORE_FIELDS, SNAPSHOT_FILES
from staymill.sources import gzip_csv, snapshot_files
from staymill.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.files import write_snapshot_files, make_file_rows, to_gzip_csv
from tests.support.plain_load import exact_values, is_malformed, parse_snapshot_file
from tests.support.tables import make_raw_row, read_rows


def test_columns_are_resolved_by_name_regardless_of_quoting(spark, tables):
    csv_text = (
        'room_type,"note",host_id,id,neighbourhood_cleansed,review_scores_rating,minimum_nights\r\n'
        'Hotel room,"a, ""b""\nc",7,1,"Old ""Town"",\r\neast",N/A, 3\r\n'
        "\r\n"
        '"","ends in \\",8,2\n'
        "\n"
        "Castle,,9,3,Harbour,4.5,2,surplus,fields"
    )
    extracted_df = extract_snapshot_files(
        spark, tables(snapshot_files=make_file_rows(gzip.compress(csv_text.encode())))
    )
    expected = [
        (1, 1, "1", "7", 'Old "Town",\r\neast', "Hotel room", " 3", "N/A"),
        (1, 2, "2", "8", None, None, None, None),
        (1, 3, "3", "9", "Harbour", "Castle", "2", "4.5"),
    ]
    assert_same_rows(extracted_df, expected)


def test_long_files_and_fields_are_not_truncated(spark, tables):
    record_count = 2 * gzip_csv.RECORDS_PER_BATCH + 5
    records = [make_raw_row(id=i) for i in range(1, record_count + 1)]
    records[3]["description"] = "word, " * 100_000
    data_dir = tables(
        snapshot_files=make_file_rows(
            to_gzip_csv(records, ["description", *CORE_FIELDS])
        )
    )
    extracted_df = extract_snapshot_files(spark, data_dir)
    assert (
        extracted_df.count()
        == extracted_df.filter("id = cast(record_no as string)").count()
        == record_count
    )


def test_single_file_records_are_split_across_partitions(
    spark, tables, configure, monkeypatch
):
    monkeypatch.setattr(snapshot_files, "UNPACKED_ROW_GROUP_BYTES", 20_000)
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    record_count = 30_000
    data_dir = tables(
        snapshot_files=make_file_rows(
            to_gzip_csv(make_raw_row(id=i) for i in range(record_count))
        )
    )
    partition_counts_df = (
        extract_snapshot_files(spark, data_dir).groupBy(F.spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == record_count and max_partition_rows < record_count / 4


@pytest.mark.parametrize("ragged_share", [0, 0.02])
@pytest.mark.parametrize("characters", ['",\n\\ #é\ufeff\u2028', '",\r\n', '",\n\0'])
def test_records_are_parsed_across_block_boundaries(characters, ragged_share):
    rng = Random(0)

    def make_random_row() -> list[str]:
        field_count = rng.randrange(6) if rng.random() < ragged_share else 3
        tokens = [*characters, "x" * rng.randrange(20)]
        return [
            "".join(rng.choices(tokens, k=rng.randrange(10)))
            for _ in range(field_count)
        ]

    for _ in range(300):
        rows, buffer = [make_random_row() for _ in range(40)], io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n"))).writerows(
            ["abc", *rows]
        )
        content = buffer.getvalue().encode()
        gz_bytes = (
            gzip.compress(content[:500])
            + gzip.compress(content[500:])
            + bytes(rng.choice((0, 8)))
        )
        stream = gzip_csv.DownloadStream(len(gz_bytes), gz_bytes.split(b"\n"))
        records = list(gzip_csv.read_records(stream, ("c", "a"), ("a",), {}))
        assert records == [
            ("".join(fields[2:3]), fields[0]) for fields in rows if fields
        ]


def test_file_status_identifies_each_error_type(spark, tables):
    valid_gzip = to_gzip_csv([make_raw_row(), make_raw_row(room_type="Castle")])
    cases = [
        (valid_gzip, ("ok", None, 2, 0, 1, None)),
        (valid_gzip, ("ok", None, 2, 0, 1, 1)),
        (
            valid_gzip + gzip.compress(b"2,2,Harbour,Hotel room,1,5\n"),
            ("ok", None, 3, 0, 2, None),
        ),
        (to_gzip_csv([]), ("ok", None, 0, 0, 0, None)),
        (
            to_gzip_csv([make_raw_row(), make_raw_row(id="1.5")]),
            ("malformed", None, 2, 1, 1, None),
        ),
        (valid_gzip[:-1], ("corrupt", None, None, None, None, None)),
        (gzip.decompress(valid_gzip), ("corrupt", None, None, None, None, None)),
        (
            gzip.compress(gzip.decompress(valid_gzip) + b"\xe9"),
            ("corrupt", None, None, None, None, None),
        ),
        (gzip.compress(b"id\n1\n\xe9"), ("corrupt", None, None, None, None, None)),
        (b"", ("corrupt", None, None, None, None, None)),
        (
            to_gzip_csv([], list(CORE_FIELDS)[2:]),
            ("missing_column", "host_id,id", None, None, None, None),
        ),
        (
            gzip.compress(b""),
            ("missing_column", ",".join(sorted(CORE_FIELDS)), None, None, None, None),
        ),
    ]
    outcomes_df = snapshot_file_outcomes(
        spark, tables(snapshot_files=make_file_rows(*(case[0] for case in cases)))
    )
    assert_same_rows(
        outcomes_df,
        ((file_id, *case[1]) for file_id, case in enumerate(cases, start=1)),
    )


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_extraction_matches_python_reference(spark, data_dir, warehouse_dir):
    parsed_files = {
        file["file_id"]: parse_snapshot_file(file["gz_bytes"])
        for file in read_rows(data_dir, SNAPSHOT_FILES)
    }
    expected = [
        (file_id, record_no, *record.values())
        for file_id, (_, records) in parsed_files.items()
        for record_no, record in enumerate(records or (), start=1)
    ]
    assert_same_rows(
        extract_snapshot_files(spark, data_dir, warehouse_dir=warehouse_dir), expected
    )

    current_version = Warehouse(spark, warehouse_dir).current()
    assert_same_rows(current_version.read(EXTRACTED_CSV), expected)
    expected_unreadable = (
        (file_id, status)
        for file_id, (status, records) in parsed_files.items()
        if records is None
    )
    assert_same_rows(
        current_version.read(UNREADABLE_FILES).select("file_id", "status"),
        expected_unreadable,
    )


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_outcomes_match_python_reference(spark, data_dir, warehouse_dir):
    files = read_rows(data_dir, SNAPSHOT_FILES)
    expected_outcomes, expected_rejected = [], []
    for file in files:
        file_id, gz_bytes = file["file_id"], file["gz_bytes"]
        status, records = parse_snapshot_file(gz_bytes)
        counts = [None] * 3
        if records is not None:
            counts = [
                sum(map(bool, map(predicate, records)))
                for predicate in (bool, is_malformed, exact_values)
            ]
        original_id = min(
            other["file_id"] for other in files if other["gz_bytes"] == gz_bytes
        )
        expected_outcomes.append(
            (file_id, status, *counts, None if original_id == file_id else original_id)
        )
        if status != "ok":
            expected_rejected.append((file_id, status, gz_bytes))

    for _ in range(2):
        outcomes_df = snapshot_file_outcomes(
            spark, data_dir, warehouse_dir=warehouse_dir
        )
        assert_same_rows(outcomes_df.drop("missing_columns"), expected_outcomes)
    quarantined_df = Warehouse(spark, warehouse_dir).current().read(REJECTED_FILES)
    assert_same_rows(
        quarantined_df.select("file_id", "status", "gz_bytes"), expected_rejected
    )


def test_files_in_directory_are_numbered_in_arrival_order(spark, tables, tmp_path):
    files = make_file_rows(
        *(to_gzip_csv([make_raw_row(id=i)]) for i in range(12)), b"not gzip"
    )
    (tmp_path / "notes.txt").write_text("not a snapshot")
    extracted_df = extract_snapshot_files(spark, write_snapshot_files(tmp_path, files))
    assert_same_rows(
        extracted_df, extract_snapshot_files(spark, tables(snapshot_files=files))
    )


def test_files_exceeding_row_size_limit_are_read_in_place(
    spark, tables, tmp_path, warehouse_dir, tiny_rows
):
    large_gzip = to_gzip_csv(make_raw_row(id=i) for i in range(300))
    ragged_gzip = large_gzip + gzip.compress(b"300,1\n")
    files = make_file_rows(
        large_gzip,
        to_gzip_csv([make_raw_row()]),
        large_gzip[:-9],
        ragged_gzip,
        large_gzip + gzip.compress(b"\xe9"),
        large_gzip,
    )
    files[0]["file_name"] = "week 1/100% #é?[a]{b,c}*.csv.gz"
    input_dir = write_snapshot_files(tmp_path / "in", files)
    table_dir = tables(snapshot_files=files)
    assert_same_rows(
        extract_snapshot_files(spark, input_dir),
        extract_snapshot_files(spark, table_dir),
    )
    outcomes_df = snapshot_file_outcomes(spark, input_dir, warehouse_dir=warehouse_dir)
    assert_same_rows(outcomes_df, snapshot_file_outcomes(spark, table_dir))
    checksums_df = (
        Warehouse(spark, warehouse_dir).current().read(FILE_OUTCOMES).select("sha256")
    )
    assert_same_rows(
        checksums_df,
        ((hashlib.sha256(file["gz_bytes"]).hexdigest(),) for file in files),
    )


def test_rejected_files_of_any_size_are_preserved_byte_for_byte(
    spark, tmp_path, warehouse_dir, tiny_rows
):
    random_bytes = Random(0).randbytes(20_000)
    valid_gzip = to_gzip_csv([make_raw_row()])
    contents = [
        b"x",
        b"\n",
        random_bytes,
        random_bytes + b"\n\n",
        BOM_UTF8 + b"id\r\n1\r\n",
        BOM_UTF8 + valid_gzip,
        valid_gzip[:-1],
    ]
    snapshot_file_outcomes(
        spark,
        write_snapshot_files(tmp_path / "in", make_file_rows(*contents)),
        warehouse_dir=warehouse_dir,
    )
    bytes_by_checksum = {}
    for part in (
        Warehouse(spark, warehouse_dir)
        .current()
        .read(REJECTED_FILES)
        .orderBy("part_no")
        .collect()
    ):
        bytes_by_checksum[part.sha256] = (
            bytes_by_checksum.get(part.sha256, b"") + part.gz_bytes
        )
    assert bytes_by_checksum == {
        hashlib.sha256(content).hexdigest(): content for content in contents
    }


def test_missing_file_raises_instead_of_being_marked_corrupt(spark, tmp_path):
    missing_file = {
        "file_id": 1,
        "file_name": f"file:{tmp_path}/gone.csv.gz",
        "location": "nowhere",
    }
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        snapshot_files.parse_snapshot_files(spark.createDataFrame([missing_file]))


def test_already_loaded_files_are_still_validated_and_extracted(
    spark, tmp_path, warehouse_dir
):
    files = make_file_rows(*[to_gzip_csv([make_raw_row()])] * 3)
    files[2]["file_name"] = files[0]["file_name"]
    weekly_etl_run(
        spark,
        write_snapshot_files(tmp_path / "in", files[:1]),
        warehouse_dir=warehouse_dir,
    )
    for file_count, expected in ((2, [(1, None), (2, 1)]), (3, [(2, 1), (3, 1)])):
        input_dir = write_snapshot_files(tmp_path / "in", files[:file_count])
        outcomes_df = snapshot_file_outcomes(
            spark, input_dir, warehouse_dir=warehouse_dir
        )
        assert_same_rows(outcomes_df.select("file_id", "copy_of"), expected)
        extracted_df = extract_snapshot_files(
            spark, input_dir, warehouse_dir=warehouse_dir
        )
        assert_same_rows(extracted_df.select("file_id"), (row[:1] for row in expected))


def test_invalid_file_is_quarantined_once_even_if_its_id_changes(
    spark, tmp_path, warehouse_dir
):
    earlier_file, later_file = make_file_rows(b"not gzip", b"nor is this")
    for file in (later_file, earlier_file):
        snapshot_file_outcomes(
            spark,
            write_snapshot_files(tmp_path / "in", [file]),
            warehouse_dir=warehouse_dir,
        )
    quarantined_df = Warehouse(spark, warehouse_dir).current().read(REJECTED_FILES)
    assert_same_rows(
        quarantined_df.select("gz_bytes"),
        [(earlier_file["gz_bytes"],), (later_file["gz_bytes"],)],
    )
