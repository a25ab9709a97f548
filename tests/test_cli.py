from pathlib import Path
from urllib.parse import urlparse

import pytest

from staymill import cli
from staymill.catalog import COMMANDS
from staymill.sources.scratch import scratch_folder
from tests.support.compare import assert_same_rows
from tests.support.files import write_snapshot_files, make_file_rows, to_gzip_csv
from tests.support.tables import make_raw_row, make_stored_row


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    help_text = parser.format_help()
    for name in COMMANDS:
        assert name in help_text
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_end_to_end_from_downloads_to_reports(tmp_path, warehouse_dir, capsys):
    downloads_dir = write_snapshot_files(
        tmp_path / "downloads",
        make_file_rows(to_gzip_csv([make_raw_row(id=1), make_raw_row(id=2)])),
    )
    cli.main(["weekly_etl_run", downloads_dir, "--warehouse-dir", warehouse_dir])
    assert capsys.readouterr().out == ""
    cli.main(
        [
            "weekly_etl_run",
            downloads_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--show",
            "1",
        ]
    )
    assert capsys.readouterr().out.count("Harbour") == 1

    cli.main(
        ["publish_reports", warehouse_dir, "--output-dir", str(tmp_path / "reports")]
    )
    assert "top_neighbourhoods" in capsys.readouterr().out
    lines = (tmp_path / "reports" / "stay_share.csv").read_text().splitlines()
    assert lines[1:] == ["Harbour,1,Entire home/apt,short-term,2,2,100.00000"]


def test_options_are_passed_to_job(spark, tables, tmp_path):
    data_dir = tables(
        raw_listings=[make_raw_row(room_type="Castle")],
        listing_facts=[make_stored_row()],
    )
    curve_path = str(tmp_path / "curve")
    rejects_path = str(tmp_path / "rejects")

    cli.main(
        [
            "stay_threshold_curve",
            data_dir,
            "--night-limits",
            "2",
            "3",
            "--save",
            curve_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(curve_path).select("night_limit", "homes_reached"),
        [(2, 0), (3, 1)],
    )

    cli.main(
        [
            "reject_report",
            data_dir,
            "--room-types",
            "Castle",
            "--save",
            rejects_path,
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(rejects_path, header=True).first().kept == "1"


def test_run_sql_requires_statement_and_accepts_boolean_flag(tables, capsys):
    data_dir = tables(real_hosts=[{"host_id": 4711}])
    with pytest.raises(SystemExit):
        cli.main(["run_sql", data_dir])
    cli.main(
        [
            "run_sql",
            data_dir,
            "--with-restricted",
            "--statement",
            "select host_id from real_hosts",
        ]
    )
    assert "4711" in capsys.readouterr().out


def test_dry_run_cleans_up_scratch_files(spark, tables, capsys):
    scratch_root = Path(urlparse(scratch_folder(spark)).path).parent
    paths_before = set(scratch_root.glob("*"))
    cli.main(["upsert_staging", tables(raw_listings=[make_raw_row()])])
    assert "inserted" in capsys.readouterr().out
    assert set(scratch_root.glob("*")) == paths_before
