from pathlib import Path

import duckdb
import pytest

from staymill.loading import export
from staymill.plans.loads import create_warehouse_tables, export_for_database
from staymill.sources.warehouse import Draft
from tests.support.compare import assert_same_rows
from tests.support.tables import make_stored_row

TEXTS = ["", " ", "NULL", ' "a", b\\ ', "two\r\nlines", "\r", "#1", "é" * 100]
CSV_DIALECT = "HEADER, AUTO_DETECT false, ALLOW_QUOTED_NULLS false, NEW_LINE '\\n')"


def load_into_database(export_dir: Path) -> duckdb.DuckDBPyConnection:
    """Run the exported load script in DuckDB, adapting it to DuckDB's COPY syntax."""
    script = (export_dir / export.SCRIPT_NAME).read_text()
    script = script.replace("\\copy", "COPY").replace("FROM '", f"FROM '{export_dir}/")
    conn = duckdb.connect()
    conn.sql(script.replace("HEADER)", f"{CSV_DIALECT};"))
    return conn


def test_export_loads_into_database_with_constraints_enforced(spark, tables, tmp_path):
    hosts = [{"pseudo_host_id": text} for text in TEXTS]
    values = [*TEXTS, None]
    accepted = [
        make_stored_row(
            pseudo_host_id=text or "", neighbourhood_name=text, room_type=text
        )
        for text in values
    ]
    rejected = [
        make_stored_row(room_type="é" * 101, neighbourhood_id=9),
        make_stored_row(pseudo_host_id="", neighbourhood_id=9),
    ]
    rows = accepted + rejected
    data_dir = tables(
        staged_listings=rows,
        listing_facts=rows,
        pseudo_hosts=hosts,
        neighbourhoods=[make_stored_row()],
    )
    result_df = export_for_database(spark, data_dir, output_dir=str(tmp_path))
    expected_rejects = [
        ("10", "too_long"),
        ("10", "unknown_host"),
        ("11", "unknown_neighbourhood"),
    ]
    assert_same_rows(
        result_df.filter("outcome <> 'exported'").select("row_key", "outcome"),
        expected_rejects,
    )
    assert_same_rows(
        result_df.filter("table_name = 'pseudo_hosts'").select("row_key"), zip(TEXTS)
    )

    conn = load_into_database(tmp_path)
    assert_same_rows(conn.sql("FROM pseudo_hosts").fetchall(), zip(TEXTS))
    assert_same_rows(
        conn.sql("SELECT room_type FROM listing_facts").fetchall(), zip(values)
    )
    with pytest.raises(duckdb.ConstraintException):
        conn.sql("INSERT INTO listing_facts VALUES (99, 'nobody', 1, NULL, NULL, NULL)")
    for path in (tmp_path / "shared").rglob("*.csv"):
        assert "host_id" not in path.read_text().partition("\n")[0].split(",")


def test_export_replaces_previous_export_atomically(
    spark, tables, tmp_path, monkeypatch
):
    def run_export(host_id: int) -> None:
        export_for_database(
            spark, tables(real_hosts=[{"host_id": host_id}]), output_dir=str(tmp_path)
        )

    run_export(1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "publish", lambda _: 1 / 0)
        run_export(2)
    assert load_into_database(tmp_path).sql("FROM real_hosts").fetchall() == [(1,)]
    run_export(3)
    assert load_into_database(tmp_path).sql("FROM real_hosts").fetchall() == [(3,)]


def test_export_rejects_warehouse_dir_as_output(spark, empty_dir, warehouse_dir):
    create_warehouse_tables(spark, empty_dir, warehouse_dir=warehouse_dir)
    with pytest.raises(ValueError, match="folder of its own"):
        export_for_database(spark, empty_dir, output_dir=warehouse_dir)
