import json
from datetime import date

import duckdb
import pytest

from streetledger import cli
from streetledger.catalog import get_query_registry
from tests.support.rows import LAMP_TYPE, fact, write_all_input_tables, make_request


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def invoke_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return invoke_cli


def test_help_lists_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert set(get_query_registry()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_query_and_saves_result(run, tmp_path):
    data_dir = write_all_input_tables(
        tmp_path / "data", request_history=[fact(created_date="2024-03-04")]
    )
    run(
        "open_request_aging",
        data_dir,
        "--report-date",
        "2024-03-14",
        "--save-to",
        tmp_path / "ages.csv",
    )
    saved = duckdb.read_csv(f"{tmp_path}/ages.csv/*.csv", header=True).select(
        "age_band, oldest_days"
    )
    assert saved.fetchall() == [("8-30", 10)]


def test_missing_table_exits_with_clear_error(run, tmp_path):
    with pytest.raises(SystemExit, match="has no table requests_raw"):
        run("department_workload", tmp_path)


def test_parses_iso_dates_and_resolves_latest_to_sunday():
    assert cli.day("latest").isoweekday() == 7
    assert cli.day("2025-11-02") == date(2025, 11, 2)


def test_run_date_defaults_to_latest_unless_overridden(spark, monkeypatch):
    calls = []

    def weekly(spark, run_date: date = date.min, publish: bool = False) -> list:
        """Stub job that records its arguments."""
        calls.append((run_date, publish))
        return []

    monkeypatch.setattr(cli, "get_session", lambda: spark)
    for options in [], ["--run-date", "today", "--publish"]:
        cli.run("test", [weekly], ["weekly", *options])
    assert calls == [(cli.day("latest"), False), (date.today(), True)]


def test_two_weekly_refreshes_from_landed_files_then_rollback(run, tmp_path):
    data_dir = tmp_path / "data"
    warehouse_dir = tmp_path / "warehouse"
    for subdir in ("pages", "lookups"):
        (data_dir / "landed" / subdir).mkdir(parents=True)
    (data_dir / "landed/lookups/categories.csv").write_text(
        f"Category,Sub-Category,Type\nRoads,Lamps,{LAMP_TYPE}\n"
    )
    (data_dir / "landed/lookups/areas.csv").write_text(
        "AREA_NUMBE,COMMUNITY\n1,ELM PARK\n"
    )
    (data_dir / "area_population.csv").write_text(
        "area_number,side,population\n1,East,500\n"
    )

    def read_stored_requests() -> list[tuple]:
        files = [
            f"{path}/*.parquet"
            for path in run(
                "list_table_paths", warehouse_dir, "request_history"
            ).split()
        ]
        return duckdb.read_parquet(files).select("sr_number, open_days").fetchall()

    for sr_number, run_date in [("SR1", "2025-03-09"), ("SR2", "2025-03-16")]:
        records = [make_request(sr_number, created_date="2025-03-04T10:00:00")]
        (data_dir / "landed/pages/1-0-10-1.json").write_text(json.dumps(records))
        assert sr_number in run(
            "weekly_refresh",
            data_dir,
            "--output-dir",
            warehouse_dir,
            "--run-date",
            run_date,
        )
    assert read_stored_requests() == [("SR2", 12)]
    changes = run("show_last_changes", warehouse_dir).replace(" ", "")
    assert "SR1|removed" in changes and "SR2|added" in changes
    assert "request_history/data-" in run("list_unused_paths", warehouse_dir)
    assert "East" in run("requests_per_capita", warehouse_dir)

    run("restore_backup", warehouse_dir)
    assert read_stored_requests() == [("SR1", 5)]
