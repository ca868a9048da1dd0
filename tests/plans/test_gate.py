import json
from datetime import date

import pytest

from streetledger.plans import gate, queries
from streetledger.sources import tables
from streetledger.specifications import load_specification
from tests.support.comparing import assert_same_rows, run_sql
from tests.support.rows import (
    LOOKUP_LINES,
    Record,
    fact,
    write_input_tables,
    write_all_input_tables,
    make_page,
    make_request,
)


def make_extract_pages(extract_id: int, run_day: int, *sr_numbers: str) -> list[Record]:
    """Build a page of open requests created on 4 March at distinct locations, plus the extract's empty final page."""
    records = [
        make_request(
            sr_number, created_date="2025-03-04T10:00:00", latitude=ord(sr_number)
        )
        for sr_number in sr_numbers
    ]
    run_metadata = {"extract_id": extract_id, "run_date": date(2025, 3, run_day)}
    return [
        make_page(2 * extract_id, json.dumps(records), **run_metadata),
        make_page(2 * extract_id + 1, "[]", page_offset=10, **run_metadata),
    ]


@pytest.mark.parametrize(
    ("earlier", "later", "sundays"), [(9, 9, 0), (9, 16, 0), (9, 30, 2), (8, 10, 1)]
)
def test_count_sundays_between_excludes_endpoints(earlier, later, sundays):
    assert (
        gate.count_sundays_between(date(2025, 3, earlier), date(2025, 3, later))
        == sundays
    )


def test_gate_blocks_runs_until_complete_and_skips_published_runs(
    spark, tmp_path, warehouse
):
    *landed_pages, late_page = [
        *make_extract_pages(1, 9, "a", "b"),
        *make_extract_pages(2, 30, "b"),
        *make_extract_pages(3, 30, "c", "d"),
    ]
    history_rows = [fact("old", open_days=100), fact("gone", created_date="2025-03-05")]
    data_dir = write_all_input_tables(
        tmp_path,
        weekly_pages=landed_pages,
        lookup_csv_lines=LOOKUP_LINES,
        request_history=history_rows,
    )
    first_run = (date(2025, 3, 9), 0, 0, True, 3, 2, 3, 110, 2, 1)

    blocked_run = (date(2025, 3, 30), 2, 1, False, 3, 2, 3, 110, 0, 0)
    assert_same_rows(
        queries.gate_weekly_runs(spark, data_dir, warehouse.path),
        [first_run, blocked_run],
    )
    assert_same_rows(
        warehouse[gate.INCOMPLETE_EXTRACTS].read(), [(date(2025, 3, 30), 3)]
    )
    assert_same_rows(warehouse[tables.RAW].read().select("sr_number"), [("a",), ("b",)])

    write_input_tables(tmp_path, weekly_pages=[late_page])
    published_run = (date(2025, 3, 30), 2, 0, True, 4, 3, 4, 178, 2, 1)
    assert_same_rows(
        queries.gate_weekly_runs(spark, data_dir, warehouse.path),
        [first_run, published_run],
    )
    assert warehouse[gate.INCOMPLETE_EXTRACTS].read().isEmpty()
    paths_before_rerun = warehouse[tables.PROCESSED].paths()
    assert_same_rows(
        queries.gate_weekly_runs(spark, data_dir, warehouse.path),
        [first_run, published_run],
    )
    assert warehouse[tables.PROCESSED].paths() == paths_before_rerun


def test_sample_runs_match_sql_specifications(spark, sample_dir, warehouse):
    conn = run_sql(sample_dir, "CREATE TABLE processed AS FROM request_history")
    conn.execute("CREATE OR REPLACE VIEW request_history AS FROM processed")
    expected = []
    for (run_date,) in conn.execute(
        "SELECT DISTINCT run_date FROM weekly_pages ORDER BY 1"
    ).fetchall():
        conn.execute(
            f"CREATE OR REPLACE VIEW request_pages AS FROM weekly_pages WHERE run_date = '{run_date}'"
        )
        incomplete_count = len(
            conn.sql(load_specification("audit_page_extracts"))
            .filter("NOT is_complete")
            .fetchall()
        )
        if not incomplete_count:
            refresh_sql = load_specification("weekly_refresh").replace(
                "2025-11-02", str(run_date)
            )
            conn.execute(f"CREATE OR REPLACE TABLE processed AS {refresh_sql}")
        expected.append((run_date, incomplete_count, len(conn.table("processed"))))
    assert {incomplete_count > 0 for _, incomplete_count, _ in expected} == {
        True,
        False,
    }
    run_log_df = queries.gate_weekly_runs(spark, sample_dir, warehouse.path)
    assert_same_rows(
        run_log_df.select("run_date", "incomplete_extracts", "processed_rows"), expected
    )
    assert_same_rows(
        warehouse[tables.PROCESSED].read(), conn.table("processed").fetchall()
    )
