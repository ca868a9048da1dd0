import json
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from streetledger.sources.inputs import Inputs
from streetledger.sources.tables import RAW
from streetledger.streaming import bursts, ingest, queries, running
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparing import assert_matches_specification, assert_same_rows
from tests.support.rows import (
    write_input_tables,
    write_all_input_tables,
    make_catalogue_entry,
    make_page,
    make_request,
)

SOURCE_TABLE_BY_QUERY = {
    queries.stream_ingest_pages: "request_pages",
    queries.stream_process_requests: "requests_raw",
    queries.stream_daily_intake: "requests_raw",
    queries.stream_report_bursts: "requests_raw",
    queries.stream_surge_alerts: "requests_raw",
    queries.stream_status_board: "request_updates",
    queries.stream_reopened_requests: "request_updates",
}


def timestamp_at(hour: int) -> datetime:
    return datetime(2025, 3, 4, hour)


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Land more rows for a stream, and let it catch up."""
    write_all_input_tables(tmp_path)
    return lambda stream, *rows: stream(
        spark,
        write_input_tables(tmp_path, **{SOURCE_TABLE_BY_QUERY[stream]: rows}),
        warehouse.path,
    )


@pytest.mark.parametrize("stream", SOURCE_TABLE_BY_QUERY)
def test_order_batches_compaction_and_crashes_change_nothing_and_a_small_late_batch_writes_little(
    spark, tmp_path, warehouse, despite_crashes, monkeypatch, stream
):
    monkeypatch.setattr(running, "MOST_APPENDS", 1)
    tables = generate_edge_case_tables(seed=3)
    name = SOURCE_TABLE_BY_QUERY[stream]
    rows = tables[name]
    Random(0).shuffle(rows)
    half = len(rows) // 2
    data_dir = write_all_input_tables(tmp_path / "data", **tables | {name: rows[:half]})

    def catch_up():
        return stream(spark, data_dir, warehouse.path)

    despite_crashes(catch_up)
    write_input_tables(tmp_path / "data", **{name: rows[half:-10]})
    despite_crashes(catch_up)
    monkeypatch.undo()

    def stored_files() -> set:
        return set((tmp_path / "warehouse").glob("*/data-*/**/*.parquet"))

    earlier = stored_files()
    late = rows[-10:] + rows[:3]
    write_input_tables(tmp_path / "data", **{name: late})
    assert_matches_specification(catch_up(), stream.__name__, data_dir)
    # A page holds ten records, and any other row changes fewer stored ones than that.
    assert sum(
        pq.read_metadata(file).num_rows for file in stored_files() - earlier
    ) <= 10 * len(late)


def test_all_open_requests_age_to_the_run_date_of_the_last_call(
    spark, tmp_path, warehouse
):
    write_all_input_tables(tmp_path, sr_categories=[make_catalogue_entry()])
    for created, run_date in (date(2025, 2, 28), date(2025, 3, 2)), (
        date(2025, 3, 8),
        date(2025, 3, 9),
    ):
        data_dir = write_input_tables(
            tmp_path, requests_raw=[make_request(created_date=f"{created} 10:00")]
        )
        processed = queries.stream_process_requests(
            spark, data_dir, warehouse.path, run_date
        )
    assert_same_rows(processed.select("open_days"), [(9,), (1,)])


def test_landed_json_pages_are_streamed_and_a_missing_input_is_an_error(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="request_pages"):
        queries.stream_ingest_pages(spark, str(tmp_path))
    (tmp_path / "landed/pages").mkdir(parents=True)
    (tmp_path / "landed/pages/1-0-10-1.json").write_text(
        json.dumps([make_request(created_date="2025-03-04T10:00:00")] * 2)
    )
    assert_same_rows(
        queries.stream_ingest_pages(spark, str(tmp_path)).select("sr_number"),
        [("SR1",)],
    )


def test_unreadable_pages_are_quarantined_once(feed, warehouse):
    feed(queries.stream_ingest_pages, make_page(1, None), make_page(2, "[]"))
    feed(queries.stream_ingest_pages, make_page(3, "["))
    assert_same_rows(
        warehouse[ingest.LIVE_REJECTED_PAGES].read().select("page_id"), [(1,), (3,)]
    )


def test_a_running_stream_joins_two_runs_over_the_end_of_a_month_when_a_report_comes_late(
    spark, tmp_path, warehouse
):
    first = datetime(2025, 3, 31, 23)
    between = datetime(2025, 4, 1)
    last = datetime(2025, 4, 1, 1)
    data_dir = write_input_tables(
        tmp_path,
        requests_raw=[
            make_request("SR1", created_date=first),
            make_request("SR2", created_date=last),
        ],
    )
    watching = bursts.start_burst_detection(
        warehouse, Inputs(spark, data_dir).stream(RAW), interval="100 milliseconds"
    )
    try:
        watching.processAllAvailable()
        assert bursts.read_bursts(warehouse).isEmpty()
        write_input_tables(
            tmp_path, requests_raw=[make_request("SR3", created_date=between)]
        )
        watching.processAllAvailable()
    finally:
        watching.stop()
    found = bursts.read_bursts(warehouse).select(
        "first_created", "last_created", "request_count"
    )
    assert_same_rows(found, [(first, last, 3)])


def test_late_versions_add_change_and_withdraw_a_reopening(feed):
    def after(status: str, hour: int):
        return feed(
            queries.stream_reopened_requests,
            make_request(status=status, last_modified_date=timestamp_at(hour)),
        )

    assert after("Open", 5).isEmpty()
    assert_same_rows(
        after("Completed", 3), [("SR1", timestamp_at(5), timestamp_at(3), None)]
    )
    assert_same_rows(
        after("Completed", 7),
        [("SR1", timestamp_at(5), timestamp_at(3), timestamp_at(7))],
    )
    assert after("Completed", 5).isEmpty()


def test_a_request_that_moves_on_the_board_takes_its_age_along(feed):
    def version(number: str, status: str, created: int, modified: int):
        return make_request(
            number,
            status=status,
            created_date=timestamp_at(created),
            last_modified_date=timestamp_at(modified),
        )

    feed(
        queries.stream_status_board,
        version("SR1", "Open", 1, 1),
        version("SR2", "Open", 2, 2),
    )
    board = feed(queries.stream_status_board, version("SR1", "Completed", 1, 5)).drop(
        "owner_department"
    )
    assert_same_rows(
        board, [("Open", 1, timestamp_at(2)), ("Completed", 1, timestamp_at(1))]
    )
    board = feed(queries.stream_status_board, version("SR2", "Completed", 2, 5)).drop(
        "owner_department"
    )
    assert_same_rows(board, [("Completed", 2, timestamp_at(1))])
