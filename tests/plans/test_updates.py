from datetime import date
from itertools import groupby
from operator import itemgetter

import pytest

from streetledger.operators import skew, versions
from streetledger.plans import current_state, incremental, queries
from streetledger.schemas import CATEGORIES, RAW, UPDATES
from streetledger.sources.tables import PROCESSED
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparing import assert_matches_specification, assert_same_rows
from tests.support.rows import (
    BRANCH_TYPE,
    fact,
    write_all_input_tables,
    make_catalogue_entry,
    make_request,
)

FIRST = "2025-11-09 19:00:00"
SECOND = "2025-11-16 19:00:00"


def test_the_current_state_is_right_after_each_delivery_and_none_is_applied_twice(
    warehouse, frame
):
    completed = make_request(
        "SR1",
        status="Completed",
        last_modified_date="2025-11-08 00:00",
        fetched_at=FIRST,
    )
    outdated = make_request(
        "SR1",
        status="Canceled",
        last_modified_date="2025-11-07 00:00",
        fetched_at=SECOND,
    )
    deliveries = frame(
        UPDATES, completed, outdated, make_request("SR2", fetched_at=SECOND)
    )
    current_state.start(warehouse, frame(RAW, make_request("SR1"), make_request("SR1")))

    assert current_state.apply_deliveries(warehouse, frame(UPDATES, completed)) == [
        FIRST
    ]
    assert_same_rows(current_state.read(warehouse), frame(UPDATES, completed))
    current_state.fold(warehouse)
    assert current_state.apply_deliveries(warehouse, deliveries) == [SECOND]
    assert current_state.apply_deliveries(warehouse, deliveries) == []
    statuses = current_state.read(warehouse).select("sr_number", "status")
    assert_same_rows(statuses, [("SR1", "Completed"), ("SR2", "Open")])


def test_the_next_best_request_takes_the_place_of_one_that_left(warehouse, frame):
    categories = frame(
        CATEGORIES, make_catalogue_entry(), make_catalogue_entry(BRANCH_TYPE)
    )
    run_date = date(2025, 3, 14)
    alone = make_request("alone", latitude=44.8)
    untouched = make_request("untouched", created_date="2025-02-28 10:00")
    raw = frame(RAW, make_request("SR1"), make_request("SR2"), alone, untouched)
    incremental.start(warehouse, raw, categories)
    canceled = alone | {"status": "Canceled", "fetched_at": FIRST}
    updates = frame(
        UPDATES, make_request("SR1", sr_type=BRANCH_TYPE, fetched_at=FIRST), canceled
    )
    incremental.merge_updates(warehouse, updates, categories)
    processed = incremental.read(warehouse, run_date)
    assert_same_rows(
        processed.select("sr_number", "open_days"),
        [("SR1", 10), ("SR2", 10), ("untouched", 14)],
    )
    written = warehouse[incremental.PROCESSED].read_added().select("sr_number", "sign")
    assert_same_rows(written, [("alone", -1), ("SR1", -1), ("SR1", 1), ("SR2", 1)])


def test_requests_without_a_second_version_or_a_change_are_neither_ranked_nor_joined(
    warehouse, frame, as_if_large, monkeypatch
):
    shuffled = set()
    rank = versions.latest_versions
    spread = skew.Salting.spread

    def noted(rows):
        shuffled.update(number for (number,) in rows.select("sr_number").collect())
        return rows

    for module in versions, incremental:
        monkeypatch.setattr(module, "latest_versions", lambda rows: rank(noted(rows)))
    monkeypatch.setattr(
        skew.Salting,
        "spread",
        lambda salting, rows, by: spread(salting, noted(rows), by),
    )
    quiet = [make_request(f"quiet{n}", latitude=40.0 + n / 100) for n in range(50)]
    categories = frame(CATEGORIES, make_catalogue_entry())
    incremental.start(
        warehouse,
        frame(
            RAW, make_request("SR1"), make_request("SR1"), make_request("SR2"), *quiet
        ),
        categories,
    )
    incremental.merge_updates(
        warehouse,
        frame(UPDATES, make_request("SR1", status="Closed", fetched_at=FIRST)),
        categories,
    )
    kept = incremental.read(warehouse, date(2025, 3, 14)).select("sr_number")
    assert_same_rows(kept, [("SR2",), *((each["sr_number"],) for each in quiet)])
    assert shuffled == {"SR1", "SR2"}


@pytest.mark.parametrize(
    "job", [queries.upsert_request_updates, queries.merge_updates_into_processed]
)
def test_a_split_delivery_and_a_new_batch_end_like_a_fresh_warehouse(
    spark, tmp_path, warehouse, job
):
    def check_after_landing(**tables) -> None:
        data_dir = write_all_input_tables(tmp_path / "data", **tables)
        assert_matches_specification(
            job(spark, data_dir, warehouse.path), job.__name__, data_dir
        )

    elsewhere = [
        make_request(number, latitude=44.0 + n, fetched_at=FIRST)
        for n, number in enumerate(["SR8", "SR9"])
    ]
    check_after_landing(
        requests_raw=[make_request("SR1")],
        sr_categories=[make_catalogue_entry()],
        request_updates=elsewhere[:1],
    )
    check_after_landing(request_updates=elsewhere[1:])
    canceled = make_request("SR1", status="Canceled", fetched_at=SECOND)
    check_after_landing(requests_raw=[make_request("SR2")], request_updates=[canceled])


def test_merged_rows_can_replace_the_tail_of_history(spark, tmp_path, warehouse):
    history = [fact("old"), fact("gone", created_date="2025-03-05")]
    data_dir = write_all_input_tables(
        tmp_path,
        requests_raw=[make_request("new")],
        sr_categories=[make_catalogue_entry()],
        request_history=history,
    )
    queries.merge_updates_into_processed(
        spark, data_dir, warehouse.path, into_history=True
    )
    assert_same_rows(
        warehouse[PROCESSED].read().select("sr_number"), [("old",), ("new",)]
    )


@pytest.mark.parametrize(
    "job", [queries.upsert_request_updates, queries.merge_updates_into_processed]
)
def test_deliveries_may_come_newest_first_and_crash_the_job(
    spark, tmp_path, warehouse, despite_crashes, job
):
    tables = generate_edge_case_tables(seed=2)
    time_of = itemgetter("fetched_at")
    newest_first = groupby(
        sorted(tables["request_updates"], key=time_of, reverse=True), time_of
    )
    for week, (_, delivery) in enumerate(newest_first):
        data_dir = write_all_input_tables(
            tmp_path / f"week{week}", **tables | {"request_updates": list(delivery)}
        )
        stored = despite_crashes(
            lambda folder=data_dir: job(spark, folder, warehouse.path)
        )
    assert_matches_specification(
        stored, job.__name__, write_all_input_tables(tmp_path / "all", **tables)
    )
