from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from streetledger.operators import periods, versions
from streetledger.schemas import RAW, UPDATES
from streetledger.sources.inputs import Inputs
from tests.support.comparing import assert_matches_specification, assert_same_rows
from tests.support.rows import write_all_input_tables, make_request

EARLY = "2025-11-09 19:00"
LATE = "2025-11-16 19:00"


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (
            {"last_modified_date": LATE, "fetched_at": EARLY},
            {"last_modified_date": EARLY, "fetched_at": LATE},
        ),
        (
            {"last_modified_date": "1900-01-01 00:00"},
            {"last_modified_date": None, "fetched_at": LATE},
        ),
        ({"fetched_at": EARLY, "sr_type": "b"}, {"fetched_at": None, "sr_type": "a"}),
        ({"sr_type": "Z", "status": None}, {"sr_type": "a", "status": "Open"}),
        ({"longitude": 9.0}, {"longitude": None}),
    ],
)
def test_window_and_aggregate_select_same_latest_row(frame, winner, loser):
    updates_df = frame(UPDATES, make_request(**loser), make_request(**winner))
    expected_df = frame(UPDATES, make_request(**winner))
    aggregated_df = updates_df.groupBy("sr_number").agg(
        F.min(versions.latest_first_sort_key(UPDATES)).alias("latest")
    )
    assert_same_rows(versions.latest_versions(updates_df), expected_df)
    assert_same_rows(
        aggregated_df.select("sr_number", "latest.*").select(*UPDATES), expected_df
    )


def test_reopenings_include_previous_and_next_completion_times(frame):
    statuses = [
        "Open",
        "Completed",
        "Completed",
        "Canceled",
        "Open",
        "Open",
        "Completed",
        "Open",
    ]
    timestamps = [datetime(2025, 3, day + 1) for day in range(len(statuses))]
    rows = [
        make_request(status=status, last_modified_date=timestamp)
        for status, timestamp in zip(statuses, timestamps)
    ]
    superseded_row = make_request(status="Open", last_modified_date=timestamps[2])
    expected = [
        ("SR1", timestamps[4], timestamps[2], timestamps[6]),
        ("SR1", timestamps[7], timestamps[6], None),
    ]
    assert_same_rows(
        periods.reopenings(frame(RAW, superseded_row, *reversed(rows))), expected
    )


def test_hot_key_periods_are_merged_across_hour_boundaries(
    spark, tmp_path, as_if_large
):
    rng, start = Random(0), datetime(2025, 3, 8, 12)
    rows = [
        make_request(
            rng.choice(["SR1", "SR1", "SR2", f"SR{i}"]),
            status=rng.choice(["Open", "Open", "Open", "Completed"]),
            last_modified_date=start + timedelta(minutes=10 * rng.randrange(300)),
        )
        for i in range(500)
    ]
    data_dir = write_all_input_tables(tmp_path, requests_raw=rows)
    versions_df = Inputs(spark, data_dir).versions
    assert_matches_specification(
        periods.version_history(versions_df), "build_request_version_history", data_dir
    )
    assert_matches_specification(
        periods.reopenings(versions_df), "stream_reopened_requests", data_dir
    )
