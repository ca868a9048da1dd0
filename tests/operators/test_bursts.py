from datetime import datetime, timedelta

import pytest

from streetledger.operators.bursts import sessionise_reports
from streetledger.schemas import RAW
from tests.support.comparing import assert_same_rows
from tests.support.rows import make_request


def timestamp_at(offset_minutes: float) -> datetime:
    return datetime(2025, 3, 4) + timedelta(minutes=offset_minutes)


@pytest.mark.parametrize(
    ("reports", "runs"),
    [
        pytest.param(
            [("a", 30), ("b", 90), ("c", 150.001)],
            [(30, 90, 2), (150.001, 150.001, 1)],
            id="one hour links",
        ),
        pytest.param(
            [("a", 0), ("a", 50), ("a", 100)],
            [(0, 100, 1)],
            id="a request counts once in a run",
        ),
        pytest.param(
            [("a", 0), ("a", 200), ("b", 201)],
            [(0, 0, 1), (200, 201, 2)],
            id="and again in the next",
        ),
        pytest.param(
            [("a", 10), ("b", 65), ("a", 115)],
            [(10, 115, 2)],
            id="another request bridges the gap",
        ),
    ],
)
def test_groups_reports_into_sessions(frame, reports, runs):
    sessions_df = sessionise_reports(
        frame(
            RAW,
            *(
                make_request(sr_number, created_date=timestamp_at(minute))
                for sr_number, minute in reports
            )
        )
    )
    expected = [
        (timestamp_at(start), timestamp_at(end), request_count)
        for start, end, request_count in runs
    ]
    assert_same_rows(
        sessions_df.select("first_created", "last_created", "request_count"), expected
    )
