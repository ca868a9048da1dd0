from datetime import date

import pytest

from streetledger.operators import processing
from streetledger.schemas import CATEGORIES, RAW
from tests.support.comparing import assert_same_rows
from tests.support.rows import make_catalogue_entry, make_request

RUN_DATE = date(2025, 3, 14)


@pytest.fixture
def process(frame):
    def process_requests(*requests, rules=processing.process):
        return rules(
            frame(RAW, *requests), frame(CATEGORIES, make_catalogue_entry()), RUN_DATE
        )

    return process_requests


def test_keeps_first_open_and_slowest_completed_request_per_day(process):
    processed_df = process(
        make_request("SR2", created_date="2025-03-04 08:00"),
        make_request("SR1", created_date="2025-03-04 09:00"),
        make_request(
            "SR3", created_date="2025-03-04 10:00", closed_date="2025-03-04 11:00"
        ),
        make_request(
            "SR5", created_date="2025-03-04 11:00", closed_date="2025-03-06 11:00"
        ),
        make_request(
            "SR4", created_date="2025-03-04 12:00", closed_date="2025-03-06 12:00"
        ),
        make_request("SR6", created_date="2025-03-05 00:00"),
    )
    expected = [
        ("SR1", "Open", None, 10),
        ("SR4", "Completed", 2.0, None),
        ("SR6", "Open", None, 9),
    ]
    assert_same_rows(
        processed_df.select("sr_number", "status", "completion_days", "open_days"),
        expected,
    )


def test_status_is_derived_from_closed_date_not_source_status(process):
    processed_df = process(
        make_request("SR1", status="Completed"),
        make_request("SR2", status="Open", closed_date="2025-03-05 10:00"),
    )
    assert_same_rows(
        processed_df.select("sr_number", "status"),
        [("SR1", "Open"), ("SR2", "Completed")],
    )


@pytest.mark.parametrize(
    ("closed", "closing_day"),
    [
        ("2025-03-04 21:52:47", 4),
        ("2025-03-04 21:52:48", 5),
        ("2025-03-06 22:00", 7),
        ("2025-03-03 22:00", 3),
    ],
)
def test_closed_date_is_derived_from_double_rounded_completion_days(
    process, closed, closing_day
):
    processed_df = process(
        make_request(created_date="2025-03-04 10:00", closed_date=closed)
    )
    assert processed_df.first().closed_date == date(2025, 3, closing_day)


def test_deduplicates_requests_with_null_and_signed_zero_coordinates(process):
    assert (
        process(
            make_request("SR1", latitude=None, longitude=0.0),
            make_request(latitude=None, longitude=-0.0),
        ).count()
        == 1
    )


def test_only_calendar_rules_fill_open_request_nulls_from_duplicates(process):
    duplicates = [
        make_request("SR1", street_address=None, community_area=3),
        make_request("SR2", street_address="B ST", community_area=2),
        make_request("SR3", street_address="A ST", community_area=1),
    ]
    columns = ["sr_number", "street_address", "area_number"]
    assert_same_rows(process(*duplicates).select(columns), [("SR1", None, 3)])
    assert_same_rows(
        process(*duplicates, rules=processing.process_calendar).select(columns),
        [("SR1", "B St", 3)],
    )


def test_deduplication_is_idempotent(process):
    processed_df = process(
        make_request("SR1"), make_request("SR2", closed_date="2025-03-08 00:00")
    )
    assert_same_rows(
        processing.deduplicate_requests(processed_df, RUN_DATE), processed_df
    )
