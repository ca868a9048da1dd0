"""Test JSON page parsing. All page bodies, valid and malformed, are synthetic."""

from datetime import date

import pytest

from streetledger.schemas import PAGES
from streetledger.sources.pages import page_requests, parse_pages, unreadable_pages
from tests.support.comparing import assert_same_rows
from tests.support.rows import make_page

START = date(2025, 1, 1)
CREATED_DATE_JSON = '"created_date":"2025-01-01T00:00:00"'
RECORD_JSON = f"{{{CREATED_DATE_JSON}}}"


@pytest.fixture
def parsed(frame):
    return lambda *bodies: parse_pages(
        frame(
            PAGES, *(make_page(page_id, body) for page_id, body in enumerate(bodies))
        ),
        START,
    )


def test_page_is_rejected_unless_body_is_single_json_array_of_objects(parsed):
    malformed_bodies = [
        "",
        "null",
        RECORD_JSON,
        f"[{RECORD_JSON}",
        f"[{RECORD_JSON},]",
        f"[{RECORD_JSON},null]",
        f"[{RECORD_JSON},7]",
        f'[{RECORD_JSON},""]',
        f"[[{RECORD_JSON}]]",
        f"[{RECORD_JSON}] and more",
        f"[{RECORD_JSON}],[]",
        f"[{RECORD_JSON}],null]}}",
        f'[{{{CREATED_DATE_JSON},"latitude":NaN}}]',
        "[{'created_date':'2025-01-01T00:00:00'}]",
    ]
    pages_df = parsed(None, " [ ] ", "[{}]", *malformed_bodies)
    assert page_requests(pages_df).isEmpty()
    expected = [(None, "timeout"), *((body, "unreadable") for body in malformed_bodies)]
    assert_same_rows(unreadable_pages(pages_df).select("body", "reason"), expected)


def test_parses_quoted_and_unquoted_numbers_and_nulls_invalid_values(parsed):
    fields = [
        '"latitude":"44.5","community_area":"7"',
        '"latitude" : 0.0001,"community_area":7',
        '"latitude":1e2,"community_area":7.0',
        '"latitude":"NaN","community_area":true',
        '"location":{"latitude":1,"community_area":2},"latitude":null',
    ]
    body = "[" + ",".join(f"{{{CREATED_DATE_JSON},{field}}}" for field in fields) + "]"
    result_df = page_requests(parsed(body)).select("latitude", "community_area")
    assert_same_rows(result_df, [(44.5, 7), (0.0001, 7), *[(None, None)] * 3])


def test_non_empty_strings_are_preserved(parsed):
    body = rf'[{{{CREATED_DATE_JSON},"street_address":" Élm \"latitude\": 5\\ ","origin":""}}]'
    result_df = page_requests(parsed(body)).select("street_address", "origin")
    assert_same_rows(result_df, [(' Élm "latitude": 5\\ ', None)])


def test_filters_records_by_start_date_without_deduplicating(parsed):
    body = f'[{RECORD_JSON},{{"created_date":"2024-12-31T23:59:59.999"}},{{"created_date":"soon"}}]'
    assert page_requests(parsed(body, body)).count() == 2
