"""Test CSV line parsing and validation. All lines, valid and malformed, are synthetic."""

import pytest

from streetledger.schemas import AREAS, CATEGORIES, LINES, RAW
from streetledger.sources import csv_lines
from tests.support.comparing import assert_same_rows
from tests.support.rows import make_file_lines


def make_request_line(**overrides: str) -> str:
    fields = {
        "sr_number": "SR1",
        "created_date": "2025-03-04T10:11:12.000",
        **overrides,
    }
    return ",".join(fields.get(name, "") for name in RAW)


@pytest.fixture
def lines(frame):
    return lambda file_name, *content: frame(
        LINES, *make_file_lines(file_name, *content)
    )


def test_request_line_validation_reports_first_error_and_leftmost_column(lines):
    expected_errors = {
        make_request_line(): (None, None),
        make_request_line(latitude='""'): (None, None),
        make_request_line() + ",": ("field_count", None),
        make_request_line()[:-1]: ("field_count", None),
        " ": ("field_count", None),
        "," * 30_000: ("field_count", None),
        make_request_line(sr_number="", created_date=""): (
            "missing_value",
            "sr_number",
        ),
        make_request_line(created_date="", latitude="x"): (
            "missing_value",
            "created_date",
        ),
        make_request_line(created_hour="3000000000", latitude="NaN"): (
            "bad_value",
            "created_hour",
        ),
        ",".join(RAW): ("bad_value", "created_date"),
    }
    validated_df = csv_lines.check_request_lines(
        lines("a.csv", "any header", "", *expected_errors)
    )
    assert {
        row.line: (row.reason, row.column_name) for row in validated_df.collect()
    } == expected_errors


def test_parsing_unquotes_fields_and_preserves_whitespace_and_backslashes(lines):
    content = ['"a, ""b""", c\\ ,"d\\"', '#e,"",', '"""",null,\\N']
    validated_df = csv_lines.check_category_lines(
        lines("categories.csv", "header", *content)
    )
    expected = [('a, "b"', " c\\ ", "d\\"), ("#e", None, None), ('"', "null", "\\N")]
    assert_same_rows(
        csv_lines.accepted_lines(validated_df).select(*CATEGORIES), expected
    )


def test_area_columns_are_resolved_by_header_name(lines):
    content = [
        'x,"COMMUNITY",x,AREA_NUMBE',
        "a,ELM,b,1",
        "a,,b,-2",
        "a,OAK,b,3.0",
        "a,OAK,b,",
        "OAK,4",
    ]
    validated_df = csv_lines.check_area_lines(lines("areas.csv", *content))
    assert_same_rows(
        csv_lines.accepted_lines(validated_df).select(*AREAS), [(1, "ELM"), (-2, None)]
    )
    rejected_df = csv_lines.rejected_lines(validated_df).select("line_no", "reason")
    assert_same_rows(
        rejected_df, [(4, "bad_value"), (5, "missing_value"), (6, "field_count")]
    )


@pytest.mark.parametrize("header", ["AREA_NUMBE,NAME", ""])
def test_area_file_missing_required_columns_is_rejected(lines, header):
    validated_df = csv_lines.check_area_lines(lines("areas.csv", header, "1,ELM"))
    assert_same_rows(validated_df.select("line", "reason"), [("1,ELM", "bad_header")])
