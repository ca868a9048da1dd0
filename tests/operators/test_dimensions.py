from datetime import date

import pytest

from streetledger.operators import dimensions
from streetledger.schemas import AREAS, POPULATION, PROCESSED, RAW
from tests.support.comparing import assert_same_rows
from tests.support.rows import fact, make_request


@pytest.mark.parametrize(
    ("history_days", "batch_days", "calendar_days"),
    [
        ([1, 9], [3, 4], [1, 2, 3, 4]),
        ([], [3, 5], [3, 4, 5]),
        ([4], [2, 4], [4]),
        ([9], [3], []),
        ([1], [], []),
    ],
)
def test_date_dimension_spans_history_start_to_batch_end(
    frame, history_days, batch_days, calendar_days
):
    history_df = frame(
        PROCESSED, *(fact(created_date=date(2025, 3, day)) for day in history_days)
    )
    raw_df = frame(
        RAW, *(make_request(created_date=f"2025-03-0{day} 23:59") for day in batch_days)
    )
    dates_df = dimensions.date_dimension(history_df, raw_df).select("calendar_date")
    assert_same_rows(dates_df, [(date(2025, 3, day),) for day in calendar_days])


def test_rule_sets_differ_in_month_name_and_week_start(frame):
    raw_df = frame(RAW, make_request(created_date="2025-01-01 12:00"))
    columns = ["month_name", "week_start"]
    date_dim_df = dimensions.date_dimension(frame(PROCESSED), raw_df)
    assert_same_rows(date_dim_df.select(columns), [("Jan", date(2024, 12, 30))])
    assert_same_rows(
        dimensions.build_date_dimension_calendar(raw_df).select(columns),
        [("January", date(2024, 12, 29))],
    )


def test_only_calendar_rules_keep_areas_without_side(frame):
    areas_df = frame(
        AREAS,
        {"area_numbe": 1, "community": "2ND"},
        {"area_numbe": 2, "community": "O'ALDEY"},
    )
    population_df = frame(
        POPULATION,
        *({"area_number": area, "side": "East", "population": area} for area in (3, 2)),
    )
    assert_same_rows(
        dimensions.area_dimension(areas_df, population_df), [("East", 2, "O'aldey", 2)]
    )
    calendar_area_dim_df = dimensions.build_area_dimension_calendar(
        areas_df, population_df
    )
    assert_same_rows(
        calendar_area_dim_df, [(1, "2Nd", None, None), (2, "O'Aldey", 2, "East")]
    )
