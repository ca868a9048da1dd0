from datetime import date

import pytest

from streetledger.operators import cleaning
from streetledger.schemas import CATEGORIES, RAW, STAGED
from tests.support.comparing import assert_same_rows
from tests.support.rows import LAMP_TYPE, make_catalogue_entry, make_request


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (cleaning.clean, {"plain", "one coordinate", "no area"}),
        (cleaning.stage, {"plain", "one coordinate"}),
        (cleaning.clean_calendar, {"plain", "no area"}),
        (cleaning.stage_calendar, {"plain", "no area"}),
    ],
)
def test_each_rule_set_keeps_expected_requests(frame, rules, kept):
    raw_df = frame(
        RAW,
        make_request("plain"),
        make_request("one coordinate", latitude=None),
        make_request("no coordinates", latitude=None, longitude=None),
        make_request("no area", community_area=None),
        make_request("canceled", status="Canceled"),
        make_request("other case", status="open"),
        make_request("excluded", sr_type=cleaning.EXCLUDED_TYPE),
        make_request("unlisted", sr_type=f"{LAMP_TYPE} "),
        make_request("no type", sr_type=None),
    )
    categories_df = frame(
        CATEGORIES,
        make_catalogue_entry(),
        make_catalogue_entry(cleaning.EXCLUDED_TYPE),
        make_catalogue_entry(None),
    )
    assert {row.sr_number for row in rules(raw_df, categories_df).collect()} == kept


@pytest.mark.parametrize(
    ("rules", "rows"),
    [(cleaning.clean, 1), (cleaning.stage, 3), (cleaning.stage_calendar, 2)],
)
def test_only_staging_fans_out_on_duplicate_catalogue_keys(frame, rules, rows):
    categories_df = frame(
        CATEGORIES,
        make_catalogue_entry(),
        make_catalogue_entry(),
        make_catalogue_entry(category=None),
    )
    assert rules(frame(RAW, make_request()), categories_df).count() == rows


@pytest.mark.parametrize(
    ("rules", "days", "address"),
    [(cleaning.stage, 0.08, "63RD ST"), (cleaning.stage_calendar, 1.0, "63Rd St")],
)
def test_only_calendar_rules_count_crossing_midnight_as_full_day(
    frame, rules, days, address
):
    raw_df = frame(
        RAW,
        make_request(
            created_date="2025-03-04 23:00",
            closed_date="2025-03-05 01:00",
            street_address="63RD ST",
        ),
    )
    staged_df = rules(raw_df, frame(CATEGORIES, make_catalogue_entry()))
    assert staged_df.dtypes == list(STAGED.items())
    actual_df = staged_df.select(
        "created_date", "closed_date", "completion_days", "street_address"
    )
    assert_same_rows(actual_df, [(date(2025, 3, 4), date(2025, 3, 5), days, address)])


@pytest.mark.parametrize(
    ("rules", "weekday"),
    [(cleaning.clean, "Tuesday"), (cleaning.clean_calendar, "Sunday")],
)
def test_only_calendar_rules_use_source_weekday_number(frame, rules, weekday):
    raw_df = frame(
        RAW, make_request(created_date="2025-03-04 10:00", created_day_of_week=1)
    )
    assert (
        rules(raw_df, frame(CATEGORIES, make_catalogue_entry()))
        .first()
        .created_day_of_week
        == weekday
    )
