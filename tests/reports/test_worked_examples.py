"""Test reports on small datasets with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from streetledger.reports import backlog, completion, places, recurrence, trends, volume
from streetledger.schemas import POPULATION, PROCESSED, RAW
from tests.support.comparing import assert_same_rows
from tests.support.rows import BRANCH_TYPE, LAMP_TYPE, fact, make_request


@pytest.fixture
def population(frame):
    areas = [(1, "East", 3_000), (2, "East", 2_000), (3, "West", 0)]
    return frame(POPULATION, *(dict(zip(POPULATION, area)) for area in areas))


def test_scorecard_does_not_double_count_requests_or_population(frame, population):
    facts_df = frame(
        PROCESSED,
        fact("SR1", completion_days=2.0),
        fact("SR1", completion_days=4.0, sr_category="Safety", area_number=2),
        fact("SR2", completion_days=-1.0),
        fact("SR3"),
        fact("SR4", area_number=None),
    )
    expected = [("East", 5_000, 3, 1, 6.0, 1.5), ("West", 0, 0, 0, None, None)]
    assert_same_rows(volume.side_scorecard(facts_df, population), expected)


def test_spikes_require_both_thresholds_and_prior_year_baseline(frame, population):
    counts = {
        "2023-01-31": 2,
        "2023-02-01": 3,
        "2023-12-01": 9,
        "2024-01-01": 3,
        "2024-02-01": 4,
        "2024-03-01": 2,
    }
    facts_df = frame(
        PROCESSED,
        *(
            fact(str(i), created_date=day)
            for day, count in counts.items()
            for i in range(count)
        ),
    )
    spikes_df = trends.spike_months(facts_df, population, min_requests=3, min_ratio=1.5)
    assert_same_rows(spikes_df, [(LAMP_TYPE, date(2024, 1, 1), 3, 2, 1.5, "East", 3)])


def test_percentiles_use_nearest_rank_within_dense_bucket(frame):
    facts_df = frame(
        PROCESSED,
        *(
            fact(str(i), completion_days=i / 10_000 if i < 200 else 8.0)
            for i in range(1, 202)
        ),
    )
    assert_same_rows(
        completion.percentiles(facts_df),
        [(LAMP_TYPE, 2024, 201, 0.0101, 0.0181, 0.0199, 199)],
    )


def test_shift_toward_slower_types_is_attributed_entirely_to_mix_effect(frame):
    requests = [(2023, LAMP_TYPE)] * 3 + [
        (2023, BRANCH_TYPE),
        (2024, LAMP_TYPE),
        (2024, BRANCH_TYPE),
    ]
    days_by_type = {LAMP_TYPE: 1.0, BRANCH_TYPE: 9.0}
    rows = (
        fact(
            str(i),
            sr_type=sr_type,
            created_date=date(year, 6, 1),
            completion_days=days_by_type[sr_type],
        )
        for i, (year, sr_type) in enumerate(requests)
    )
    effects_df = completion.mix_and_speed_effects(frame(PROCESSED, *rows), 2023, 2024)
    expected = [(LAMP_TYPE, -0.25, 0.0), (BRANCH_TYPE, 2.25, 0.0)]
    assert_same_rows(
        effects_df.select("sr_type", "mix_effect_days", "speed_effect_days"), expected
    )


def test_survival_curve_censors_open_requests_at_current_age(frame):
    raw_df = frame(
        RAW,
        make_request(
            "SR1", created_date="2025-03-01 10:00", closed_date="2025-03-02 01:00"
        ),
        make_request("SR2", created_date="2025-03-08 10:00"),
        make_request(
            "SR3", created_date="2025-03-01 10:00", closed_date="2025-03-04 01:00"
        ),
        make_request("SR4", created_date="2025-03-01 10:00"),
    )
    assert_same_rows(
        backlog.survival_curve(raw_df, date(2025, 3, 10)),
        [(LAMP_TYPE, 1, 4, 1, 0.75), (LAMP_TYPE, 3, 2, 1, 0.375)],
    )


def test_recurrence_window_is_1_to_30_days_after_closure(frame):
    closed_date = date(2024, 3, 10)
    later_requests = [
        fact(str(gap_days), created_date=closed_date + timedelta(gap_days))
        for gap_days in (0, 1, 30, 31)
    ]
    recurring_df = recurrence.recurring_requests(
        frame(PROCESSED, fact("fix", closed_date=closed_date), *later_requests)
    )
    assert_same_rows(
        recurring_df.select("previous_request", "gap_days"), [("fix", 1), ("fix", 30)]
    )


def test_follow_on_window_is_30_days_regardless_of_start_date(frame):
    rows = [
        fact(
            sr_type=sr_type,
            created_date=date(1969, 12, 10) + timedelta(start_day + offset_days),
            latitude=start_day,
            longitude=gap_days,
        )
        for start_day in range(40)
        for gap_days in (0, 1, 30, 31)
        for sr_type, offset_days in [(LAMP_TYPE, 0), (BRANCH_TYPE, gap_days)]
    ]
    assert_same_rows(
        recurrence.follow_on_types(frame(PROCESSED, *rows)),
        [(LAMP_TYPE, BRANCH_TYPE, 160, 80, 80, 0.5)],
    )


def test_hotspots_connect_diagonally_but_not_through_low_volume_cells(frame):
    counts_by_cell = {
        (0, 0): 9,
        (1, -1): 9,
        (2, 0): 9,
        (4, 0): 9,
        **{(3, cell_x): 1 for cell_x in range(9)},
    }
    rows = (
        fact(str(i), latitude=(cell_y + 0.5) / 200, longitude=(cell_x + 0.5) / 200)
        for (cell_y, cell_x), request_count in counts_by_cell.items()
        for i in range(request_count)
    )
    regions_df = places.hotspot_regions(frame(PROCESSED, *rows)).select(
        "cell_y", "region_y", "region_requests"
    )
    assert_same_rows(regions_df, [(0, 0, 27), (1, 0, 27), (2, 0, 27), (4, 4, 9)])
