from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from streetledger.functions import dates


def test_seconds_to_days_matches_decimal_half_up_at_rounding_boundaries(evaluate):
    seconds = [
        midpoint + offset
        for midpoint in range(-432 - 864 * 500, 864 * 500, 864)
        for offset in (-1, 0, 1)
    ]
    expected = {
        value: float((Decimal(value) / 86_400).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in seconds
    }
    assert evaluate(dates.seconds_to_days, "bigint", seconds) == expected


def test_elapsed_seconds_truncates_toward_zero_and_ignores_dst(evaluate):
    expected = {
        "2025-03-09 00:00:01.9": 1,
        "2025-03-08 23:59:58.1": -1,
        "2025-03-10 00:00": 86_400,
        None: None,
    }
    start = dates.start_of_day(date(2025, 3, 9))
    assert (
        evaluate(
            lambda end: dates.elapsed_seconds(start, end), "timestamp_ntz", expected
        )
        == expected
    )


def test_epoch_micros_round_trips(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime.max,
    ]
    round_tripped = evaluate(
        lambda ts: dates.from_epoch_micros(dates.epoch_micros(ts)),
        "timestamp_ntz",
        timestamps,
    )
    assert list(round_tripped.values()) == timestamps


def test_hour_index_is_consecutive_across_midnight_and_dst_gap(evaluate):
    timestamps = [
        "2025-03-08 23:59:59.9",
        "2025-03-09 00:00",
        "2025-03-09 01:30",
        "2025-03-09 02:30",
        "2025-03-09 03:00",
    ]
    first, *rest = evaluate(dates.hour_index, "timestamp_ntz", timestamps).values()
    assert [hour - first for hour in rest] == [1, 2, 3, 4]


def test_week_start_is_monday_or_sunday_on_or_before_date(evaluate):
    days = [date(2024, 12, 27) + timedelta(offset) for offset in range(10)]
    mondays = {day: day - timedelta(day.weekday()) for day in days}
    sundays = {day: day - timedelta(day.isoweekday() % 7) for day in days}
    assert evaluate(dates.monday_week_start, "date", days) == mondays
    assert evaluate(dates.sunday_week_start, "date", days) == sundays


def test_weekday_name_is_null_outside_one_to_seven(evaluate):
    expected = {
        1: "Sunday",
        2: "Monday",
        7: "Saturday",
        0: None,
        8: None,
        -1: None,
        None: None,
    }
    assert evaluate(dates.weekday_name, "int", expected) == expected
