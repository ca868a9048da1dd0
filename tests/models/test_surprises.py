from datetime import date
from itertools import product
from random import Random

import pytest

from streetledger.models.surprises import detect_anomalies
from streetledger.schemas import POPULATION, PROCESSED
from tests.support.comparing import collect_tuples
from tests.support.rows import Record, fact

SIDES = {1: "East", 2: "East", 3: "West", 4: "West", 5: "North", 6: "North"}


@pytest.fixture
def ordinary() -> list[Record]:
    """Return two years of requests with the same seasonality, growth and completion times across types and areas."""
    rng, rows = Random(0), []
    for year, month, sr_type, area in product(
        (2023, 2024), range(1, 13), "abcd", SIDES
    ):
        mean_count = 6 * (2 if 5 <= month <= 8 else 1) * (1.5 if year == 2024 else 1)
        for _ in range(round(rng.gauss(mean_count, 1.5))):
            columns = {
                "sr_type": sr_type,
                "area_number": area,
                "completion_days": rng.uniform(1, 9),
            }
            rows.append(
                fact(str(len(rows)), created_date=date(year, month, 15), **columns)
            )
    return rows


@pytest.fixture
def surprises(frame):
    population_df = frame(
        POPULATION,
        *({"area_number": area, "side": side} for area, side in SIDES.items()),
    )
    columns = ["sr_type", "side", "area_number", "period", "period_start", "metric"]

    def collect_anomalies(
        rows: list[Record], with_mirrors: bool = False
    ) -> list[tuple]:
        anomalies = collect_tuples(
            detect_anomalies(frame(PROCESSED, *rows), population_df).select(
                *columns, "may_be_mirror"
            )
        )
        return [
            anomaly[:-1] for anomaly in anomalies if with_mirrors or not anomaly[-1]
        ]

    return collect_anomalies


def scale_completion_days(
    rows: list[Record],
    factor: float,
    start_date: date,
    end_date: date = date.max,
    **filters,
) -> None:
    for row in rows:
        if start_date <= row["created_date"] < end_date and all(
            row[column] in values for column, values in filters.items()
        ):
            row["completion_days"] *= factor


def test_seasonality_and_growth_are_not_anomalies(ordinary, surprises):
    assert surprises(ordinary, with_mirrors=True) == []


def test_volume_spike_is_attributed_only_to_affected_side_and_type(ordinary, surprises):
    spike_rows = [
        fact(f"storm{i}", sr_type="a", area_number=3 + i % 2, created_date="2023-03-02")
        for i in range(120)
    ]
    anomalies = surprises(ordinary + spike_rows)
    top_anomaly_by_metric = {
        metric: anomaly for *anomaly, metric in reversed(anomalies)
    }
    assert top_anomaly_by_metric["requests"] == [
        "a",
        "West",
        None,
        "month",
        date(2023, 3, 1),
    ]
    # None of the requests in the spike were completed, so wait time is flagged too.
    assert top_anomaly_by_metric["wait_days"] == [
        None,
        "West",
        None,
        "month",
        date(2023, 3, 1),
    ]
    assert all(
        sr_type in ("a", None) and side in ("West", None) and area is None
        for sr_type, side, area, *_ in anomalies
    )


def test_partial_month_is_not_flagged_as_drop_after_prior_year_spike(
    ordinary, surprises
):
    spike_rows = [
        fact(f"storm{i}", sr_type="a", area_number=1 + i % 6, created_date="2024-01-20")
        for i in range(600)
    ]
    partial_month_rows = [
        fact(f"new{i}", sr_type="abcd"[i % 4], created_date="2025-01-02")
        for i in range(40)
    ]
    assert all(
        period_start.year < 2025
        for *_, period_start, _ in surprises(ordinary + spike_rows + partial_month_rows)
    )


def test_citywide_slowdown_of_one_type_ranks_first(ordinary, surprises):
    for row in ordinary:
        if row["sr_type"] == "b" and row["created_date"].year == 2024:
            row["completion_days"] *= 3
    assert surprises(ordinary)[0] == (
        "b",
        None,
        None,
        "year",
        date(2024, 1, 1),
        "wait_days",
    )


def test_detects_shifts_in_very_long_waits_and_offsetting_shifts(ordinary, surprises):
    scale_completion_days(
        ordinary, 300, date(2023, 1, 1), date(2024, 1, 1), sr_type="b"
    )
    scale_completion_days(ordinary, 100, date(2024, 1, 1), sr_type="b")
    june_start = date(2024, 6, 1)
    scale_completion_days(
        ordinary, 1 / 20, june_start, date(2024, 7, 1), sr_type="a", area_number=(3, 4)
    )
    scale_completion_days(
        ordinary, 20, june_start, date(2024, 7, 1), sr_type="a", area_number=(1, 2)
    )
    assert set(surprises(ordinary, with_mirrors=True)) >= {
        ("b", None, None, "year", date(2024, 1, 1), "wait_days"),
        ("a", "West", None, "month", june_start, "wait_days"),
        ("a", "East", None, "month", june_start, "wait_days"),
    }


def test_detects_citywide_and_partial_month_anomalies(ordinary, surprises):
    scale_completion_days(ordinary, 5, date(2024, 1, 1))
    spike_month_rows = [
        row
        for row in ordinary
        if row["created_date"] in (date(2023, 3, 15), date(2024, 12, 15))
    ]
    replicated_rows = [
        row | {"sr_number": f"{row['sr_number']}-{i}"}
        for row in spike_month_rows
        for i in range(9)
    ]
    assert set(surprises(ordinary + replicated_rows)) >= {
        (None, None, None, "month", date(2023, 3, 1), "requests"),
        (None, None, None, "month", date(2024, 12, 1), "requests"),
        (None, None, None, "year", date(2024, 1, 1), "wait_days"),
    }


@pytest.mark.parametrize("slowdown", [1, 5])
def test_right_censored_requests_are_flagged_only_for_real_slowdown(
    ordinary, surprises, slowdown
):
    scale_completion_days(ordinary, 5, date.min)
    scale_completion_days(ordinary, slowdown, date(2024, 10, 1), sr_type="b")
    for row in ordinary:
        if row["completion_days"] > (date(2024, 12, 15) - row["created_date"]).days:
            row["completion_days"] = None
    anomalies = surprises(ordinary)
    assert (
        ("b", None, None, "month", date(2024, 10, 1), "wait_days") in anomalies
        if slowdown > 1
        else anomalies == []
    )
