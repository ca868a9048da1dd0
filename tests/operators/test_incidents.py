import math
from datetime import datetime, timedelta
from itertools import combinations_with_replacement
from random import Random

import pytest

from streetledger.operators.incidents import LinkThresholds, link_incidents
from streetledger.schemas import RAW
from tests.support.comparing import assert_same_rows
from tests.support.graphs import find_connected_components
from tests.support.rows import BRANCH_TYPE, Record, make_request

START = datetime(2025, 3, 8)


def make_report(
    sr_number: object, north: float = 0, east: float = 0, hours: float = 0, **overrides
) -> Record:
    """Build a report at the given offset in metres from (0, 0), where the coordinates change sign."""
    coordinates = {"latitude": north / 111_000, "longitude": east / 79_000}
    return make_request(
        str(sr_number),
        created_date=START + timedelta(hours=hours),
        **coordinates,
        **overrides,
    )


def find_incidents_brute_force(
    reports: list[Record], thresholds: LinkThresholds
) -> list[tuple]:
    def is_linked(a: Record, b: Record) -> bool:
        distance_metres = math.hypot(
            (a["latitude"] - b["latitude"]) * 111_000,
            (a["longitude"] - b["longitude"]) * 79_000,
        )
        is_within_window = abs(a["created_date"] - b["created_date"]) <= timedelta(
            hours=thresholds.hours
        )
        return (
            a["sr_type"] == b["sr_type"]
            and distance_metres <= thresholds.metres
            and is_within_window
        )

    edges = [
        (a["sr_number"], b["sr_number"])
        for a, b in combinations_with_replacement(reports, 2)
        if is_linked(a, b)
    ]
    created_dates = {row["sr_number"]: row["created_date"] for row in reports}
    return [
        (sr_number, min(incident), len(incident), min(map(created_dates.get, incident)))
        for incident in find_connected_components(edges)
        for sr_number in incident
    ]


def test_links_are_transitive_and_limited_by_time_distance_and_type(frame):
    reports = [
        make_report("a"),
        make_report("b", hours=24),
        make_report("c", north=30, east=39.99, hours=48),
        make_report("late", north=30, east=39.99, hours=72.000001),
        make_report("far", north=-30, east=-40.01),
        make_report("other", sr_type=BRANCH_TYPE),
    ]
    incidents_df = link_incidents(frame(RAW, *reports)).select(
        "sr_number", "incident_id", "incident_size"
    )
    singletons = [(sr_number, sr_number, 1) for sr_number in ("late", "far", "other")]
    assert_same_rows(
        incidents_df, [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), *singletons]
    )


@pytest.mark.parametrize(
    "reach", [LinkThresholds(), LinkThresholds(metres=35.0, hours=5)]
)
def test_linking_matches_brute_force_for_borderline_clusters(frame, reach):
    rng, reports = Random(0), []
    for _ in range(50):
        north = rng.uniform(-160, 160)
        east = rng.uniform(-160, 160)
        hours = rng.uniform(0, 6 * reach.hours)
        for _ in range(rng.choice([1, 3, 60])):
            jittered_offsets = (
                north + rng.uniform(0, 14),
                east + rng.uniform(0, 14),
                hours + rng.uniform(0, 4),
            )
            reports.append(make_report(len(reports), *jittered_offsets))
    assert_same_rows(
        link_incidents(frame(RAW, *reports), reach),
        find_incidents_brute_force(reports, reach),
    )
