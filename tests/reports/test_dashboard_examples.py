"""Test the dashboard reports on a small shared history with hand-calculated expected values."""

from datetime import date
from functools import partial

import pytest

from streetledger.reports import queries
from streetledger.schemas import POPULATION
from tests.support.comparing import assert_same_rows
from tests.support.rows import BRANCH_TYPE, LAMP_TYPE, fact

TREE_TYPE = "Hazardous Tree Report"
EARLIER = date(2023, 1, 1)
LATER = date(2024, 1, 1)

make_branch_fact = partial(
    fact, sr_type=BRANCH_TYPE, sr_category="Trees", sr_subcategory="Care"
)
HISTORY = [
    make_branch_fact("a", created_date=EARLIER, completion_days=2.0),
    make_branch_fact("b", created_date=LATER, completion_days=4.0),
    make_branch_fact(
        "b", created_date=LATER, completion_days=3.0, sr_subcategory="Storm"
    ),
    make_branch_fact("c", created_date=LATER, area_number=2),
    make_branch_fact("d", created_date=LATER, completion_days=8.0, area_number=3),
    make_branch_fact(
        "e", created_date="2024-02-01", completion_days=0.0, sr_type=TREE_TYPE
    ),
    fact("e", created_date="2024-02-01", completion_days=0.0, sr_type=TREE_TYPE),
    fact("f", created_date="2024-02-01", area_number=None),
]


@pytest.fixture
def report(ask):
    population = [
        dict(zip(POPULATION, area))
        for area in [(1, "East", 30), (2, "East", 20), (3, "West", 10)]
    ]
    areas = [{"area_numbe": 1, "community": "ELM"}]
    return partial(
        ask, request_history=HISTORY, area_population=population, community_areas=areas
    )


def test_monthly_counts_include_empty_months_and_reset_running_total_each_year(report):
    empty_months = [(date(2023, month, 1), 0, None, 1) for month in range(2, 13)]
    expected = [
        (EARLIER, 1, None, 1),
        *empty_months,
        (LATER, 3, 1, 3),
        (date(2024, 2, 1), 2, 0, 5),
    ]
    assert_same_rows(report(queries.monthly_unique_requests), expected)


def test_areas_are_ranked_within_their_side(report):
    assert_same_rows(
        report(queries.requests_by_side_and_area),
        [
            (EARLIER, 1, "East", "ELM", 1, 1, 1),
            (LATER, 1, "East", "ELM", 2, 3, 1),
            (LATER, 2, "East", None, 1, 3, 2),
            (LATER, 3, "West", None, 1, 1, 1),
            (LATER, None, None, None, 1, 1, 1),
        ],
    )


def test_request_is_counted_once_per_category(report):
    assert_same_rows(
        report(queries.requests_by_side_and_category),
        [
            (EARLIER, "East", "Trees", 1, 1.0),
            (LATER, "East", "Trees", 3, 1.0),
            (LATER, "East", "Roads", 1, 1 / 3),
            (LATER, "West", "Trees", 1, 1.0),
            (LATER, None, "Roads", 1, 1.0),
        ],
    )


def test_each_side_has_one_top_category_and_subcategory(report):
    expected = [("East", "Trees", 4, "Care", 4), ("West", "Trees", 1, "Care", 1)]
    assert_same_rows(report(queries.top_category_per_side), expected)


def test_year_over_year_change_uses_max_completion_days_per_request(report):
    assert_same_rows(
        report(queries.yearly_change_by_type),
        [
            (BRANCH_TYPE, 2023, 1, 2.0, None, None, None, None),
            (BRANCH_TYPE, 2024, 3, 6.0, 1, 2.0, 3.0, 3.0),
            (TREE_TYPE, 2024, 1, 0.0, None, None, None, None),
            (LAMP_TYPE, 2024, 1, None, None, None, None, None),
        ],
    )


def test_sides_are_ranked_by_completion_time_descending(report):
    assert_same_rows(
        report(queries.slowest_sides_by_type_and_year),
        [
            (BRANCH_TYPE, 2023, 1, "East", 1, 2.0),
            (BRANCH_TYPE, 2024, 1, "West", 1, 8.0),
            (BRANCH_TYPE, 2024, 2, "East", 1, 4.0),
            (TREE_TYPE, 2024, 1, "East", 1, 0.0),
        ],
    )


def test_type_growth_is_broken_down_by_side(report):
    assert_same_rows(
        report(queries.growth_by_type_and_side),
        [
            (BRANCH_TYPE, "East", 1, 2, 2.0, 3.0, 0.5),
            (BRANCH_TYPE, "West", 0, 1, None, 3.0, 0.5),
            (TREE_TYPE, "East", 0, 1, None, None, 1.0),
            (LAMP_TYPE, None, 0, 1, None, None, 1.0),
        ],
    )


def test_pooled_mean_weights_requests_equally(report):
    assert_same_rows(
        report(queries.pooled_completion_for_types),
        [
            (2023, True, None, 1, 1, 2.0),
            (2023, False, "East", 1, 1, 2.0),
            (2024, True, None, 4, 3, 4.0),
            (2024, False, "East", 3, 2, 2.0),
            (2024, False, "West", 1, 1, 8.0),
        ],
    )


def test_rollup_is_additive_for_rows_but_not_distinct_requests(report):
    assert_same_rows(
        report(queries.category_hierarchy_totals).filter(
            "sr_category IS DISTINCT FROM 'Roads'"
        ),
        [
            (0, None, None, None, 8, 6, None),
            (1, "Trees", None, None, 6, 5, 0.75),
            (2, "Trees", "Care", None, 5, 5, 5 / 6),
            (2, "Trees", "Storm", None, 1, 1, 1 / 6),
            (3, "Trees", "Care", BRANCH_TYPE, 4, 4, 0.8),
            (3, "Trees", "Care", TREE_TYPE, 1, 1, 0.2),
            (3, "Trees", "Storm", BRANCH_TYPE, 1, 1, 1.0),
        ],
    )
