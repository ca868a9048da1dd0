"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from streetledger.defaults import RUN_DATE
from streetledger.operators import cleaning, periods, processing, versions
from streetledger.reports import queries as reports
from streetledger.sources.inputs import Inputs
from tests.support.comparing import get_physical_plan


@pytest.fixture
def inputs(spark, sample_dir, configure) -> Inputs:
    configure("spark.sql.maxMetadataStringLength", "2000")
    return Inputs(spark, sample_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_staging_pushes_down_filters_and_prunes_columns_without_shuffle(inputs):
    plan = get_physical_plan(cleaning.stage(inputs.raw, inputs.categories))
    assert count_shuffles(plan) == 0
    assert re.search(
        r"PushedFilters: \[.*In\(status.*IsNotNull\(community_area\)", plan
    )
    assert "street_name" not in plan


def test_processing_shuffles_once_after_partial_aggregation(inputs):
    plan = get_physical_plan(
        processing.process(inputs.raw, inputs.categories, RUN_DATE)
    )
    assert count_shuffles(plan) == 1
    assert "partial_min" in plan.partition(" Exchange ")[2]


def test_latest_versions_partially_deduplicates_before_shuffle(inputs):
    plan = get_physical_plan(
        versions.latest_versions(inputs.raw, through="closed_date")
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition(" Exchange ")[2])
    assert "street_address" not in plan


def test_version_history_shuffles_and_sorts_once(inputs):
    plan = get_physical_plan(periods.version_history(inputs.versions))
    assert (count_shuffles(plan), plan.count("Sort [")) == (1, 1)


def test_reports_push_down_year_and_type_filters(spark, inputs):
    growth_df = reports.growth_by_type_and_side(spark, inputs.folder)
    assert "GreaterThanOrEqual(created_date,2023" in get_physical_plan(growth_df)
    assert "In(sr_type" in get_physical_plan(
        reports.pooled_completion_for_types(spark, inputs.folder)
    )
