"""Test the query plans for large or skewed tables by forcing them on small inputs."""

import pytest

from streetledger.catalog import get_query_registry
from tests.support.comparing import assert_matches_specification


@pytest.mark.parametrize(
    "name",
    [
        "audit_update_deliveries",
        "build_category_bridge",
        "build_request_version_history",
        "find_recurring_requests",
        "grow_hotspot_regions",
        "link_nearby_reports",
        "merge_updates_into_processed",
        "side_scorecard",
        "stream_reopened_requests",
        "trace_request_fates",
    ],
)
def test_query_matches_specification_with_salting_and_shuffle_joins(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_specification(
        get_query_registry()[name](spark, awkward_dir), name, awkward_dir
    )
