"""Test the registered queries against their reference SQL specifications."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from streetledger.catalog import get_query_registry
from streetledger.specifications import has_specification
from tests.support.comparing import assert_matches_specification, get_physical_plan

QUERIES = get_query_registry()
QUERIES_WITH_SPECIFICATION = [name for name in QUERIES if has_specification(name)]
NON_SCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def assert_scalable_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable_plan(result_df)
    if name in QUERIES_WITH_SPECIFICATION:
        assert_matches_specification(result_df, name, data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def written_plans_are_checked() -> Iterator[None]:
    """Also check the plan of every written DataFrame, since jobs do most of their work in those writes."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def checks(
    spark, request, written_plans_are_checked
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the checks for all selected tests concurrently, since each one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check, spark, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECIFICATION)
def test_query_matches_specification(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SPECIFICATION))
def test_query_without_specification_returns_no_rows_for_empty_input(
    checks, name, tables
):
    checks[name, tables].result()
