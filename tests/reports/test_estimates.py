"""Test that each estimate matches the exact value within its error bound."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from streetledger.plans import upkeep
from streetledger.reports import estimates, queries
from streetledger.schemas import PROCESSED
from streetledger.sources.inputs import Inputs
from streetledger.specifications import load_specification
from tests.support.comparing import run_sql, collect_tuples
from tests.support.rows import fact, write_input_tables

FACTS_SQL = f"({load_specification('history_with_sides')})"


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_count_estimates_are_within_tolerance_with_duplicate_sketches(
    spark, data_dir
):
    inputs = Inputs(spark, data_dir)
    sketches_df = estimates.daily_sketches(inputs.history, inputs.population)
    estimated_counts = {
        row[:-1]: row[-1]
        for row in collect_tuples(
            estimates.estimate_unique_requests(sketches_df.union(sketches_df))
        )
    }
    for grain, group_columns in estimates.GRAINS.items():
        keys = ", ".join(
            name if name in group_columns else "NULL"
            for name in ("month_start", "side", "sr_category")
        )
        exact = run_sql(
            data_dir,
            f"SELECT '{grain}', {keys}, count(DISTINCT sr_number) FROM {FACTS_SQL} GROUP BY ALL",
        )
        errors = [
            (abs(estimated_counts.pop(row[:-1]) - row[-1]), row[-1])
            for row in exact.fetchall()
        ]
        assert all(error <= max(0.05 * count, 2) for error, count in errors)
    assert not estimated_counts


def collect_monthly_estimates(estimates_df) -> dict[int, int]:
    return {
        row.month_start.month: row.request_estimate
        for row in estimates_df.filter("grain = 'month'").collect()
    }


def test_new_batch_rebuilds_sketches_only_for_affected_months(
    spark, tmp_path, warehouse, frame
):
    data_dir = write_input_tables(tmp_path / "data", area_population=[])
    sketch_table = warehouse[estimates.DAILY_SKETCHES]
    upkeep.bootstrap_history(
        warehouse,
        frame(
            PROCESSED, *(fact(created_date=date(2025, month, 5)) for month in (1, 2, 3))
        ),
    )
    assert collect_monthly_estimates(
        queries.approx_unique_requests(spark, data_dir, warehouse.path)
    ) == {1: 1, 2: 1, 3: 1}
    january_path = sketch_table.paths()[0]
    upkeep.replace_tail(
        warehouse, frame(PROCESSED, fact("SR2", created_date="2025-02-20"))
    )
    assert collect_monthly_estimates(
        queries.approx_unique_requests(spark, data_dir, warehouse.path)
    ) == {1: 1, 2: 2}
    assert sketch_table.paths()[0] == january_path

    write_input_tables(
        tmp_path / "data", area_population=[{"area_number": 1, "side": "East"}]
    )
    result_df = queries.approx_unique_requests(spark, data_dir, warehouse.path)
    assert collect_tuples(
        result_df.filter("grain = 'side'").select("side", "request_estimate")
    ) == [("East", 2)]


def test_stored_sketches_are_reused_when_input_history_is_unchanged_or_missing(
    spark, tmp_path, warehouse
):
    sketch_table = warehouse[estimates.DAILY_SKETCHES]
    for count in 1, 2:
        data_dir = write_input_tables(
            tmp_path / "data", area_population=[], request_history=[fact(f"SR{count}")]
        )
        assert collect_monthly_estimates(
            queries.approx_unique_requests(spark, data_dir, warehouse.path)
        ) == {3: count}
    stored_paths = sketch_table.paths()
    for input_dir in data_dir, str(tmp_path / "nothing"):
        assert collect_monthly_estimates(
            queries.approx_unique_requests(spark, input_dir, warehouse.path)
        ) == {3: 2}
        assert sketch_table.paths() == stored_paths


def test_approx_quantiles_have_at_most_one_percent_rank_error(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT sr_category, grouping(side) = 1, side, list(completion_days ORDER BY completion_days) FROM {FACTS_SQL}
        WHERE completion_days IS NOT NULL GROUP BY sr_category, ROLLUP (side)""",
    )
    durations_by_group = {row[:3]: row[3] for row in exact.fetchall()}
    for *key, count, p50, p90, p99 in collect_tuples(
        queries.approx_completion_quantiles(spark, data_dir)
    ):
        durations = durations_by_group.pop(tuple(key))
        assert count == len(durations)
        for quantile, estimate in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            assert (
                estimate
                in durations[
                    max(math.floor((quantile - 0.01) * count) - 1, 0) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )
    assert not durations_by_group


def assert_frequent_pairs(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    estimated_counts, exact_counts = (
        {row[:2]: row[2] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    total = sum(exact_counts.values())
    assert (
        estimated_counts
        and {pair for pair, count in exact_counts.items() if count * 1000 >= total}
        <= estimated_counts.keys()
    )
    for pair, estimate in estimated_counts.items():
        assert (
            exact_counts[pair] * 2000 >= total
            and 0 <= estimate - exact_counts[pair] <= total / 2000
        )


def test_includes_all_frequent_pairs_and_excludes_rare_pairs(spark, data_dir):
    address_sql = load_specification("normal_address").replace("$1", "street_address")
    exact = run_sql(
        data_dir,
        f"SELECT {address_sql} AS a, sr_type, count(*) FROM requests_raw WHERE a || sr_type IS NOT NULL GROUP BY ALL",
    )
    assert_frequent_pairs(
        collect_tuples(queries.approx_frequent_address_types(spark, data_dir)),
        exact.fetchall(),
    )


def test_detects_pair_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    address = (
        when(row_id % 1000 == 0, "JUST ENOUGH")
        .when(row_id % 2500 == 1, "TOO FEW")
        .otherwise(F.hex(row_id))
    )
    raw_df = spark.range(150_000).select(
        address.alias("street_address"), lit("Lamp").alias("sr_type")
    )
    exact_df = raw_df.groupBy("street_address", "sr_type").count()
    assert_frequent_pairs(
        collect_tuples(estimates.frequent_address_types(raw_df)),
        collect_tuples(exact_df),
    )
