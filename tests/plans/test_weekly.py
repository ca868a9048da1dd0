from datetime import date, datetime
from pathlib import Path

import pytest

from streetledger.defaults import RUN_DATE, START_DATE
from streetledger.plans import queries, upkeep, weekly
from streetledger.sources import tables
from streetledger.sources.inputs import Inputs
from streetledger.specifications import load_specification
from tests.support.comparing import (
    assert_matches_specification,
    assert_same_rows,
    run_sql,
)

LOADED_TABLES_SQL = f"""
    WITH requests_raw AS (SELECT * FROM ({load_specification("extract_pages_to_csv")}) WHERE sr_number IS NOT NULL),
    sr_categories AS ({load_specification("load_category_csv")}),
    community_areas AS ({load_specification("load_area_csv")})
"""


@pytest.fixture
def done() -> list[str]:
    return []


@pytest.fixture
def lettered_run(warehouse, done):
    def make_run(
        run_date: date = RUN_DATE, step_names: str = "abc"
    ) -> weekly.WeeklyRun:
        return weekly.WeeklyRun(
            warehouse,
            run_date,
            {name: lambda name=name: done.append(name) for name in step_names},
        )

    return make_run


def test_weekly_refresh_recovers_from_crash_after_every_write(
    spark, warehouse, awkward_dir, despite_crashes
):
    processed_df = despite_crashes(
        lambda: queries.weekly_refresh(spark, awkward_dir, warehouse.path)
    )
    assert_matches_specification(processed_df, "weekly_refresh", awkward_dir)
    assert_matches_specification(
        warehouse[tables.BACKUP].read(), "backup_history", awkward_dir
    )
    for layout, spec_name in [
        (tables.STAGED, "stage_requests"),
        (tables.RECENT, "process_recent_requests"),
        (tables.DATE_DIMENSION, "build_date_dimension"),
        (tables.AREA_DIMENSION, "build_area_dimension"),
    ]:
        expected = run_sql(
            awkward_dir,
            f"{LOADED_TABLES_SQL} SELECT * FROM ({load_specification(spec_name)})",
        ).fetchall()
        assert_same_rows(warehouse[layout].read(), expected)


def test_processed_table_changes_only_in_last_step(spark, warehouse, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    original_paths = upkeep.bootstrap_history(warehouse, inputs.history).paths()
    run = weekly.from_pages(warehouse, inputs, inputs.pages, START_DATE, RUN_DATE)
    assert run.run(until="process").paths() == original_paths
    assert run.pending() == ["replace_tail"]
    assert run.run().paths() != original_paths


def test_require_complete_rejects_incomplete_extract_before_any_write(
    spark, warehouse, awkward_dir
):
    with pytest.raises(weekly.IncompleteExtractError):
        queries.weekly_refresh(
            spark, awkward_dir, warehouse.path, require_complete=True
        )
    assert not Path(warehouse.path).exists()


def test_partial_run_resumes_and_completed_run_restarts(lettered_run, done):
    lettered_run().run(until="b")
    lettered_run().run()
    lettered_run().run(until="a")
    assert done == ["a", "b", "c", "a"]


def test_steps_downstream_of_incomplete_step_are_pending(lettered_run):
    lettered_run().run(until="b")
    assert lettered_run(step_names="axbc").pending() == ["x", "b", "c"]


def test_later_run_supersedes_partial_run(lettered_run, done):
    lettered_run().run(until="a")
    lettered_run(date(2025, 11, 23)).run()
    assert done == ["a", "a", "b", "c"]
    with pytest.raises(ValueError, match="superseded"):
        lettered_run().run()


@pytest.mark.parametrize(
    ("now", "day"),
    [
        ("2025-11-09 18:59+00:00", 2),
        ("2025-11-09 19:00+00:00", 9),
        ("2025-11-09 13:00-06:00", 9),
        ("2025-11-29 23:00+00:00", 23),
    ],
)
def test_latest_run_date_uses_most_recent_sunday_evening_utc(now, day):
    assert weekly.latest_run_date(datetime.fromisoformat(now)) == date(2025, 11, day)
