from datetime import date

import pytest

from streetledger.plans import upkeep, weekly
from streetledger.quality.processed import changes_since_backup
from streetledger.schemas import CATEGORIES, PROCESSED
from streetledger.sources import tables
from tests.support.comparing import assert_same_rows
from tests.support.rows import BRANCH_TYPE, LAMP_TYPE, fact, make_catalogue_entry

RUN_DATE = date(2025, 3, 16)


@pytest.fixture
def facts(frame):
    return lambda **created_dates: frame(
        PROCESSED,
        *(fact(sr_number, created_date=day) for sr_number, day in created_dates.items())
    )


@pytest.fixture
def history(warehouse, facts):
    history_df = facts(
        ancient="2022-12-31",
        old="2023-01-01",
        eve="2025-02-09",
        cutoff="2025-02-10",
        future="2025-03-17",
    )
    upkeep.bootstrap_history(warehouse, history_df)
    return history_df


def read_sr_numbers(table) -> list[str]:
    return [row.sr_number for row in table.read().orderBy("created_date").collect()]


def test_bootstrap_loads_only_first_non_empty_history(warehouse, facts):
    for history_df in (facts(), facts(first="2024-01-01"), facts(second="2024-01-02")):
        processed = upkeep.bootstrap_history(warehouse, history_df)
    assert read_sr_numbers(processed) == ["first"]


def test_replace_tail_overwrites_from_batch_start_and_preserves_earlier_partitions(
    warehouse, history, facts
):
    earlier_partitions = warehouse[tables.PROCESSED].paths()[:2]
    processed = upkeep.replace_tail(warehouse, facts(new="2025-02-10"))
    assert read_sr_numbers(processed) == ["ancient", "old", "eve", "new"]
    assert processed.paths()[:2] == earlier_partitions


def test_empty_batch_leaves_history_unchanged(warehouse, history, facts):
    assert_same_rows(upkeep.replace_tail(warehouse, facts()).read(), history)


def test_merge_without_history_loads_batch_and_creates_empty_backup(warehouse, facts):
    assert read_sr_numbers(
        weekly.merge_batch(warehouse, facts(new="2025-02-10"), RUN_DATE)
    ) == ["new"]
    assert read_sr_numbers(upkeep.restore(warehouse)) == []


def test_merge_rerun_preserves_original_backup(warehouse, history, facts):
    for _ in range(2):
        weekly.merge_batch(warehouse, facts(new="2025-02-10"), RUN_DATE)
    changes_df = changes_since_backup(warehouse).select("sr_number", "change_kind")
    assert_same_rows(
        changes_df, [("new", "added"), ("cutoff", "removed"), ("future", "removed")]
    )
    assert_same_rows(upkeep.restore(warehouse).read(), history)


def test_merge_rerun_preserves_backup_after_intervening_job(warehouse, history, facts):
    weekly.merge_batch(warehouse, facts(new="2025-02-10"), RUN_DATE)
    upkeep.refresh_open_days(warehouse, RUN_DATE)
    weekly.merge_batch(warehouse, facts(new="2025-02-10"), RUN_DATE)
    assert_same_rows(upkeep.restore(warehouse).read(), history)


def test_incremental_backup_copies_only_changed_partitions(warehouse, history, facts):
    processed = weekly.merge_batch(warehouse, facts(new="2025-02-10"), RUN_DATE)
    backup = upkeep.back_up(warehouse)
    assert_same_rows(backup.read(), processed.read())
    assert_same_rows(backup.read_added().select("sr_number"), [("eve",), ("new",)])
    assert not set(backup.read().inputFiles()) & set(processed.read().inputFiles())


def test_restore_raises_without_backup(warehouse, history):
    with pytest.raises(FileNotFoundError):
        upkeep.restore(warehouse)


def test_retention_keeps_two_full_years_through_run_date_and_is_reversible(
    warehouse, history
):
    for _ in range(2):
        assert read_sr_numbers(upkeep.apply_retention(warehouse, RUN_DATE)) == [
            "old",
            "eve",
            "cutoff",
        ]
    assert_same_rows(upkeep.restore(warehouse).read(), history)


def test_refresh_open_days_rewrites_only_stale_partitions(warehouse, frame):
    completed_row = fact("done", status="Completed", created_date="2025-01-01")
    upkeep.bootstrap_history(
        warehouse,
        frame(
            PROCESSED,
            completed_row,
            fact("waiting", created_date="2025-03-06", open_days=1),
        ),
    )
    processed = upkeep.refresh_open_days(warehouse, RUN_DATE)
    assert_same_rows(
        processed.read_added().select("sr_number", "open_days"), [("waiting", 10)]
    )
    refreshed_paths = processed.paths()
    assert upkeep.refresh_open_days(warehouse, RUN_DATE).paths() == refreshed_paths


def test_recategorize_updates_history_and_quarantines_delisted_types(
    warehouse, frame, despite_crashes
):
    history_df = frame(
        PROCESSED,
        fact("lamp"),
        fact("lamp", sr_category="Safety"),
        fact("branch", sr_type=BRANCH_TYPE),
    )
    upkeep.bootstrap_history(warehouse, history_df)
    catalogue_df = frame(
        CATEGORIES,
        make_catalogue_entry(LAMP_TYPE, "Light"),
        make_catalogue_entry(LAMP_TYPE, "Light"),
        make_catalogue_entry(LAMP_TYPE, None),
    )
    processed = despite_crashes(lambda: upkeep.recategorize(warehouse, catalogue_df))
    assert_same_rows(
        processed.read().select("sr_number", "sr_category"),
        [("lamp", "Light"), ("lamp", None)],
    )
    assert read_sr_numbers(warehouse[tables.DELISTED_REQUESTS]) == ["branch"]
    assert_same_rows(warehouse[tables.BACKUP].read(), history_df)
