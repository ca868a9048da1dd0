"""Maintenance operations on the processed table. Each is atomic and rewrites only the affected month partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streetledger.operators import history
from streetledger.operators.changes import compute_table_digest
from streetledger.operators.processing import open_days
from streetledger.schemas import CATEGORIES
from streetledger.sources import tables
from streetledger.sources.warehouse import Table, Warehouse, get_distinct_months


def bootstrap_history(warehouse: Warehouse, history_df: DataFrame) -> Table:
    """Initialize the processed table from existing history, unless the table exists or the history is empty."""
    processed = warehouse[tables.PROCESSED]
    return (
        processed
        if processed.exists() or history_df.isEmpty()
        else processed.replace(history_df)
    )


def back_up(warehouse: Warehouse, change_id: str | None = None) -> Table:
    """Back up the processed table. The previous backup remains valid until the new one is complete.

    ``change_id`` identifies the change the job is about to make and is stored with the backup's rows. If the
    backup already has that ID, the job is a retry, so the backup taken before its first attempt is kept.
    """
    backup = warehouse[tables.BACKUP]
    if change_id is not None and backup.note("before_change") == change_id:
        return backup
    return backup.follow(warehouse[tables.PROCESSED], before_change=change_id)


def restore(warehouse: Warehouse) -> Table:
    """Roll back the processed table to its last backup."""
    processed = warehouse[tables.PROCESSED]
    backup = warehouse[tables.BACKUP]
    if not backup.exists():
        raise FileNotFoundError(f"{warehouse.path} has no backup to restore")
    changed_months = backup.months_changed_in(processed)
    return processed.copy_months(changed_months, backup.read(changed_months))


def replace_tail(
    warehouse: Warehouse, recent: DataFrame, is_sorted: bool = False
) -> Table:
    """Overwrite history with the batch from the batch's earliest date onward. An empty batch is a no-op.

    Set ``is_sorted`` if the batch is read from a table sorted by creation date, to copy it without a shuffle.
    """
    processed = warehouse[tables.PROCESSED]
    cutoff = history.get_cutoff_date(recent)
    if cutoff is None:
        return processed
    cutoff_month = cutoff.replace(day=1)
    affected_months = {month for month in processed.months() if month >= cutoff_month}
    df = (
        processed.read({cutoff_month})
        .filter(history.is_before_cutoff(cutoff))
        .unionByName(recent)
    )
    return (
        processed.copy_months(affected_months, df)
        if is_sorted
        else processed.replace_months(affected_months, df)
    )


def refresh_open_days(warehouse: Warehouse, run_date: date) -> Table:
    """Recompute ``open_days`` for all open rows as of the run date. The weekly run only updates its own batch."""
    processed = warehouse[tables.PROCESSED]
    stale_months = get_distinct_months(
        processed.read().filter(~col("open_days").eqNullSafe(open_days(run_date)))
    )
    if not stale_months:
        return processed
    return processed.copy_months(
        stale_months,
        processed.read(stale_months).withColumn("open_days", open_days(run_date)),
    )


def apply_retention(warehouse: Warehouse, run_date: date, full_years: int = 2) -> Table:
    """Take a backup, then keep only rows created in the run year to date or the preceding ``full_years`` years."""
    retention_start = date(run_date.year - full_years, 1, 1)
    back_up(warehouse, f"keep {retention_start} to {run_date}")
    processed = warehouse[tables.PROCESSED]
    run_month = run_date.replace(day=1)
    affected_months = {
        month
        for month in processed.months()
        if not retention_start <= month < run_month
    }
    retained = processed.read({run_month}).filter(col("created_date") <= run_date)
    return processed.copy_months(affected_months, retained)


def recategorize(warehouse: Warehouse, categories: DataFrame) -> Table:
    """Take a backup, then apply a revised catalogue to the full history.

    Rows whose type is no longer in the catalogue are moved to the delisted table, preserving its existing rows.
    """
    back_up(
        warehouse,
        f"catalogue {compute_table_digest(categories.select(*CATEGORIES).distinct())}",
    )
    processed = warehouse[tables.PROCESSED]
    delisted = warehouse[tables.DELISTED_REQUESTS]
    history_df = processed.read()
    delisted.replace(
        delisted.read()
        .unionByName(history.filter_uncatalogued_types(history_df, categories))
        .distinct()
    )
    return processed.replace(history.recategorize(history_df, categories))
