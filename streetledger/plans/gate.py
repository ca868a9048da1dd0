"""Completeness gate for landed weekly runs: only runs with complete extracts may update history.

A run overwrites the entire tail of history, so a missing page would delete that page's requests from it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from streetledger.operators.skew import ensure_parallelism
from streetledger.plans import upkeep, weekly
from streetledger.quality.landing import incomplete_extracts
from streetledger.schemas import OPEN
from streetledger.sources import tables
from streetledger.sources.inputs import Inputs
from streetledger.sources.scratch import workspace
from streetledger.sources.warehouse import TableSpec, Table, Warehouse

_METRIC_COLUMNS = [
    "processed_rows",
    "backup_rows",
    "open_rows",
    "open_days_total",
    "added_requests",
    "removed_requests",
]

LEDGER = TableSpec(
    "run_ledger",
    {
        "run_date": "date",
        "missed_weeks": "int",
        "incomplete_extracts": "bigint",
        "is_published": "boolean",
        **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
    },
    order=("run_date",),
)
INCOMPLETE_EXTRACTS = TableSpec(
    "incomplete_extracts", {"run_date": "date", "extract_id": "bigint"}
)


def count_sundays_between(start: date, end: date) -> int:
    """Count the Sundays strictly between two dates."""
    return sum(
        (start + timedelta(days)).isoweekday() == 7
        for days in range(1, (end - start).days)
    )


def _run_metrics(warehouse: Warehouse, is_published: bool) -> DataFrame:
    """Return one row of metrics for the current tables. After a published run, the backup holds the previous state."""
    is_open = col("status") == OPEN
    processed = (
        warehouse[tables.PROCESSED]
        .read()
        .withColumns(
            {
                "processed_rows": lit(1),
                "open_rows": is_open.cast("int"),
                "open_days_total": when(is_open, col("open_days")),
            }
        )
    )
    backup = warehouse[tables.BACKUP].read().withColumn("backup_rows", lit(1))
    combined = processed.unionByName(backup, allowMissingColumns=True)
    totals = combined.groupBy(["sr_number"] * is_published).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS[:4])
    )
    change_flags = {
        "added_requests": (isnull("backup_rows") & is_published).cast("int"),
        "removed_requests": (isnull("processed_rows") & is_published).cast("int"),
    }
    return totals.withColumns(change_flags).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS)
    )


def _upsert_run_rows(table: Table, run_date: date, df: DataFrame) -> DataFrame:
    """Write a run's rows, replacing any from an earlier attempt, and return the stored rows."""
    other_runs = table.read().filter(col("run_date") != run_date)
    table.replace(other_runs.unionByName(df.withColumn("run_date", lit(run_date))))
    return table.read().filter(col("run_date") == run_date)


def process_pending_runs(
    warehouse: Warehouse, inputs: Inputs, start_date: date
) -> Table:
    """Process the landed runs after the last published one in date order, and return the ledger.

    A run with an incomplete extract updates only the ledger and the incomplete extracts table. It is
    retried on subsequent calls until it or a later run has been published.
    """
    ledger = warehouse[LEDGER]
    landed_pages = inputs.weekly_pages
    upkeep.bootstrap_history(warehouse, inputs.history_if_any)
    recorded_runs = dict(ledger.read().select("run_date", "is_published").collect())
    last_published = max(
        (day for day, is_published in recorded_runs.items() if is_published),
        default=date.min,
    )
    landed_dates = {
        day for (day,) in landed_pages.select("run_date").distinct().collect()
    }

    for run_date in sorted(day for day in landed_dates if day > last_published):
        pages = ensure_parallelism(
            landed_pages.filter(col("run_date") == run_date).drop("run_date"), "page_id"
        )
        with workspace() as checkpoint:
            incomplete_count = _upsert_run_rows(
                warehouse[INCOMPLETE_EXTRACTS],
                run_date,
                incomplete_extracts(pages, checkpoint),
            ).count()
        if not incomplete_count:
            weekly.from_pages(warehouse, inputs, pages, start_date, run_date).run()
        previous_run_date = max(
            (day for day in {*landed_dates, *recorded_runs} if day < run_date),
            default=run_date,
        )
        outcome = {
            "missed_weeks": lit(count_sundays_between(previous_run_date, run_date)),
            "incomplete_extracts": lit(incomplete_count),
            "is_published": lit(not incomplete_count),
        }
        _upsert_run_rows(
            ledger,
            run_date,
            _run_metrics(warehouse, not incomplete_count).withColumns(outcome),
        )
    return ledger
