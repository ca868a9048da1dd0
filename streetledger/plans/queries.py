"""Batch jobs exposed as named queries.

Each job reads its inputs from ``data_dir``, writes its tables to the warehouse directory ``output_dir`` (a
temporary directory by default) and returns its main table, read back from the warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streetledger.defaults import (
    LAST_DELIVERY_DATE,
    NEW_YEAR_RUN_DATE,
    RUN_DATE,
    START_DATE,
)
from streetledger.operators import cleaning, dimensions, periods, processing
from streetledger.plans import (
    current_state,
    full_refresh,
    gate,
    incremental,
    loading,
    publishing,
    upkeep,
    weekly,
)
from streetledger.sources import csv_lines, tables
from streetledger.sources.inputs import Inputs
from streetledger.sources.warehouse import Warehouse


def _init_warehouse_with_history(inputs: Inputs, output_dir: str | None) -> Warehouse:
    warehouse = Warehouse(inputs.spark, output_dir)
    upkeep.bootstrap_history(warehouse, inputs.history_if_any)
    return warehouse


def extract_pages_to_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = START_DATE,
) -> DataFrame:
    """Convert landed pages to the CSV batch, quarantining unreadable pages."""
    return loading.extract_batch(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).pages, start_date
    ).read()


def load_request_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load the landed request files into the typed raw table, quarantining invalid lines."""
    return loading.load_requests(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).request_lines, by_header
    ).read()


def ingest_files_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load request files with reordered, added or missing columns into one table that records each row's source."""
    warehouse = Warehouse(spark, output_dir)
    lines = Inputs(spark, data_dir).request_lines
    return loading.load_requests(
        warehouse, lines, by_header=True, target=tables.SOURCED_REQUESTS
    ).read()


def quarantine_csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the request lines that fail validation, with the rejection reason and the offending column."""
    rejects = csv_lines.rejected_lines(
        csv_lines.check_request_lines(Inputs(spark, data_dir).request_lines)
    )
    return (
        Warehouse(spark, output_dir)[tables.REJECTED_REQUEST_LINES]
        .replace(rejects)
        .read()
    )


def load_category_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the manually maintained category file, quarantining invalid lines."""
    return loading.load_categories(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).lookup_lines
    ).read()


def load_area_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the manually maintained area file, mapping columns by header and quarantining invalid lines."""
    return loading.load_areas(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).lookup_lines
    ).read()


def stage_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the raw batch, compute completion times and join categories."""
    inputs = Inputs(spark, data_dir)
    return (
        Warehouse(spark, output_dir)[tables.STAGED]
        .replace(cleaning.stage(inputs.raw, inputs.categories))
        .read()
    )


def process_recent_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Deduplicate the batch's requests and derive their closed dates and open days."""
    inputs = Inputs(spark, data_dir)
    recent = processing.process(inputs.raw, inputs.categories, run_date)
    return Warehouse(spark, output_dir)[tables.RECENT].replace(recent).read()


def build_date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the earliest date in history to the latest date in the batch."""
    inputs = Inputs(spark, data_dir)
    dates = dimensions.date_dimension(inputs.history_if_any, inputs.raw)
    return Warehouse(spark, output_dir)[tables.DATE_DIMENSION].replace(dates).read()


def build_area_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the area dimension with each area's side, name and population."""
    inputs = Inputs(spark, data_dir)
    areas = dimensions.area_dimension(inputs.areas, inputs.population)
    return Warehouse(spark, output_dir)[tables.AREA_DIMENSION].replace(areas).read()


def backup_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the processed table so that the next change can be rolled back."""
    return upkeep.back_up(
        _init_warehouse_with_history(Inputs(spark, data_dir), output_dir)
    ).read()


def replace_history_tail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Back up history, then overwrite it with the processed batch from the batch's earliest date onward."""
    inputs = Inputs(spark, data_dir)
    recent = processing.process(inputs.raw, inputs.categories, run_date)
    return weekly.merge_batch(
        _init_warehouse_with_history(inputs, output_dir), recent, run_date
    ).read()


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = START_DATE,
    run_date: date = RUN_DATE,
    require_complete: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Run the weekly pipeline end to end, from landed pages and lookup files to the updated processed table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    weekly_run = weekly.from_pages(
        warehouse, inputs, inputs.pages, start_date, run_date, require_complete, publish
    )
    return weekly_run.run().read()


def weekly_refresh_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    by_header: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Run the weekly pipeline on a batch of landed CSV files, or resume an interrupted run."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return weekly.from_csv(warehouse, inputs, run_date, by_header, publish).run().read()


def refresh_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = RUN_DATE,
) -> DataFrame:
    """Refresh the dashboard tables from landed CSV files, republishing only the changed month partitions.

    If ``run_date`` is None, open days are computed as of today.
    """
    warehouse = Warehouse(spark, output_dir)
    weekly.from_csv(
        warehouse, Inputs(spark, data_dir), run_date or date.today(), publish=True
    ).run()
    return publishing.read_star(warehouse)


def gate_weekly_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = START_DATE,
) -> DataFrame:
    """Publish the landed weekly runs with complete extracts, block the rest, and record each outcome in a ledger."""
    return gate.process_pending_runs(
        Warehouse(spark, output_dir), Inputs(spark, data_dir), start_date
    ).read()


def resume_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Simulate failure recovery: interrupt and resume a CSV run twice, then return the backup and processed tables.

    The first interruption is after staging. The second is the worst case: the processed table has been
    overwritten but the step is not yet checkpointed. Each restart relies only on persisted state.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def create_run() -> weekly.WeeklyRun:
        return weekly.from_csv_and_catalogue(
            Warehouse(spark, warehouse.path), inputs, run_date
        )

    create_run().run(until="back_up_and_stage")
    second_attempt = create_run()
    second_attempt.run(until="process")
    second_attempt.steps["replace_tail"]()
    processed = create_run().run().read()
    backup = warehouse[tables.BACKUP].read()
    return backup.select(lit("backup").alias("table_name"), "*").union(
        processed.select(lit("processed"), "*")
    )


def full_refresh_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the entire processed table and its date dimension using the calendar rules."""
    inputs = Inputs(spark, data_dir)
    return full_refresh.refresh_requests(
        Warehouse(spark, output_dir), inputs.raw, inputs.categories, run_date
    ).read()


def full_refresh_date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension for the raw table's dates, with full month names and weeks starting on Sunday."""
    return full_refresh.refresh_dates(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).raw
    ).read()


def full_refresh_area_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the area dimension with every area in the lookup, including those without a side."""
    inputs = Inputs(spark, data_dir)
    return full_refresh.refresh_areas(
        Warehouse(spark, output_dir), inputs.areas, inputs.population
    ).read()


def refresh_open_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Recompute ``open_days`` as of the run date for all open requests in history."""
    return upkeep.refresh_open_days(
        _init_warehouse_with_history(Inputs(spark, data_dir), output_dir), run_date
    ).read()


def expire_old_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = NEW_YEAR_RUN_DATE,
) -> DataFrame:
    """Apply retention to the processed table, keeping the run year to date and the two preceding full years."""
    return upkeep.apply_retention(
        _init_warehouse_with_history(Inputs(spark, data_dir), output_dir), run_date
    ).read()


def recategorize_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the revised category file and apply it to the full history."""
    inputs = Inputs(spark, data_dir)
    warehouse = _init_warehouse_with_history(inputs, output_dir)
    return upkeep.recategorize(
        warehouse, loading.load_categories(warehouse, inputs.lookup_lines).read()
    ).read()


def upsert_request_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, fold: bool = True
) -> DataFrame:
    """Upsert the weekly deliveries into the current-state request table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    current_state.start(warehouse, inputs.raw)
    current_state.apply_deliveries(warehouse, inputs.updates)
    if fold:
        current_state.fold(warehouse)
    return current_state.read(warehouse)


def merge_updates_into_processed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = LAST_DELIVERY_DATE,
    into_history: bool = False,
) -> DataFrame:
    """Process the batch once, then incrementally update the result using only the changed requests."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    incremental.start(warehouse, inputs.raw, inputs.categories)
    incremental.merge_updates(warehouse, inputs.updates, inputs.categories)
    if into_history:
        weekly.merge_batch(
            _init_warehouse_with_history(inputs, warehouse.path),
            incremental.read(warehouse, run_date),
            run_date,
        )
    return incremental.read(warehouse, run_date)


def build_request_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the version history (SCD Type 2) of each request's status, type and area, with validity intervals."""
    versions = periods.version_history(Inputs(spark, data_dir).versions)
    return (
        Warehouse(spark, output_dir)[tables.REQUEST_VERSIONS].replace(versions).read()
    )


def publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact, date and area tables for the dashboard, and return their joined view."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    publishing.publish_star(warehouse, inputs.history, inputs.areas, inputs.population)
    return publishing.read_star(warehouse)


def build_category_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split history into one fact row per request and a weighted category bridge table, and return their join."""
    warehouse = Warehouse(spark, output_dir)
    publishing.publish_bridge(warehouse, Inputs(spark, data_dir).history)
    return publishing.read_bridge(warehouse)


def maintain_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the monthly summary, merge the batch into history, then recompute only the changed months."""
    inputs = Inputs(spark, data_dir)
    warehouse = _init_warehouse_with_history(inputs, output_dir)
    publishing.update_monthly_summary(warehouse, inputs.population)
    weekly.merge_batch(
        warehouse, processing.process(inputs.raw, inputs.categories, run_date), run_date
    )
    return publishing.update_monthly_summary(warehouse, inputs.population).read()
