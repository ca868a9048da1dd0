"""Streaming jobs exposed as named queries.

Each processes all available files in ``data_dir`` and returns its output table. Called again with the same
``output_dir``, it resumes from its checkpoint and reads only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.defaults import RUN_DATE, START_DATE
from streetledger.sources.inputs import PAGES, UPDATES, Inputs
from streetledger.sources.tables import RAW
from streetledger.sources.warehouse import Warehouse
from streetledger.streaming import (
    bursts,
    ingest,
    intake,
    reopenings,
    status_board,
    surges,
)


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = START_DATE,
) -> DataFrame:
    """Ingest pages into the raw table as they land, deduplicating records and quarantining unreadable pages."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ingest.ingest_pages(warehouse, inputs.stream(PAGES), start_date).awaitTermination()
    return warehouse[ingest.LIVE_RAW].read()


def stream_process_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Maintain the processed table, replacing a group's request when a slower one arrives."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ingest.process_requests(
        warehouse, inputs.stream(RAW), inputs.categories
    ).awaitTermination()
    return ingest.read_processed(warehouse, run_date)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of distinct requests by side and category."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    intake.count_daily_intake(
        warehouse, inputs.stream(RAW), inputs.categories, inputs.population
    ).awaitTermination()
    return warehouse[intake.DAILY_INTAKE].read()


def stream_status_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain request counts by department and current status as updates arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    status_board.start_status_board_stream(
        warehouse, inputs.stream(RAW), inputs.stream(UPDATES)
    ).awaitTermination()
    return warehouse[status_board.STATUS_BOARD].read()


def stream_report_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect three or more people reporting the same issue at one place in quick succession."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    bursts.start_burst_detection(warehouse, inputs.stream(RAW)).awaitTermination()
    return bursts.read_bursts(warehouse)


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a request type reaches ten times its historical daily rate in a side."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    surges.start_surge_detection(
        warehouse, inputs.stream(RAW), inputs.history, inputs.population
    ).awaitTermination()
    return warehouse[surges.ALERTS].read()


def stream_reopened_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect requests that are reopened after completion, and match each with its next completion."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reopenings.start_reopening_detection(
        warehouse, inputs.stream(RAW), inputs.stream(UPDATES)
    ).awaitTermination()
    return reopenings.read_reopenings(warehouse)
