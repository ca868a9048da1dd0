"""Streaming ingestion into the raw and processed tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetledger import schemas
from streetledger.operators.cleaning import stage
from streetledger.operators.processing import keep_slowest, with_open_days
from streetledger.sources import tables
from streetledger.sources.pages import page_requests, parse_pages, unreadable_pages
from streetledger.sources.warehouse import TableSpec, Warehouse
from streetledger.streaming.running import (
    append_idempotent,
    deduplicate_stream,
    start_stream,
)

LIVE_RAW = TableSpec("live_requests_raw", schemas.RAW, month_of="created_date")
LIVE_REJECTED_PAGES = replace(tables.REJECTED_PAGES, name="live_rejected_pages")
LIVE_PROCESSED = TableSpec(
    "live_requests_processed",
    schemas.PROCESSED_WITHOUT_OPEN_DAYS,
    month_of="created_date",
    fold=keep_slowest,
)


def ingest_pages(
    warehouse: Warehouse,
    pages_df: DataFrame,
    start_date: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Append records from incoming pages to the raw table, deduplicating refetched records."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            warehouse[LIVE_REJECTED_PAGES], unreadable_pages(batch_df), batch_id
        )
        append_idempotent(warehouse[LIVE_RAW], page_requests(batch_df), batch_id)

    deduplicated_df = deduplicate_stream(parse_pages(pages_df, start_date))
    return start_stream(
        deduplicated_df, warehouse, "ingest_pages", write_batch, interval
    )


def process_requests(
    warehouse: Warehouse,
    raw_df: DataFrame,
    categories_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the slowest request so far for each group in a micro-batch.

    A group's slowest appended row is also its slowest overall, so arrival order and duplicates don't affect the result.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(warehouse[LIVE_PROCESSED], batch_df, batch_id)

    return start_stream(
        keep_slowest(stage(raw_df, categories_df)),
        warehouse,
        "process_requests",
        write_batch,
        interval,
    )


def read_processed(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Read the output of ``process_requests``, computing the age of open requests as of the run date."""
    return with_open_days(warehouse[LIVE_PROCESSED].read(), run_date)
