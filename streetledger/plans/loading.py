"""Load landed pages and CSV files. Each load parses its input once, overwrites its table and quarantines bad input."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from streetledger.session import run_concurrently
from streetledger.sources import csv_lines, headers, tables
from streetledger.sources.pages import page_requests, parse_pages, unreadable_pages
from streetledger.sources.scratch import materialized
from streetledger.sources.warehouse import TableSpec, Table, Warehouse


def extract_batch(warehouse: Warehouse, pages: DataFrame, start_date: date) -> Table:
    """Write the requests from all parseable pages to the CSV batch and quarantine the remaining pages."""
    with materialized(parse_pages(pages, start_date)) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[tables.REJECTED_PAGES].replace(unreadable_pages(parsed)),
            lambda: warehouse[tables.BATCH_CSV].replace(page_requests(parsed)),
        )
    return warehouse[tables.BATCH_CSV]


def load_batch(warehouse: Warehouse) -> Table:
    """Load the CSV batch written by ``extract_batch`` into the raw table, dropping rows with a null ``sr_number``."""
    return warehouse[tables.RAW].replace(
        warehouse[tables.BATCH_CSV].read().dropna(subset="sr_number")
    )


def _load(
    warehouse: Warehouse, validated: DataFrame, target: TableSpec, quarantine: TableSpec
) -> Table:
    with materialized(
        validated.withColumn("line", when(isnotnull("reason"), col("line")))
    ) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[quarantine].replace(csv_lines.rejected_lines(parsed)),
            lambda: warehouse[target].replace(csv_lines.accepted_lines(parsed)),
        )
    return warehouse[target]


def load_requests(
    warehouse: Warehouse,
    lines: DataFrame,
    by_header: bool = False,
    target: TableSpec = tables.RAW,
) -> Table:
    """Load landed request files, mapping columns by position or by header. Header mode also stores each header."""
    if by_header:
        file_metadata = warehouse[tables.REQUEST_FILES].replace(
            headers.describe_files(lines)
        )
        validated = headers.check_lines_by_header(lines, file_metadata.read())
    else:
        validated = csv_lines.check_request_lines(lines)
    return _load(warehouse, validated, target, tables.REJECTED_REQUEST_LINES)


def load_categories(warehouse: Warehouse, lookup_lines: DataFrame) -> Table:
    """Load the manually maintained category file into the catalogue table."""
    validated = csv_lines.check_category_lines(lookup_lines)
    return _load(
        warehouse, validated, tables.CATEGORIES, tables.REJECTED_CATEGORY_LINES
    )


def load_areas(warehouse: Warehouse, lookup_lines: DataFrame) -> Table:
    """Load the manually maintained area file into the area lookup table."""
    return _load(
        warehouse,
        csv_lines.check_area_lines(lookup_lines),
        tables.AREAS,
        tables.REJECTED_AREA_LINES,
    )
