"""Full refresh: rebuild every table from the raw batch alone, using the older calendar rules."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from streetledger import schemas
from streetledger.operators import dimensions, processing
from streetledger.plans import upkeep
from streetledger.sources import tables
from streetledger.sources.warehouse import Table, Warehouse

AREA_DIMENSION = replace(
    tables.AREA_DIMENSION,
    schema=schemas.select_fields(
        schemas.AREA_DIMENSION, "area_number", "community_area", "population", "side"
    ),
    order=("area_number",),
)


def refresh_dates(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Overwrite the date dimension with a calendar built from the batch's dates."""
    return warehouse[tables.DATE_DIMENSION].replace(
        dimensions.build_date_dimension_calendar(raw)
    )


def refresh_areas(
    warehouse: Warehouse, areas: DataFrame, population: DataFrame
) -> Table:
    """Overwrite the area dimension, keeping areas that have no ``side``."""
    return warehouse[AREA_DIMENSION].replace(
        dimensions.build_area_dimension_calendar(areas, population)
    )


def refresh_requests(
    warehouse: Warehouse, raw: DataFrame, categories: DataFrame, run_date: date
) -> Table:
    """Back up the processed table if it exists, then overwrite it and the date dimension."""
    processed = warehouse[tables.PROCESSED]
    if processed.exists():
        upkeep.back_up(warehouse, f"full refresh {run_date}")
    refresh_dates(warehouse, raw)
    return processed.replace(processing.process_calendar(raw, categories, run_date))
