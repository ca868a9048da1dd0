"""Publish the dashboard tables: the star schema with display names, the category bridge and the monthly summary."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from streetledger import schemas
from streetledger.functions.dates import month_start
from streetledger.functions.ordering import hash_prefixed_keys, nulls_last
from streetledger.operators import dimensions
from streetledger.operators.counting import request_stats
from streetledger.operators.joins import with_side
from streetledger.operators.skew import skew_join, with_group_aggregates
from streetledger.session import run_concurrently
from streetledger.sources import tables
from streetledger.sources.warehouse import TableSpec, Table, Warehouse

# Maps internal column names to the display names used by the dashboard.
DISPLAY_NAMES = {
    "sr_number": "SR Number",
    "sr_type": "SR Type",
    "status": "Status",
    "created_date": "Created Date",
    "completion_days": "Completion Time in Days",
    "closed_date": "Closed Date",
    "open_days": "Open SR Time in Days",
    "sr_category": "SR Category",
    "sr_subcategory": "SR Sub-Category",
    "street_address": "Street Address",
    "area_number": "Area Number",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "calendar_date": "Date",
    "month_number": "Month",
    "month_name": "Month Name",
    "year_number": "Year",
    "quarter_label": "Quarter",
    "week_start": "Week Start",
    "month_start": "Month Start",
    "quarter_start": "Quarter Start",
    "year_start": "Year Start",
    "side": "Side",
    "community_area": "Community Area",
    "population": "Population",
}


def _to_display_schema(schema: schemas.Schema) -> schemas.Schema:
    return {DISPLAY_NAMES[name]: data_type for name, data_type in schema.items()}


STAR_FACTS = TableSpec(
    "star_requests", _to_display_schema(schemas.PROCESSED), month_of="Created Date"
)
STAR_DATES = TableSpec("star_dates", _to_display_schema(schemas.DATE_DIMENSION))
STAR_AREAS = TableSpec("star_areas", _to_display_schema(schemas.AREA_DIMENSION))

_CATEGORY_PAIR_SCHEMA = schemas.select_fields(
    schemas.PROCESSED, "sr_category", "sr_subcategory"
)

UNIQUE_REQUESTS = TableSpec(
    "unique_requests",
    {
        name: data_type
        for name, data_type in schemas.PROCESSED.items()
        if name not in _CATEGORY_PAIR_SCHEMA
    },
)
CATEGORY_BRIDGE = TableSpec(
    "category_bridge",
    {
        "sr_number": "string",
        **_CATEGORY_PAIR_SCHEMA,
        "pair_count": "bigint",
        "weight": "double",
    },
)

MONTHLY_SUMMARY = TableSpec(
    "monthly_summary",
    {
        "month_start": "date",
        "side": "string",
        "sr_type": "string",
        "request_count": "bigint",
        "completed_count": "bigint",
        "avg_days": "double",
    },
    month_of="month_start",
)


def _publish(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> None:
    warehouse[spec].replace(df.withColumnsRenamed(DISPLAY_NAMES))


def _publish_date_dimension(warehouse: Warehouse, *dates: date | None) -> None:
    """Publish a date dimension from the earliest to the latest of ``dates``, ignoring None values."""
    non_null_dates = list(filter(None, dates))
    bounds = {
        "first_day": min(non_null_dates, default=None),
        "last_day": max(non_null_dates, default=None),
    }
    date_range = warehouse.spark.range(1, numPartitions=1).withColumns(
        {name: lit(bounds[name]).cast("date") for name in bounds}
    )
    _publish(warehouse, STAR_DATES, dimensions.build_calendar(date_range))


def _swap_star_tables(
    warehouse: Warehouse,
    publish_facts: Callable[[], object],
    new_bounds: Sequence[date | None],
    areas: DataFrame,
) -> None:
    """Replace the star tables. The date dimension spans both old and new dates meanwhile, to avoid orphaned facts."""
    old_bounds = warehouse[STAR_DATES].read().agg(F.min("Date"), F.max("Date")).first()
    run_concurrently(
        warehouse.spark,
        lambda: _publish_date_dimension(warehouse, *old_bounds, *new_bounds),
        lambda: _publish(warehouse, STAR_AREAS, areas),
    )
    publish_facts()
    if any(old_bounds):
        _publish_date_dimension(warehouse, *new_bounds)


def publish_star(
    warehouse: Warehouse, facts: DataFrame, areas: DataFrame, population: DataFrame
) -> None:
    """Overwrite the published date, area and fact tables."""
    bounds = dimensions.creation_date_range(facts).first()
    area_dim = dimensions.area_dimension(areas, population)
    _swap_star_tables(
        warehouse, lambda: _publish(warehouse, STAR_FACTS, facts), bounds, area_dim
    )


def update_star(warehouse: Warehouse) -> None:
    """Republish the changed month partitions of the processed table and rebuild both dimensions.

    The date dimension extends to the loaded batch's last date. Duplicate areas use the name that sorts first.
    """
    processed = warehouse[tables.PROCESSED]
    bounds = dimensions.creation_date_range(processed.read()).first()
    if any(bounds):
        bounds = *bounds, max(
            bounds.last_day,
            dimensions.creation_date_range(warehouse[tables.RAW].read()).first()[1]
            or date.min,
        )
    area_names = (
        warehouse[tables.AREAS]
        .read()
        .groupBy("area_numbe")
        .agg(F.min("community").alias("community"))
    )
    area_dim = dimensions.area_dimension(
        area_names, warehouse[tables.POPULATION].read()
    )
    _swap_star_tables(
        warehouse, lambda: warehouse[STAR_FACTS].follow(processed), bounds, area_dim
    )


def initialize_star(warehouse: Warehouse) -> None:
    """Publish the current processed table if the fact table does not exist yet."""
    if not warehouse[STAR_FACTS].exists():
        update_star(warehouse)


def read_star(warehouse: Warehouse) -> DataFrame:
    """Return the published facts joined to their dimensions, using the internal column names."""
    internal_names = {
        display_name: name for name, display_name in DISPLAY_NAMES.items()
    }
    facts, dates, areas = (
        warehouse[spec].read().withColumnsRenamed(internal_names)
        for spec in (STAR_FACTS, STAR_DATES, STAR_AREAS)
    )
    return dimensions.build_star_view(facts, dates, areas)


def publish_bridge(warehouse: Warehouse, facts: DataFrame) -> None:
    """Overwrite the unique requests table and the weighted request-to-category bridge table.

    Requests are deduplicated by keeping the row with the longest completion time. Each request's weights
    sum to 1, so totals by category reconcile with totals of unique requests.
    """
    completion_days = col("completion_days")
    slowest_row = F.min(
        struct(
            completion_days.isNull(),
            -completion_days,
            *nulls_last(UNIQUE_REQUESTS.schema)
        )
    )
    requests = (
        facts.groupBy(hash_prefixed_keys("sr_number"))
        .agg(slowest_row.alias("slowest"))
        .select("slowest.*")
    )
    category_pairs = facts.select("sr_number", *_CATEGORY_PAIR_SCHEMA).distinct()
    bridge = with_group_aggregates(
        category_pairs, "sr_number", "sr_subcategory", count("*").alias("pair_count")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[UNIQUE_REQUESTS].replace(requests),
        lambda: warehouse[CATEGORY_BRIDGE].replace(
            bridge.withColumn("weight", 1 / col("pair_count"))
        ),
    )


def read_bridge(warehouse: Warehouse) -> DataFrame:
    """Return the published bridge table joined to the unique requests."""
    bridge = warehouse[CATEGORY_BRIDGE].read()
    requests = warehouse[UNIQUE_REQUESTS].read()
    joined = skew_join(bridge, requests, ["sr_number"], by="sr_subcategory")
    return joined.select(*schemas.PROCESSED, "pair_count", "weight")


def summarise_months(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Aggregate request counts and completion time by month, side and request type."""
    enriched_facts = with_side(facts, population).withColumn(
        "month_start", month_start("created_date")
    )
    return request_stats(enriched_facts, "month_start", "side", "sr_type")


def update_monthly_summary(warehouse: Warehouse, population: DataFrame) -> Table:
    """Recompute the summary for the month partitions of the processed table rewritten since the last update.

    After a weekly run, these are the months from its cutoff onward. Other partitions are neither read nor written.
    """
    processed = warehouse[tables.PROCESSED]
    summary = warehouse[MONTHLY_SUMMARY]
    return summary.follow(processed, lambda facts: summarise_months(facts, population))
