"""Build the date and area dimensions for both rule sets and join them to the fact table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    explode,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    when,
    year,
)

from streetledger.functions.dates import (
    monday_week_start,
    month_start,
    sunday_week_start,
)
from streetledger.functions.text import title_case_letters, title_case_words
from streetledger.operators.joins import broadcast_if_small
from streetledger.schemas import AREA_DIMENSION, PROCESSED


def creation_date_range(requests: DataFrame) -> DataFrame:
    """Return the creation date range as one row of ``first_day`` and ``last_day``, both null for an empty table."""
    return requests.agg(
        F.min("created_date").cast("date").alias("first_day"),
        F.max("created_date").cast("date").alias("last_day"),
    )


def build_calendar(
    date_range: DataFrame,
    month_pattern: str = "MMM",
    week_start: Callable[[Column], Column] = monday_week_start,
) -> DataFrame:
    """Return one row of calendar attributes per day in the range, or no rows if it is reversed or has a null bound."""
    days = when(col("first_day") <= col("last_day"), sequence("first_day", "last_day"))
    day = col("calendar_date")
    return date_range.select(explode(days).alias("calendar_date")).withColumns(
        {
            "month_number": month(day),
            "month_name": date_format(day, month_pattern),
            "year_number": year(day),
            "quarter_label": concat(lit("Q"), quarter(day)),
            "week_start": week_start(day),
            "month_start": month_start(day),
            "quarter_start": trunc(day, "quarter"),
            "year_start": trunc(day, "year"),
        }
    )


def date_dimension(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Build the date dimension using the live rules.

    It runs from the first date in history (or in the batch, if history is empty) to the last date in the batch.
    """
    history_start = creation_date_range(history).select("first_day").scalar()
    return build_calendar(
        creation_date_range(raw).withColumn(
            "first_day", coalesce(history_start, "first_day")
        )
    )


def build_date_dimension_calendar(raw: DataFrame) -> DataFrame:
    """Build the batch's date dimension using the calendar rules: full month names and weeks starting on Sunday."""
    return build_calendar(creation_date_range(raw), "MMMM", sunday_week_start)


def _select_area_names(
    areas: DataFrame, title_case: Callable[[Column], Column]
) -> DataFrame:
    name = title_case(col("community"))
    return areas.select(
        col("area_numbe").alias("area_number"), name.alias("community_area")
    )


def area_dimension(areas: DataFrame, population: DataFrame) -> DataFrame:
    """Build the area dimension using the live rules: side, name and population for areas present in both tables."""
    area_names = _select_area_names(areas, title_case_words)
    return area_names.join(broadcast_if_small(population), "area_number").select(
        *AREA_DIMENSION
    )


def build_area_dimension_calendar(areas: DataFrame, population: DataFrame) -> DataFrame:
    """Build the area dimension using the calendar rules: all areas, with null side and population if unmatched."""
    joined = _select_area_names(areas, title_case_letters).join(
        broadcast_if_small(population), "area_number", "left"
    )
    return joined.select("area_number", "community_area", "population", "side")


def build_star_view(facts: DataFrame, dates: DataFrame, areas: DataFrame) -> DataFrame:
    """Left-join the facts to the area dimension and, by creation date, to the date dimension."""
    creation_dates = dates.withColumnRenamed("calendar_date", "created_date")
    with_area = facts.join(broadcast_if_small(areas), "area_number", "left")
    return with_area.join(
        broadcast_if_small(creation_dates), "created_date", "left"
    ).select(
        *PROCESSED,
        *["side", "community_area", "population"],
        *["year_number", "quarter_label", "month_name", "week_start", "month_start"],
    )
