"""Filter raw requests and derive their completion times and categories.

There are two rule sets. The live rules of the weekly run measure elapsed time and accept a single
coordinate. The older calendar rules of the full refresh count calendar days, require both coordinates
and title-case the address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, dayofweek

from streetledger.functions.dates import elapsed_seconds, seconds_to_days, weekday_name
from streetledger.functions.geo import has_any_coordinate, has_both_coordinates
from streetledger.functions.text import title_case_letters, title_case_words
from streetledger.operators.joins import broadcast_if_small
from streetledger.schemas import COMPLETED, OPEN, RAW, STAGED

# Complaints of this type are filed in bulk and lead to no work by the city.
EXCLUDED_TYPE = "Aircraft Noise Complaint"

_AFTER_DATES = list(RAW).index("closed_date") + 1
_UP_TO_DATES = list(RAW)[:_AFTER_DATES]
_DETAILS = list(RAW)[_AFTER_DATES:]


def is_open_or_completed() -> Column:
    """Check whether the source status is open or completed. 'Canceled' and 'Closed' represent no actual work."""
    return col("status").isin(OPEN, COMPLETED)


def is_matchable_request() -> Column:
    """Check whether a request is open or completed and has the type and coordinates required for matching."""
    return is_open_or_completed() & col("sr_type").isNotNull() & has_both_coordinates()


def _is_in_scope() -> Column:
    return is_open_or_completed() & (col("sr_type") != EXCLUDED_TYPE)


def passes_live_filters() -> Column:
    """Check whether a raw row passes the live filters that need no catalogue lookup."""
    return _is_in_scope() & has_any_coordinate()


def _apply_live_rules(raw: DataFrame) -> DataFrame:
    seconds = elapsed_seconds(col("created_date"), col("closed_date"))
    cleaned = raw.filter(passes_live_filters()).withColumns(
        {
            "completion_seconds": seconds,
            "completion_days": seconds_to_days(seconds),
            "created_day_of_week": weekday_name(dayofweek("created_date")),
            "street_name": title_case_words(col("street_name")),
            "street_type": title_case_words(col("street_type")),
        }
    )
    reordered = cleaned.select(
        *_UP_TO_DATES, "completion_seconds", *_DETAILS, "completion_days"
    )
    return reordered.withColumnRenamed("community_area", "area_number")


def _apply_calendar_rules(raw: DataFrame) -> DataFrame:
    date_cols = ["created_date", "last_modified_date", "closed_date"]
    address_cols = ["street_address", "street_name", "street_type"]
    cleaned = raw.filter(_is_in_scope() & has_both_coordinates()).withColumns(
        {
            **{name: col(name).cast("date") for name in date_cols},
            **{name: title_case_letters(col(name)) for name in address_cols},
            "completion_days": datediff("closed_date", "created_date").cast("bigint"),
            "created_day_of_week": weekday_name(col("created_day_of_week")),
        }
    )
    reordered = cleaned.select(*_UP_TO_DATES, "completion_days", *_DETAILS)
    return reordered.withColumnRenamed("community_area", "area_number")


def _filter_catalogued_types(requests: DataFrame, categories: DataFrame) -> DataFrame:
    return requests.join(broadcast_if_small(categories), "sr_type", "left_semi").select(
        requests.columns
    )


def clean(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean and filter requests using the live rules, keeping all detail columns."""
    return _filter_catalogued_types(_apply_live_rules(raw), categories)


def clean_calendar(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean and filter requests using the calendar rules, keeping all detail columns."""
    return _filter_catalogued_types(_apply_calendar_rules(raw), categories)


def stage(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Stage requests that have an area using the live rules, with one row per matching catalogue row."""
    with_area = _apply_live_rules(raw).filter(col("area_number").isNotNull())
    with_dates = with_area.withColumns(
        {name: col(name).cast("date") for name in ("created_date", "closed_date")}
    )
    return with_dates.join(broadcast_if_small(categories), "sr_type").select(*STAGED)


def stage_calendar(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Stage requests using the calendar rules, with one row per matching catalogue row that has no nulls."""
    joined = _apply_calendar_rules(raw).join(
        broadcast_if_small(categories.dropna()), "sr_type"
    )
    return joined.withColumn(
        "completion_days", col("completion_days").cast("double")
    ).select(*STAGED)
