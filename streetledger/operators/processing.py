"""Deduplicate staged requests into processed rows.

When several people report the same issue, the city closes the duplicates immediately, so counting them would
understate completion times. For each location, day and category, only one open request and the slowest
completed request are kept.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from streetledger.functions.dates import elapsed_seconds, seconds_to_days
from streetledger.functions.ordering import nulls_last
from streetledger.operators.cleaning import stage, stage_calendar
from streetledger.schemas import PROCESSED_WITHOUT_OPEN_DAYS, COMPLETED, OPEN, PROCESSED

# The columns that identify a processed row.
DEDUP_KEYS = [
    "latitude",
    "longitude",
    "created_date",
    "sr_category",
    "sr_subcategory",
    "sr_type",
    "status",
]

# The request type determines the categories, so these columns alone define the same deduplication groups.
DEDUP_KEYS_WITHOUT_CATEGORY = [
    "latitude",
    "longitude",
    "created_date",
    "sr_type",
    "status",
]


def derived_status(completion: Column) -> Column:
    """Return 'Open' if ``completion`` is null, otherwise 'Completed'. The source status often disagrees."""
    return when(completion.isNull(), OPEN).otherwise(COMPLETED)


def derived_closing_day(created_date: Column, completion_days: Column) -> Column:
    """Return the creation date plus the completion time in whole days, rounding half away from zero."""
    return date_add(created_date, F.round(completion_days).cast("int"))


def open_days(run_date: date) -> Column:
    """Return the age in days of an open request as of the run date, or null for any other status."""
    return when(
        col("status") == OPEN, datediff(lit(run_date), "created_date").cast("bigint")
    )


def with_open_days(df: DataFrame, run_date: date) -> DataFrame:
    """Add ``open_days`` as of the run date and select the processed columns."""
    return df.withColumn("open_days", open_days(run_date)).select(*PROCESSED)


def to_dedup_candidates(raw: DataFrame) -> DataFrame:
    """Derive the ``DEDUP_KEYS_WITHOUT_CATEGORY`` columns and ``completion_days`` for raw rows, as processing does."""
    completion_days = seconds_to_days(
        elapsed_seconds(col("created_date"), col("closed_date"))
    )
    created_date = col("created_date").cast("date")
    return raw.withColumns(
        {
            "completion_days": completion_days,
            "created_date": created_date,
            "status": derived_status(completion_days),
        }
    )


def group_by_dedup_keys(staged: DataFrame) -> GroupedData:
    """Derive the status of staged rows and group them by ``DEDUP_KEYS``."""
    return staged.withColumn("status", derived_status(col("completion_days"))).groupBy(
        DEDUP_KEYS
    )


def slowest_first_sort_key(*extra_columns: Column | str) -> Column:
    """Return a struct that sorts by longest completion time, then by lowest request number."""
    return struct(-col("completion_days"), "sr_number", *extra_columns)


def _slowest_request() -> Column:
    return F.min(
        slowest_first_sort_key(
            *nulls_last(["area_number", "street_address"]), "completion_days"
        )
    )


def _first_non_null(name: str) -> Column:
    """Return an aggregate for a column's first non-null value among open rows, ordered by request number."""
    return F.min(
        when(isnull("completion_days") & isnotnull(name), struct("sr_number", name))
    )[name]


def _with_closing_day(df: DataFrame) -> DataFrame:
    closed_date = derived_closing_day(col("created_date"), col("completion_days"))
    return df.withColumn("closed_date", closed_date).select(
        *PROCESSED_WITHOUT_OPEN_DAYS
    )


def keep_slowest(staged: DataFrame) -> DataFrame:
    """Keep the slowest request in each deduplication group and derive its closing date.

    Ties are broken by the lowest request number, area and address. The output is also valid input, so earlier
    results can be deduplicated together with later ones.
    """
    return _with_closing_day(
        group_by_dedup_keys(staged)
        .agg(_slowest_request().alias("kept"))
        .select(*DEDUP_KEYS, "kept.*")
    )


def deduplicate_requests(staged: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate with ``keep_slowest`` and add ``open_days`` as of the run date."""
    return with_open_days(keep_slowest(staged), run_date)


def deduplicate_requests_calendar(staged: DataFrame, run_date: date) -> DataFrame:
    """Like ``deduplicate_requests``, but fill an open request's missing address or area from its duplicates."""
    fill_columns = ["street_address", "area_number"]
    fill_values = struct(
        *(_first_non_null(name).alias(name) for name in fill_columns)
    ).alias("known")
    deduplicated = (
        group_by_dedup_keys(staged)
        .agg(_slowest_request().alias("kept"), fill_values)
        .select(*DEDUP_KEYS, "kept.*", "known")
    )
    filled = deduplicated.withColumns(
        {name: coalesce(f"known.{name}", name) for name in fill_columns}
    )
    return with_open_days(_with_closing_day(filled), run_date)


def process(raw: DataFrame, categories: DataFrame, run_date: date) -> DataFrame:
    """Stage and deduplicate a raw batch using the live rules."""
    return deduplicate_requests(stage(raw, categories), run_date)


def process_without_addresses(
    raw: DataFrame, categories: DataFrame, run_date: date
) -> DataFrame:
    """Run ``process`` without reading or shuffling ``street_address``, the widest column.

    The address is the last tie-breaker, so nulling it does not affect any other column.
    """
    return process(
        raw.withColumn("street_address", lit(None).cast("string")), categories, run_date
    )


def process_calendar(
    raw: DataFrame, categories: DataFrame, run_date: date
) -> DataFrame:
    """Stage and deduplicate a raw batch using the calendar rules."""
    return deduplicate_requests_calendar(stage_calendar(raw, categories), run_date)
