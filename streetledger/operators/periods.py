"""Validity periods of request states (SCD Type 2).

Nearly all requests have few versions and are sorted in a single window. Requests with very many versions are
partitioned by hour, sorted separately, and then merged using one summary row per hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from streetledger.functions.dates import hour_index
from streetledger.functions.ordering import nulls_last
from streetledger.operators.cleaning import is_open_or_completed
from streetledger.operators.skew import find_hot_keys
from streetledger.schemas import OPEN

TRACKED_COLUMNS = ["status", "sr_type", "community_area"]

_HOUR_KEYS = ["sr_number", "hour"]


def _periods_within(observations: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Compute periods independently within each window partition. All windows share one sort."""
    window = Window.partitionBy("key_hash", *partition_keys).orderBy(
        "valid_from", "state"
    )
    hashed = observations.withColumn("key_hash", xxhash64(*partition_keys))
    is_first_at_timestamp = ~col("valid_from").eqNullSafe(
        lag("valid_from").over(window)
    )
    states = hashed.withColumn("counts", is_first_at_timestamp).filter("counts")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = states.withColumns(
        {
            "is_repeat": col("state").eqNullSafe(lag("state").over(window)),
            "previously_seen": lag("valid_from").over(window),
            "last_seen": F.max("valid_from").over(unbounded_window),
        }
    )
    return flagged.filter(~col("is_repeat")).withColumns(
        {
            "version_no": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def _hourly_carryover(hourly_periods: DataFrame) -> DataFrame:
    """Compute the values needed to merge a request's periods across hour boundaries.

    For each hour, these are whether its first period ``continues`` the previous one, the offset (``shift``)
    of its version numbers, the last observation before it and the first change after it.
    """
    hourly_summary = hourly_periods.groupBy(_HOUR_KEYS).agg(
        min_by(struct("state", "valid_from", "valid_to"), "valid_from").alias(
            "opening"
        ),
        max_by(struct("state", "last_seen"), "valid_from").alias("closing"),
        count("*").alias("pieces"),
    )
    window = Window.partitionBy("sr_number").orderBy("hour")
    later_hours = (
        Window.partitionBy("sr_number")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    first_change = when(is_continuation, col("opening.valid_to")).otherwise(
        col("opening.valid_from")
    )
    cumulative_changes = F.sum(col("pieces") - is_continuation.cast("int")).over(window)
    is_unchanged = col("opening.state").eqNullSafe(lag("closing.state").over(window))
    return hourly_summary.withColumn("continues", is_unchanged).select(
        *_HOUR_KEYS,
        is_continuation,
        (cumulative_changes - col("pieces")).alias("shift"),
        lag("closing.last_seen").over(window).alias("seen_in_earlier_hour"),
        F.min(first_change).over(later_hours).alias("change_in_later_hour"),
    )


def _periods_by_hour(observations: DataFrame) -> DataFrame:
    states = observations.groupBy("valid_from", "sr_number").agg(
        F.min("state").alias("state")
    )
    hourly_periods = _periods_within(
        states.withColumn("hour", hour_index(col("valid_from"))), _HOUR_KEYS
    )
    changes = hourly_periods.join(_hourly_carryover(hourly_periods), _HOUR_KEYS).filter(
        ~col("continues") | (col("version_no") > 1)
    )
    return changes.withColumns(
        {
            "version_no": (col("version_no") + col("shift")).cast("int"),
            "previously_seen": coalesce("previously_seen", "seen_in_earlier_hour"),
            "valid_to": coalesce("valid_to", "change_in_later_hour"),
        }
    )


def state_periods(observations: DataFrame) -> DataFrame:
    """Return one row per change of a request's ``state``, based on ``last_modified_date``, not arrival order.

    If several states share a timestamp, the smallest is used. ``version_no`` numbers a request's periods,
    ``valid_from`` and ``valid_to`` bound them, and ``previously_seen`` is the last time the previous
    state was observed.
    """
    events = observations.withColumnRenamed("last_modified_date", "valid_from").dropna(
        subset="valid_from"
    )
    columns = [
        "sr_number",
        "version_no",
        "state",
        "valid_from",
        "valid_to",
        "previously_seen",
    ]
    hot_hashes = [
        row.key_hash for row in find_hot_keys(events, ["sr_number"]).collect()
    ]
    is_hot_key = xxhash64("sr_number").isin(hot_hashes)
    periods = _periods_within(events.filter(~is_hot_key), ["sr_number"]).select(columns)
    return (
        periods.union(_periods_by_hour(events.filter(is_hot_key)).select(columns))
        if hot_hashes
        else periods
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Return contiguous, non-overlapping validity periods for each request's status, type and area."""
    periods = state_periods(
        versions.withColumn("state", struct(nulls_last(TRACKED_COLUMNS)))
    )
    return periods.select(
        "sr_number",
        "version_no",
        *(f"state.{name}" for name in TRACKED_COLUMNS),
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def reopenings(versions: DataFrame) -> DataFrame:
    """Return each transition from 'Completed' to 'Open', with the completion times before and after it.

    If rows with the same timestamp disagree, 'Completed' takes precedence.
    """
    observations = versions.filter(is_open_or_completed()).withColumn(
        "state", col("status") == OPEN
    )
    reopened = state_periods(observations).filter(
        col("state") & (col("version_no") > 1)
    )
    return reopened.select(
        "sr_number",
        col("valid_from").alias("reopened_at"),
        col("previously_seen").alias("completed_at"),
        col("valid_to").alias("completed_again_at"),
    )
