"""Reports on recurring and follow-on requests at the same location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from streetledger.functions.geo import COORDINATE_COLUMNS, has_both_coordinates
from streetledger.functions.ordering import hash_prefixed_keys
from streetledger.operators.skew import Salting
from streetledger.sources.scratch import materialize

FOLLOW_ON_WINDOW_DAYS = 30

# Each block is a bitmask with one bit per day. A block must be at least FOLLOW_ON_WINDOW_DAYS long.
_BLOCK_DAYS = 32


def recurring_requests(
    facts: DataFrame, within_days: int = FOLLOW_ON_WINDOW_DAYS
) -> DataFrame:
    """Return requests created 1 to ``within_days`` days after a completion of the same type and location.

    Each row includes the latest prior completion. To avoid a self-join, requests are unioned with
    completions (at most one per location, type and day) and matched with a window function. Skewed keys
    are salted, with their completions replicated to every salt bucket.
    """
    keys = [*COORDINATE_COLUMNS, "sr_type"]
    requests = materialize(
        facts.filter(has_both_coordinates())
        .groupBy(*keys, "sr_number")
        .agg(
            F.min("created_date").alias("day"),
            F.max("closed_date").alias("closed_date"),
        )
    )
    completions = (
        requests.filter(col("closed_date") >= col("day"))
        .groupBy(hash_prefixed_keys(*keys, "closed_date"))
        .agg(F.min("sr_number").alias("previous_request"))
        .withColumnRenamed("closed_date", "day")
        .select(
            *keys,
            "day",
            struct("previous_request", col("day").alias("previous_closed")).alias("fix")
        )
    )
    salting = Salting(requests, keys)
    events = salting.spread(requests, by="sr_number").unionByName(
        salting.repeat(completions), allowMissingColumns=True
    )
    # Sort requests before same-day completions so they only match completions from earlier days.
    window = Window.partitionBy("salt", *keys).orderBy("day", isnotnull("fix"))
    last_completion = last("fix", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn("last_fix", last_completion)
        .withColumn("gap_days", datediff("day", "last_fix.previous_closed"))
        .filter(col("gap_days").between(1, within_days))
        .select(
            "sr_number",
            "sr_type",
            *COORDINATE_COLUMNS,
            col("day").alias("created_date"),
            "last_fix.*",
            "gap_days"
        )
    )


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def _bits_between(start: Column, stop: Column) -> Column:
    """Return a bitmask for the day offsets in ``[start, stop)``, clamped to the block."""
    start, stop = (
        greatest(least(bound, lit(_BLOCK_DAYS)), lit(0)) for bound in (start, stop)
    )
    return _bit(stop) - _bit(start)


def _day_masks(facts: DataFrame) -> DataFrame:
    """Build bitmasks of event days and their lookback windows for each location, type and block."""
    epoch_day = unix_date("created_date")
    blocks = sequence(
        floor((epoch_day - FOLLOW_ON_WINDOW_DAYS) / _BLOCK_DAYS),
        floor(epoch_day / _BLOCK_DAYS),
    )
    offset = epoch_day - col("block") * _BLOCK_DAYS
    exploded = facts.filter(has_both_coordinates()).withColumn("block", explode(blocks))
    return exploded.groupBy(*COORDINATE_COLUMNS, "block", "sr_type").agg(
        bit_or(_bits_between(offset, offset + 1)).alias("event_days"),
        bit_or(_bits_between(offset - FOLLOW_ON_WINDOW_DAYS, offset)).alias(
            "days_before"
        ),
    )


def follow_on_types(facts: DataFrame) -> DataFrame:
    """Count how often one type is followed by another at the same location within ``FOLLOW_ON_WINDOW_DAYS``.

    An event is a distinct location, type and day. To avoid joining individual events, each location is
    reduced to one row of bitmasks per type and block, regardless of its volume. A bitwise AND of two
    types' masks gives the events that have a follow-on.
    """
    masks = materialize(_day_masks(facts))
    first_masks = masks.filter(col("event_days") != 0).select(
        *COORDINATE_COLUMNS, "block", col("sr_type").alias("first_type"), "event_days"
    )
    next_masks = masks.select(
        *COORDINATE_COLUMNS, "block", col("sr_type").alias("next_type"), "days_before"
    )
    followed_count = bit_count(col("event_days").bitwiseAND(col("days_before")))
    pair_counts = (
        first_masks.join(next_masks, [*COORDINATE_COLUMNS, "block"])
        .filter((col("first_type") != col("next_type")) & (followed_count > 0))
        .groupBy("first_type", "next_type")
        .agg(
            F.sum(followed_count).alias("followed_events"),
            count_distinct(*COORDINATE_COLUMNS).alias("place_count"),
        )
    )
    event_counts = first_masks.groupBy("first_type").agg(
        F.sum(bit_count("event_days")).alias("first_events")
    )
    return pair_counts.join(event_counts, "first_type").select(
        "first_type",
        "next_type",
        "first_events",
        "followed_events",
        "place_count",
        (col("followed_events") / col("first_events")).alias("follow_share"),
    )
