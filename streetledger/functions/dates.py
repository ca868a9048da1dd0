"""Column expressions for durations and calendar periods.

Timestamps have no time zone, so every day has 24 hours. ``timestampdiff`` and ``date_trunc`` are avoided
because they convert through the session time zone, which shifts times at DST transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofweek,
    element_at,
    expr,
    hour,
    lit,
    trunc,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

_EPOCH = date(1970, 1, 1)

# Ordered to match both the source's and Spark's weekday numbering (Sunday = 1).
WEEKDAYS = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def start_of_day(day: date) -> Column:
    """Return midnight on the given date as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds between two timestamps, truncated toward zero."""
    return (end - start).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional days between two timestamps, without rounding."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def seconds_to_days(seconds: Column) -> Column:
    """Convert whole seconds to days with two decimal places, rounding half away from zero."""
    rounding_step = SECONDS_PER_DAY // 100
    half_step = when(seconds < 0, -rounding_step // 2).otherwise(rounding_step // 2)
    return ((seconds + half_step) / rounding_step).cast("bigint") / 100


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, which are much cheaper to subtract."""
    return ((moment - start_of_day(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of ``epoch_micros``."""
    return start_of_day(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def hour_index(moment: Column) -> Column:
    """Return a timestamp's hourly bucket as whole hours since the Unix epoch."""
    return unix_date(moment.cast("date")) * 24 + hour(moment)


def in_year(year: int, date_col: str = "created_date") -> Column:
    """Check whether a date falls in ``year``, using a range predicate so the scan can skip files."""
    return col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment, "month")


def monday_week_start(moment: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(moment, "week")


def sunday_week_start(moment: Column | str) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    return date_sub(moment, dayofweek(moment) - 1)


def weekday_name(number: Column) -> Column:
    """Return the English name of weekday 1 (Sunday) to 7, or null for any other number."""
    return when(number.between(1, len(WEEKDAYS)), element_at(lit(WEEKDAYS), number))
