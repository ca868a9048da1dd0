"""Surge alerts for request types whose volume far exceeds the baseline daily rate in a side of the city."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, window
from pyspark.sql.streaming import StreamingQuery

from streetledger.operators.changes import net_requests
from streetledger.operators.counting import count_distinct_requests
from streetledger.operators.dimensions import creation_date_range
from streetledger.operators.joins import broadcast_if_small, with_side
from streetledger.sources.warehouse import TableSpec, Warehouse, get_distinct_months
from streetledger.streaming.running import (
    append_idempotent,
    deduplicate_stream,
    start_stream,
)

_SERIES_KEY_SCHEMA = {"side": "string", "sr_type": "string"}
_WINDOW_KEY_SCHEMA = {**_SERIES_KEY_SCHEMA, "window_start": "timestamp_ntz"}


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert for each window. Counts only increase, so the maximum is the latest."""
    return alerts.groupBy(*_WINDOW_KEY_SCHEMA, "usual_per_day").agg(
        F.max("request_count").alias("request_count")
    )


BASELINE_RATES = TableSpec(
    "usual_rates",
    {**_SERIES_KEY_SCHEMA, "past_requests": "bigint", "past_days": "bigint"},
)
WINDOWS = TableSpec(
    "surge_windows",
    {**_WINDOW_KEY_SCHEMA, "request_count": "bigint"},
    month_of="window_start",
    fold=net_requests,
)
ALERTS = TableSpec(
    "surge_alerts",
    {**WINDOWS.schema, "usual_per_day": "double"},
    fold=_get_latest_alerts,
)


@dataclass(frozen=True)
class SurgeThreshold:
    """The minimum request count and multiple of the baseline daily rate. A window must reach both to alert."""

    min_requests: int = 3
    times_usual: int = 10


def compute_baseline_rates(history: DataFrame, population: DataFrame) -> DataFrame:
    """Count distinct historical requests per side and type, and add the number of days the full history spans."""
    history_days = (
        creation_date_range(history)
        .select(datediff("last_day", "first_day") + 1)
        .scalar()
    )
    counts = (
        with_side(history, population, "inner")
        .groupBy(*_SERIES_KEY_SCHEMA)
        .agg(count_distinct_requests("past_requests"))
    )
    return counts.withColumn("past_days", history_days)


def detect_surges(
    windows: DataFrame, rates: DataFrame, threshold: SurgeThreshold
) -> DataFrame:
    """Return the windows in which the request count for a side and type meets the threshold."""
    request_count = col("request_count")
    return (
        windows.join(broadcast_if_small(rates), list(_SERIES_KEY_SCHEMA))
        .filter(request_count >= threshold.min_requests)
        .filter(
            request_count * col("past_days")
            >= col("past_requests") * threshold.times_usual
        )
        .withColumn("usual_per_day", col("past_requests") / col("past_days"))
        .select(*ALERTS.schema)
    )


def start_surge_detection(
    warehouse: Warehouse,
    raw: DataFrame,
    history: DataFrame,
    population: DataFrame,
    threshold: SurgeThreshold = SurgeThreshold(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains one row per surge alert, with its latest count.

    Baseline rates are fixed when the stream first starts, so all windows are compared against the same baseline.
    """
    rates_table = warehouse[BASELINE_RATES]
    if not rates_table.exists():
        rates_table.replace(compute_baseline_rates(history, population))

    def write_batch(new_requests: DataFrame, batch_id: int) -> None:
        increments = new_requests.groupBy(*_WINDOW_KEY_SCHEMA).agg(
            count("*").alias("request_count")
        )
        updated_windows = append_idempotent(
            warehouse[WINDOWS], increments, batch_id
        ).read_added()
        windows = warehouse[WINDOWS].read(
            get_distinct_months(updated_windows, "window_start"),
            lambda df: df.join(
                broadcast_if_small(updated_windows), list(_WINDOW_KEY_SCHEMA), "semi"
            ),
        )
        append_idempotent(
            warehouse[ALERTS],
            detect_surges(windows, rates_table.read(), threshold),
            batch_id,
        )

    requests_with_side = with_side(raw, population, "inner", area="community_area")
    windowed = requests_with_side.withColumn(
        "window_start", window("created_date", "24 hours", "6 hours").start
    )
    new_requests = deduplicate_stream(windowed.select(*_WINDOW_KEY_SCHEMA, "sr_number"))
    return start_stream(new_requests, warehouse, "surge_alerts", write_batch, interval)
