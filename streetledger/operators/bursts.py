"""Sessionisation of reports by request type and location, with a one-hour inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, when, xxhash64

from streetledger.functions.dates import hour_index
from streetledger.functions.ordering import hash_prefixed_keys

SITE_KEY = ["latitude", "longitude", "sr_type"]
MAX_SESSION_GAP = timedelta(hours=1)


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
    ]


def _aggregate_hourly(reports: DataFrame) -> DataFrame:
    """Count ``requests`` by site, clock hour and the previous hour in which each appeared (``seen_before``)."""
    created = col("created_date")
    with_hour = reports.withColumns(
        {"hour": hour_index(created), "first_created": created, "last_created": created}
    )
    prev_seen_hour = lag("hour").over(
        Window.partitionBy(hash_prefixed_keys(*SITE_KEY, "sr_number")).orderBy("hour")
    )
    return (
        with_hour.groupBy(*SITE_KEY, "sr_number", "hour")
        .agg(*_time_range_aggregates())
        .withColumn("seen_before", prev_seen_hour)
        .groupBy(*SITE_KEY, "hour", "seen_before")
        .agg(*_time_range_aggregates(), count("*").alias("requests"))
    )


def sessionise_reports(reports: DataFrame) -> DataFrame:
    """Return ``first_created``, ``last_created`` and the distinct ``request_count`` per site and session.

    Reports in the same clock hour always share a session, so the window sorts hourly aggregates instead of
    reports. This bounds the work by the time range, even at the busiest site. A request is counted in the
    first hour in which it appears in a session.
    """
    # Repartition by site hash so the windows and the final aggregation share one shuffle.
    hourly = (
        _aggregate_hourly(reports)
        .withColumn("site_hash", xxhash64(*SITE_KEY))
        .repartition("site_hash")
    )
    site_window = Window.partitionBy("site_hash", *SITE_KEY).orderBy("hour")
    first_in_hour = F.min("first_created").over(site_window.rangeBetween(0, 0))
    prev_report_time = F.max("last_created").over(
        site_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = prev_report_time.isNull() | (
        first_in_hour - prev_report_time > MAX_SESSION_GAP
    )
    is_new_in_session = isnull("seen_before") | (col("seen_before") < col("run"))
    return (
        hourly.withColumn("run", when(is_session_start, col("hour")))
        .withColumn("run", F.max("run").over(site_window))
        .groupBy("site_hash", *SITE_KEY, "run")
        .agg(
            *_time_range_aggregates(),
            F.sum(when(is_new_in_session, col("requests"))).alias("request_count")
        )
        .drop("site_hash", "run")
    )
