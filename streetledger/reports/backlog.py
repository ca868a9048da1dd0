"""Backlog reports on open requests, which completion time averages exclude."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    product,
    when,
)

from streetledger.functions.ordering import top_name_by_amount
from streetledger.operators.cleaning import is_open_or_completed
from streetledger.operators.joins import with_side
from streetledger.operators.series import fill_gaps, period_range
from streetledger.operators.versions import latest_versions

# Inclusive upper bound in days for each age band. The last band is unbounded.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}
OLDEST_BAND = "366+"


def open_aging(facts: DataFrame, population: DataFrame, report_date: date) -> DataFrame:
    """Count the requests with no completed row per type, side and age band, and identify the oldest."""
    age = col("age")
    age_band = coalesce(
        *(when(age <= max_age, name) for name, max_age in AGE_BANDS.items()),
        lit(OLDEST_BAND)
    )
    open_rows = facts.filter(
        isnull("completion_days") & (col("created_date") <= report_date)
    )
    open_with_age = with_side(open_rows, population).withColumn(
        "age", datediff(lit(report_date), "created_date")
    )
    requests = open_with_age.groupBy(
        "sr_type", "side", age_band.alias("age_band"), "sr_number"
    ).agg(F.max(age).alias("age"))
    completed = (
        facts.filter(isnotnull("completion_days")).select("sr_number").distinct()
    )
    return (
        requests.join(completed, "sr_number", "left_anti")
        .groupBy("sr_type", "side", "age_band")
        .agg(
            count("*").alias("open_count"),
            F.max(age).cast("bigint").alias("oldest_days"),
            top_name_by_amount(col("sr_number"), age).alias("oldest_request"),
        )
    )


def daily_backlog(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Count opened requests, closed requests and the end-of-day backlog per side and day.

    Each request produces one open event and at most one close event, regardless of how long it stays open.
    """
    requests = (
        with_side(facts, population)
        .groupBy("side", "sr_number")
        .agg(F.min("created_date").alias("opens"), F.max("closed_date").alias("closes"))
    )
    closed_date = when(isnotnull("closes"), greatest("opens", "closes"))
    events = requests.select(
        "side",
        posexplode(array("opens", closed_date)).alias("is_closing", "calendar_date"),
    )
    daily_counts = events.groupBy("side", "calendar_date").agg(
        count_if(col("is_closing") == 0).alias("opened"),
        F.sum("is_closing").alias("closed"),
    )
    date_range = period_range(facts, "created_date")
    counts_in_range = daily_counts.filter(col("calendar_date") <= date_range["last"])
    series = fill_gaps(
        counts_in_range, ["side"], "calendar_date", date_range, expr("INTERVAL 1 DAY")
    ).fillna(0)
    cumulative_window = Window.partitionBy("side").orderBy("calendar_date")
    return series.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def survival_curve(raw: DataFrame, run_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of requests still open, by type and elapsed days.

    Requests still open on the run date are right-censored: they count as at risk up to their current age.
    """
    requests = latest_versions(raw, through="closed_date").filter(
        is_open_or_completed() & isnotnull("sr_type")
    )
    elapsed = datediff(
        coalesce(col("closed_date").cast("date"), lit(run_date)), "created_date"
    )
    duration_counts = (
        requests.filter(elapsed >= 0)
        .groupBy("sr_type", elapsed.alias("elapsed_days"))
        .agg(count("*").alias("ending"), count("closed_date").alias("completed_count"))
    )
    type_window = Window.partitionBy("sr_type")
    at_risk = F.sum("ending").over(type_window.orderBy(desc("elapsed_days")))
    survival_probability = product(1 - col("completed_count") / col("at_risk")).over(
        type_window.orderBy("elapsed_days")
    )
    return (
        duration_counts.select(
            "sr_type", "elapsed_days", at_risk.alias("at_risk"), "completed_count"
        )
        .filter(col("completed_count") > 0)
        .withColumn("still_open_share", survival_probability)
    )
