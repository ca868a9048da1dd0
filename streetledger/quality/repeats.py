"""Repeat reports: multiple requests with the same type, location and creation day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from streetledger.functions.dates import elapsed_days
from streetledger.operators.cleaning import is_matchable_request
from streetledger.operators.versions import latest_versions

ISSUE_KEYS = ["latitude", "longitude", "sr_type", "created_day"]
QUICK_CLOSURE_THRESHOLD = timedelta(hours=24)


def _prepare_reports(requests: DataFrame) -> DataFrame:
    created = col("created_date")
    closed = col("closed_date")
    return requests.filter(is_matchable_request()).withColumns(
        {
            "created_day": created.cast("date"),
            "is_quick": (closed >= created)
            & (closed - created < QUICK_CLOSURE_THRESHOLD),
            "days": when(closed >= created, elapsed_days(created, closed)),
        }
    )


def repeat_groups(raw: DataFrame) -> DataFrame:
    """Return issues with multiple distinct requests, with their request count, first request and quick closures."""
    requests = (
        _prepare_reports(raw)
        .groupBy(*ISSUE_KEYS, "sr_number")
        .agg(
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
            bool_or("is_quick").alias("is_quick"),
        )
    )
    issues = requests.groupBy(ISSUE_KEYS).agg(
        count("*").alias("request_count"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.min(struct("first_created", "sr_number"))["sr_number"].alias("first_request"),
        count_if("is_quick").alias("quick_closures"),
    )
    return issues.filter(col("request_count") > 1)


def closure_speed_of_repeats(raw: DataFrame) -> DataFrame:
    """Compare the time to close of first reports and repeat reports for each request type.

    Repeat metrics are an issue's totals minus its first report, which avoids sorting within each issue.
    """
    metrics = {
        "requests": lit(1),
        "closed": isnotnull("days").cast("int"),
        "quick": zeroifnull(col("is_quick").cast("int")),
        "days": zeroifnull("days"),
    }
    issues = (
        _prepare_reports(latest_versions(raw))
        .withColumns(metrics)
        .groupBy(ISSUE_KEYS)
        .agg(
            F.min(struct("created_date", "sr_number", *metrics)).alias("first"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )

    def build_metrics_struct(is_repeat: bool) -> Column:
        first_report = col("first")
        metric_cols = (
            (col(name) - first_report[name] if is_repeat else first_report[name]).alias(
                name
            )
            for name in metrics
        )
        return struct(lit(is_repeat).alias("is_repeat"), *metric_cols)

    issue_metrics = issues.select(
        "sr_type",
        inline(array(build_metrics_struct(False), build_metrics_struct(True))),
    ).filter(col("requests") > 0)
    return issue_metrics.groupBy("sr_type", "is_repeat").agg(
        F.sum("requests").alias("request_count"),
        F.sum("closed").alias("closed_count"),
        F.sum("quick").alias("quick_count"),
        try_divide(F.sum("quick"), F.sum("closed")).alias("quick_share"),
        try_divide(F.sum("days"), F.sum("closed")).alias("avg_days"),
    )
