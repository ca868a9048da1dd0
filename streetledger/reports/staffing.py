"""Staffing reports: intake times, department workload and request reclassification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofweek,
    hour,
    struct,
    when,
)

from streetledger.functions.dates import elapsed_days, month_start, weekday_name
from streetledger.functions.ordering import hash_prefixed_keys
from streetledger.operators.counting import count_distinct_requests
from streetledger.operators.versions import latest_versions, latest_first_sort_key
from streetledger.schemas import CANCELED, COMPLETED, OPEN


def intake_by_hour(raw: DataFrame) -> DataFrame:
    """Count requests by channel, weekday and hour of creation, with their share of the channel total."""
    counts = raw.groupBy(
        "origin",
        weekday_name(dayofweek("created_date")).alias("weekday_name"),
        hour("created_date").alias("hour_number"),
    ).agg(count_distinct_requests())
    channel_total = F.sum("request_count").over(Window.partitionBy("origin"))
    return counts.withColumn("origin_share", col("request_count") / channel_total)


def department_workload(raw: DataFrame) -> DataFrame:
    """Return request counts by latest status and mean completion time per department and creation month."""
    status = col("status")
    created = col("created_date")
    closed = col("closed_date")
    reported_statuses = [OPEN, COMPLETED, CANCELED]
    requests = latest_versions(raw, through="closed_date")
    return requests.groupBy(
        "owner_department", month_start(created).alias("month_start")
    ).agg(
        count("*").alias("request_count"),
        *(
            count_if(status == name).alias(f"{name.lower()}_count")
            for name in reported_statuses
        ),
        count_if(status.isNull() | ~status.isin(reported_statuses)).alias(
            "other_count"
        ),
        avg(
            when(
                (status == COMPLETED) & (closed >= created),
                elapsed_days(created, closed),
            )
        ).alias("avg_days"),
    )


def type_changes(versions: DataFrame) -> DataFrame:
    """Count reclassified requests by first and latest type, with their share of the first type's total.

    Versions with a null type or timestamp are ignored. Timestamp ties resolve to the type that sorts first.
    """
    sort_columns = ["last_modified_date", "sr_type"]
    requests = (
        versions.dropna(subset=sort_columns)
        .groupBy(hash_prefixed_keys("sr_number"))
        .agg(
            F.min(struct(sort_columns))["sr_type"].alias("first_type"),
            F.min(latest_first_sort_key(sort_columns))["sr_type"].alias("latest_type"),
        )
    )
    transitions = requests.groupBy("first_type", "latest_type").agg(
        count("*").alias("request_count")
    )
    share = col("request_count") / F.sum("request_count").over(
        Window.partitionBy("first_type")
    )
    return transitions.withColumn("first_type_share", share).filter(
        col("first_type") != col("latest_type")
    )
