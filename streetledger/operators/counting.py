"""Aggregations over distinct requests rather than rows.

A processed request has one row per category pair of its type, and sometimes both an open and a
completed row. These functions deduplicate requests within each group, keeping the maximum completion
time. Grouping by request first also mitigates skew by spreading the largest group over all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from streetledger.functions.ordering import hash_prefixed_keys


def count_distinct_requests(name: str = "request_count") -> Column:
    """Return an aggregate for the exact count of distinct request numbers."""
    return count_distinct("sr_number").alias(name)


def _max_completion_days() -> Column:
    return F.max("completion_days").alias("completion_days")


def aggregate_per_request(facts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per group and request, with the request's maximum ``completion_days`` in the group."""
    return facts.groupBy(*keys, "sr_number").agg(_max_completion_days())


def request_stats(facts: DataFrame, *keys: str) -> DataFrame:
    """Compute ``request_count``, ``completed_count``, ``avg_days`` and ``max_days`` per group."""
    return (
        aggregate_per_request(facts, *keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("request_count"),
            count("completion_days").alias("completed_count"),
            avg("completion_days").alias("avg_days"),
            F.max("completion_days").alias("max_days"),
        )
    )


def counts_with_parent_totals(
    facts: DataFrame, parent_keys: Sequence[str], child_key: str
) -> DataFrame:
    """Return each child group's ``request_count`` with its ``parent_count`` and ``parent_avg_days``.

    A request can belong to several child groups, so parent metrics are aggregated separately in the same
    scan rather than summed from the children.
    """
    grouping_sets = [
        [*parent_keys, child_key, "sr_number"],
        [*parent_keys, "sr_number"],
    ]
    requests = facts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (grouping(child_key) == 1).alias("is_parent"), _max_completion_days()
    )
    group_stats = requests.groupBy(*parent_keys, child_key, "is_parent").agg(
        count("*").alias("request_count"), avg("completion_days").alias("avg_days")
    )

    def get_parent_value(name: str) -> Column:
        return F.max(when(col("is_parent"), col(name))).over(
            Window.partitionBy(*parent_keys)
        )

    with_totals = group_stats.withColumns(
        {
            "parent_count": get_parent_value("request_count"),
            "parent_avg_days": get_parent_value("avg_days"),
        }
    )
    return with_totals.filter(~col("is_parent")).drop("is_parent", "avg_days")


def request_stats_by_levels(
    facts: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute ``row_count``, ``request_count``, ``completed_count`` and ``avg_days`` for multiple grouping sets.

    Each level is a subset of ``columns``. Rolled-up columns are null and flagged in the ``totalled`` grouping
    ID bitmask, where the last column is the least significant bit.

    Most requests belong to a single group at the finest grain, so they can't be double-counted and are
    pre-aggregated per group. Only the rest are expanded individually for every level.
    """
    base_grain = facts.groupBy(*columns, "sr_number").agg(
        _max_completion_days(), count("*").alias("rows")
    )
    in_multiple_groups = (
        count("*").over(Window.partitionBy(hash_prefixed_keys("sr_number"))) > 1
    )
    pre_aggregated = (
        base_grain.withColumn("sr_number", when(in_multiple_groups, col("sr_number")))
        .groupBy(*columns, "sr_number")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("requests"),
            count("completion_days").alias("completed"),
            F.sum("completion_days").alias("days"),
        )
        .withColumn("pool", when(isnull("sr_number"), struct(*columns)))
    )
    dedup_keys = ["sr_number", "pool"]
    deduplicated = pre_aggregated.groupingSets(
        [[*dedup_keys, *level] for level in levels], *dedup_keys, *columns
    ).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("rows").alias("rows"),
        *(F.max(name).alias(name) for name in ("requests", "completed", "days")),
    )
    return deduplicated.groupBy("totalled", *columns).agg(
        F.sum("rows").alias("row_count"),
        F.sum("requests").alias("request_count"),
        F.sum("completed").alias("completed_count"),
        try_divide(F.sum("days"), F.sum("completed")).alias("avg_days"),
    )


def count_requests_by_metric(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Count rows and distinct requests for several metrics with a single shuffle.

    Each metric is an aggregate that counts a request's matching rows. The result has ``number``, ``name``,
    ``row_count`` and ``request_count`` for every metric, even if the input is empty.
    """
    requests = df.groupBy("sr_number").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    metric_structs = [
        struct(
            lit(number).alias("number"),
            lit(name).alias("name"),
            zeroifnull(F.sum(name)).alias("row_count"),
            count_if(col(name) > 0).alias("request_count"),
        )
        for number, name in enumerate(metrics, 1)
    ]
    return requests.agg(array(metric_structs).alias("lines")).select(inline("lines"))
