"""Log wait times adjusted for right-censoring of recent and open requests.

Only fast completions are observed for recent requests, which biases recent months towards short waits. An open
request's log wait is therefore imputed as the expected value for its type given its current age, using that type's
Kaplan-Meier curve (Buckley and James, "Linear Regression with Censored Data", 1979). Each request is weighted by the
fraction of its type's completions that occur by its age. Waits are not capped.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    greatest,
    isnull,
    lit,
    log1p,
    product,
    try_divide,
    when,
    zeroifnull,
)

from streetledger.operators.skew import skew_join
from streetledger.sources.scratch import Materializer


def _build_cohorts(facts: DataFrame, last_day: date) -> DataFrame:
    """Group requests into cohorts by type, area, ``age``, whole ``days`` waited and open status."""
    requests = facts.groupBy("sr_type", "area_number", "sr_number").agg(
        F.min("created_date").alias("created_date"),
        F.max("completion_days").alias("completion_days"),
    )
    age = datediff(lit(last_day), "created_date").cast("bigint")
    wait = greatest(coalesce("completion_days", age), lit(0))
    cohort_keys = (
        age.alias("age"),
        floor(wait).alias("days"),
        isnull("completion_days").alias("is_open"),
    )
    return requests.groupBy("sr_type", "area_number", "created_date", *cohort_keys).agg(
        count("*").alias("requests"),
        avg(log1p(wait)).alias("log_wait"),
        avg(log1p(wait) ** 2).alias("square"),
    )


def _build_completion_curves(cohorts: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates by type and ``days``.

    ``known`` is the cumulative fraction of completions, and ``outlook`` is the expected log wait of requests that
    are still open at that point.
    """
    requests = col("requests")
    is_open = col("is_open")
    ages = cohorts.select("sr_type", col("age").alias("days"))
    time_steps = cohorts.unionByName(ages, allowMissingColumns=True).groupBy(
        "sr_type", "days"
    )
    event_counts = time_steps.agg(
        F.sum(requests).alias("requests"),
        F.sum(when(~is_open, requests)).alias("done"),
        F.sum(when(~is_open, requests * col("log_wait"))).alias("done_log_waits"),
    ).fillna(0)
    type_window = Window.partitionBy("sr_type")
    preceding_window = type_window.orderBy("days").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = type_window.orderBy(desc("days"))

    at_risk = greatest(
        F.sum(requests).over(remaining_window) - requests + col("done"), lit(1)
    )
    step_survival = 1 - col("done") / col("at_risk")
    curves = event_counts.withColumn("at_risk", at_risk).withColumns(
        {
            "waiting": coalesce(product(step_survival).over(preceding_window), lit(1)),
            "never": product(step_survival).over(type_window),
        }
    )
    survival = col("waiting")
    final_survival = col("never")
    tail_log_wait = F.sum(survival * col("done_log_waits") / col("at_risk")).over(
        remaining_window
    )
    # Requests that survive past the last observed completion are assigned the longest observed wait.
    max_log_wait = log1p(F.max(when(requests > 0, col("days"))).over(type_window))
    return curves.select(
        "sr_type",
        "days",
        zeroifnull(try_divide(1 - survival, 1 - final_survival)).alias("known"),
        try_divide(tail_log_wait + final_survival * max_log_wait, survival).alias(
            "outlook"
        ),
    )


def estimate_censoring_adjusted_log_waits(
    facts: DataFrame, last_day: date, materializer: Materializer
) -> DataFrame:
    """Return request cohorts with log waits imputed for open requests.

    Each cohort has its type, area, creation date, ``requests`` count, ``weight``, mean ``log_wait`` and mean squared
    log wait (``square``).
    """
    cohorts = materializer(_build_cohorts(facts, last_day))
    curves = materializer(_build_completion_curves(cohorts))
    weights_by_age = curves.select("sr_type", col("days").alias("age"), "known")
    with_estimates = skew_join(
        cohorts, curves.drop("known"), ["sr_type", "days"], by="created_date"
    )
    is_open = col("is_open")
    expected_log_wait = col("outlook")
    return skew_join(
        with_estimates, weights_by_age, ["sr_type", "age"], by="area_number"
    ).withColumns(
        {
            # A request completed after the last day was fully observed, so it gets full weight.
            "weight": when(col("days") > col("age"), 1).otherwise(col("known")),
            "log_wait": when(is_open, expected_log_wait).otherwise(col("log_wait")),
            "square": when(is_open, expected_log_wait**2).otherwise(col("square")),
        }
    )
