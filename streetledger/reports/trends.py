"""Weekly, monthly and yearly trends in request volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    month,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from streetledger.functions.dates import in_year, monday_week_start, month_start
from streetledger.functions.ordering import top_name_by_amount
from streetledger.operators.counting import (
    counts_with_parent_totals,
    count_distinct_requests,
    request_stats,
)
from streetledger.operators.dimensions import build_calendar, creation_date_range
from streetledger.operators.joins import with_side
from streetledger.operators.series import fill_gaps, period_range


def _with_month_start(facts: DataFrame) -> DataFrame:
    return facts.withColumn("month_start", month_start("created_date"))


def monthly_unique_requests(facts: DataFrame) -> DataFrame:
    """Count distinct requests for every month, with prior-year and year-to-date counts."""
    months = build_calendar(creation_date_range(facts)).select("month_start").distinct()
    counts = (
        _with_month_start(facts).groupBy("month_start").agg(count_distinct_requests())
    )
    same_month_window = Window.partitionBy(month("month_start")).orderBy("month_start")
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    return (
        months.join(counts, "month_start", "left")
        .fillna(0)
        .withColumns(
            {
                "prior_year_count": lag("request_count").over(same_month_window),
                "year_to_date": F.sum("request_count").over(ytd_window),
            }
        )
    )


def monthly_series(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series of request count and mean completion time per type and side."""
    keys = ["sr_type", "side"]
    stats = request_stats(
        _with_month_start(with_side(facts, population)), *keys, "month_start"
    )
    series = stats.select(*keys, "month_start", "request_count", "avg_days")
    month_range = period_range(facts, month_start("created_date"))
    return fill_gaps(
        series, keys, "month_start", month_range, expr("INTERVAL 1 MONTH")
    ).fillna(0, "request_count")


def weekly_trend(facts: DataFrame) -> DataFrame:
    """Return weekly request counts per category, with a four-week moving average and a 52-week lag."""
    week = monday_week_start("created_date")
    counts = facts.groupBy("sr_category", week.alias("week_start")).agg(
        count_distinct_requests()
    )
    series = fill_gaps(
        counts,
        ["sr_category"],
        "week_start",
        period_range(facts, week),
        expr("INTERVAL 7 DAY"),
    )
    category_window = Window.partitionBy("sr_category").orderBy("week_start")
    rolling_window = category_window.rowsBetween(-3, 0)
    return series.fillna(0, "request_count").withColumns(
        {
            "avg_4_weeks": when(
                count("*").over(rolling_window) == 4,
                avg("request_count").over(rolling_window),
            ),
            "prior_year_count": lag("request_count", 52).over(category_window),
        }
    )


def seasonal_index(facts: DataFrame) -> DataFrame:
    """Compute each category's daily request rate per calendar month, relative to its overall daily rate."""
    days = (
        build_calendar(creation_date_range(facts))
        .groupBy("month_number")
        .agg(count("*").alias("day_count"))
    )
    counts = facts.groupBy(
        "sr_category", month("created_date").alias("month_number")
    ).agg(count_distinct_requests())
    month_range = struct(lit(1).alias("first"), lit(12).alias("last"))
    months = fill_gaps(
        counts, ["sr_category"], "month_number", month_range, lit(1)
    ).fillna(0, "request_count")
    category_window = Window.partitionBy("sr_category")
    daily_rate = col("request_count") / col("day_count")
    baseline_rate = F.sum("request_count").over(category_window) / F.sum(
        "day_count"
    ).over(category_window)
    return months.join(days, "month_number").select(
        "sr_category",
        "month_number",
        "day_count",
        "request_count",
        daily_rate.alias("per_day"),
        (daily_rate / baseline_rate).alias("seasonal_index"),
    )


def growth(
    facts: DataFrame, population: DataFrame, base_year: int, next_year: int
) -> DataFrame:
    """Compute growth between two years per type and side, with the side's share of the type's citywide increase."""
    year = F.year("created_date")
    two_year_facts = with_side(
        facts.filter(in_year(base_year) | in_year(next_year)), population
    )
    requests = two_year_facts.groupBy("sr_type", "side", "sr_number").agg(
        bool_or(year == base_year).alias("in_base"),
        bool_or(year == next_year).alias("in_next"),
    )
    counts = requests.groupBy("sr_type", "side").agg(
        count_if("in_base").alias("base_count"), count_if("in_next").alias("next_count")
    )
    city_base, city_next = (
        F.sum(name).over(Window.partitionBy("sr_type"))
        for name in ("base_count", "next_count")
    )
    return counts.withColumns(
        {
            "growth_factor": try_divide("next_count", "base_count"),
            "city_growth_factor": try_divide(city_next, city_base),
            "increase_share": try_divide(
                col("next_count") - col("base_count"), city_next - city_base
            ),
        }
    )


def spike_months(
    facts: DataFrame, population: DataFrame, min_requests: int, min_ratio: float
) -> DataFrame:
    """Return the months in which a type's volume spiked year over year, with the top side.

    A spike has at least ``min_requests`` requests and at least ``min_ratio`` times the prior-year count.
    """
    side = col("side")
    request_count = col("request_count")
    monthly_counts = (
        counts_with_parent_totals(
            _with_month_start(with_side(facts, population)),
            ["sr_type", "month_start"],
            "side",
        )
        .groupBy("sr_type", "month_start")
        .agg(
            F.max("parent_count").alias("request_count"),
            top_name_by_amount(side, request_count).alias("top_side"),
            F.max(when(side.isNotNull(), request_count).otherwise(0)).alias(
                "top_side_count"
            ),
        )
    )
    same_month_window = Window.partitionBy("sr_type", month("month_start"))
    prior_year_window = same_month_window.orderBy(F.year("month_start")).rangeBetween(
        -1, -1
    )
    first_month = period_range(facts, month_start("created_date"))["first"]
    spikes = monthly_counts.withColumn(
        "prior_count", zeroifnull(F.max(request_count).over(prior_year_window))
    ).filter(
        (add_months("month_start", -12) >= first_month)
        & (request_count >= min_requests)
        & (request_count >= col("prior_count") * min_ratio)
    )
    ratio = try_divide(request_count, "prior_count").alias("spike_ratio")
    return spikes.select(
        "sr_type",
        "month_start",
        request_count,
        "prior_count",
        ratio,
        "top_side",
        "top_side_count",
    )
