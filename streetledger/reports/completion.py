"""Reports on request completion time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from streetledger.functions.dates import in_year, month_start
from streetledger.operators.counting import aggregate_per_request, request_stats
from streetledger.operators.joins import with_side
from streetledger.sources.scratch import materialize

PERCENTILES = (50, 90, 99)


def _with_year(facts: DataFrame) -> DataFrame:
    return facts.withColumn("year_number", F.year("created_date"))


def _filter_completed(facts: DataFrame) -> DataFrame:
    return facts.filter(isnotnull("completion_days"))


def _round_for_comparison(mean: Column | str) -> Column:
    """Round a mean to remove floating-point noise that depends on summation order."""
    return F.round(mean, 6)


def completion_by_side(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute request counts and completion times per side, ranked slowest first."""
    is_rankable = isnotnull("side") & isnotnull("avg_days")
    rank = F.rank().over(
        Window.partitionBy(is_rankable).orderBy(
            _round_for_comparison("avg_days").desc()
        )
    )
    return request_stats(with_side(facts, population), "side").withColumn(
        "slow_rank", when(is_rankable, rank)
    )


def yearly_change(facts: DataFrame) -> DataFrame:
    """Compute the year-over-year change in request count and mean completion time per type."""
    yearly_stats = request_stats(_with_year(facts), "sr_type", "year_number")
    prior_year_window = (
        Window.partitionBy("sr_type").orderBy("year_number").rangeBetween(-1, -1)
    )
    stats_with_prior = yearly_stats.select(
        "sr_type",
        "year_number",
        "request_count",
        "avg_days",
        F.max("request_count").over(prior_year_window).alias("prior_count"),
        F.max("avg_days").over(prior_year_window).alias("prior_avg_days"),
    )
    return stats_with_prior.withColumns(
        {
            "count_ratio": col("request_count") / col("prior_count"),
            "days_ratio": when(
                _round_for_comparison("prior_avg_days") > 0,
                try_divide("avg_days", "prior_avg_days"),
            ),
        }
    )


def slowest_sides(facts: DataFrame, population: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` sides with the longest mean completion time for each type and year."""
    completed = with_side(_with_year(_filter_completed(facts)), population, "inner")
    rank_window = Window.partitionBy("sr_type", "year_number").orderBy(
        _round_for_comparison("avg_days").desc(), "side"
    )
    ranked = request_stats(completed, "sr_type", "year_number", "side").select(
        "sr_type",
        "year_number",
        row_number().over(rank_window).alias("slow_rank"),
        "side",
        "completed_count",
        "avg_days",
    )
    return ranked.filter(col("slow_rank") <= top_n)


def pooled_completion(
    facts: DataFrame, population: DataFrame, request_types: Sequence[str]
) -> DataFrame:
    """Compute yearly completion stats pooled across the given types, both citywide and per side."""
    filtered = with_side(
        _with_year(facts.filter(col("sr_type").isin(*request_types))), population
    )
    city_and_side_rows = filtered.withColumn(
        "is_city", explode(lit([True, False]))
    ).withColumn("side", when(~col("is_city"), col("side")))
    return request_stats(city_and_side_rows, "year_number", "is_city", "side").drop(
        "max_days"
    )


def monthly_change_contributions(
    facts: DataFrame, base_year: int, next_year: int
) -> DataFrame:
    """Rank each type's months in ``next_year`` by excess completion days relative to its ``base_year`` mean."""
    requests = (
        _filter_completed(facts)
        .groupBy("sr_type", "sr_number")
        .agg(
            F.min("created_date").alias("created_date"),
            F.max("completion_days").alias("days"),
        )
    )
    monthly_totals = requests.groupBy(
        "sr_type", month_start("created_date").alias("month_start")
    ).agg(count("*").alias("completed_count"), F.sum("days").alias("actual_days"))
    type_window = Window.partitionBy("sr_type")

    def sum_over_base_year(name: str) -> Column:
        return F.sum(when(in_year(base_year, "month_start"), col(name))).over(
            type_window
        )

    excess_days = F.round(col("actual_days") - col("expected_days"), 4)
    return (
        monthly_totals.withColumn(
            "base_avg_days",
            sum_over_base_year("actual_days") / sum_over_base_year("completed_count"),
        )
        .filter(in_year(next_year, "month_start") & isnotnull("base_avg_days"))
        .withColumn("expected_days", col("completed_count") * col("base_avg_days"))
        .withColumn(
            "driver_rank",
            row_number().over(type_window.orderBy(excess_days.desc(), "month_start")),
        )
    )


def mix_and_speed_effects(
    facts: DataFrame, base_year: int, next_year: int
) -> DataFrame:
    """Decompose the change in citywide mean completion time between two years into mix and speed effects per type.

    The change in share (mix) and the change in mean time (speed) are each weighted by the two-year average
    of the other factor (Kitagawa, 1955). The effects sum to the total change, counting a request once per type.
    """
    completed = _with_year(
        _filter_completed(facts).filter(in_year(base_year) | in_year(next_year))
    )
    years = {"base": base_year, "next": next_year}
    type_stats = (
        request_stats(completed, "sr_type", "year_number")
        .groupBy("sr_type")
        .agg(
            *(
                F.max(when(col("year_number") == year, col(metric))).alias(
                    f"{label}_{metric}"
                )
                for label, year in years.items()
                for metric in ("request_count", "avg_days")
            )
        )
    )
    type_stats = materialize(type_stats)

    def compute_share(count_col: str) -> Column:
        return zeroifnull(count_col) / type_stats.agg(F.sum(count_col)).scalar()

    shares = type_stats.select(
        "sr_type",
        *(
            compute_share(f"{label}_request_count").alias(f"{label}_share")
            for label in years
        ),
        *(f"{label}_avg_days" for label in years),
    )
    # A type that is absent from one year contributes only a mix effect.
    base_avg = coalesce("base_avg_days", "next_avg_days")
    next_avg = coalesce("next_avg_days", "base_avg_days")
    return shares.withColumns(
        {
            "mix_effect_days": (col("next_share") - col("base_share"))
            * (base_avg + next_avg)
            / 2,
            "speed_effect_days": (col("next_share") + col("base_share"))
            * (next_avg - base_avg)
            / 2,
        }
    )


def percentiles(facts: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of completion time per type and year.

    To avoid a full sort of each group, a histogram of one-hour buckets locates each target rank,
    and only the distinct values in those buckets are sorted.
    """
    group_keys = ["sr_type", "year_number"]
    days = col("completion_days")
    request_count = col("requests")
    value_counts = materialize(
        aggregate_per_request(_with_year(_filter_completed(facts)), *group_keys)
        .groupBy(*group_keys, days)
        .agg(count("*").alias("requests"))
        .withColumn("band", floor(days * 24))
    )
    group_window = Window.partitionBy(group_keys)
    histogram = (
        value_counts.groupBy(*group_keys, "band")
        .agg(
            F.sum(request_count).alias("size"),
            F.sum(when(days <= 7, request_count).otherwise(0)).alias("quick"),
        )
        .withColumns(
            {
                "below": F.sum("size").over(group_window.orderBy("band")) - col("size"),
                "completed_count": F.sum("size").over(group_window),
                "within_week": F.sum("quick").over(group_window),
            }
        )
    )

    def reaches_percentile(rank: Column, percent: int) -> Column:
        return rank * 100 >= col("completed_count") * percent

    count_below = col("below")
    contains_percentile = [
        ~reaches_percentile(count_below, percent)
        & reaches_percentile(count_below + col("size"), percent)
        for percent in PERCENTILES
    ]
    cumulative_count = count_below + F.sum(request_count).over(
        Window.partitionBy(*group_keys, "band").orderBy(days)
    )
    candidates = value_counts.join(
        histogram.filter(greatest(*contains_percentile)), [*group_keys, "band"]
    ).withColumn("position", cumulative_count)
    return candidates.groupBy(group_keys).agg(
        F.max("completed_count").alias("completed_count"),
        *(
            F.min(when(reaches_percentile(col("position"), p), days)).alias(
                f"p{p}_days"
            )
            for p in PERCENTILES
        ),
        F.max("within_week").alias("within_week"),
    )


def mix_adjusted_completion(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Compare each side's mean completion time with the time expected from its type mix and citywide means."""
    completed = with_side(
        facts.filter(col("completion_days") >= 0), population, "inner"
    )
    request_count = col("request_count")
    total_days = col("request_count") * col("avg_days")
    type_window = Window.partitionBy("sr_type")
    city_avg_days = F.sum(total_days).over(type_window) / F.sum(request_count).over(
        type_window
    )
    side_stats = (
        request_stats(completed, "sr_type", "side")
        .withColumn("norm", city_avg_days)
        .groupBy("side")
        .agg(
            F.sum(request_count).alias("case_count"),
            (F.sum(total_days) / F.sum(request_count)).alias("avg_days"),
            (F.sum(request_count * col("norm")) / F.sum(request_count)).alias(
                "expected_days"
            ),
        )
    )
    return side_stats.withColumn("delay_index", try_divide("avg_days", "expected_days"))
