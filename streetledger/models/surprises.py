"""Anomaly detection on request volume and wait time, sliced by request type, location and period.

Each slice is normalised against its parent: an area against its side, a side against the city, and a citywide type
against all types. This cancels out seasonality and growth, and reports an event such as a storm at the level it
affected rather than again for every child slice. A slice must also deviate from its own baseline, or a spike in one
type would be reported as a drop in all others.

The city total has no parent. Its volume is compared with its growth trend, and its wait time with the wait expected
from its mix of types.

The monthly baseline is all other months for a side or area, and the same month a year earlier for citywide slices.
The yearly baseline is the same months of the previous year. An incomplete month is compared with the same days of
its baseline months.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    dayofmonth,
    expm1,
    expr,
    greatest,
    grouping,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    median,
    nullifzero,
    positive,
    row_number,
    signum,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from streetledger.functions.dates import month_start
from streetledger.models.waits import estimate_censoring_adjusted_log_waits
from streetledger.operators.joins import with_side
from streetledger.operators.series import fill_gaps, period_range
from streetledger.sources.scratch import Materializer, materialize, workspace

# Null marks a rollup over all types, all sides or all areas.
SLICE_COLUMNS = ["sr_type", "side", "area_number"]

MIN_FACTOR = 1.25
MIN_TIMED_REQUESTS = 8

# Additive measures per slice: request count, month-to-date count (up to the day of the month on which history ends),
# total wait-time sample weight, and weighted sums of the log waits, their residuals from the type mean, and the
# per-type variance.
_SUM_COLUMNS = ["requests", "early_requests", "timed", "log_wait", "excess", "variance"]
_BASELINE_COLUMNS = ["months", "requests", "exposure", "timed", "log_wait", "excess"]


def _sum_columns(names: list[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _is_city_total() -> Column:
    return isnull("sr_type") & isnull("side")


def _aggregate_base_grain(
    facts: DataFrame, last_day: date, materializer: Materializer
) -> DataFrame:
    """Aggregate request counts, log waits and residuals from the type mean by type, area and month."""
    requests = col("requests")
    weight = col("requests") * col("weight")
    waits = estimate_censoring_adjusted_log_waits(facts, last_day, materializer)
    base_grain = waits.groupBy(
        "sr_type", "area_number", month_start("created_date").alias("month")
    ).agg(
        F.sum(requests).alias("requests"),
        F.sum(when(dayofmonth("created_date") <= last_day.day, requests)).alias(
            "early_requests"
        ),
        F.sum(weight).alias("timed"),
        F.sum(weight * col("log_wait")).alias("log_wait"),
        F.sum(weight * col("square")).alias("squares"),
    )
    type_window = Window.partitionBy("sr_type")
    sample_weight = col("timed")
    mean = try_divide(
        F.sum("log_wait").over(type_window), F.sum(sample_weight).over(type_window)
    )
    mean_square = try_divide(
        F.sum("squares").over(type_window), F.sum(sample_weight).over(type_window)
    )
    return base_grain.withColumns(
        {
            "excess": col("log_wait") - sample_weight * mean,
            "variance": sample_weight * (mean_square - mean**2),
        }
    )


def _roll_up_monthly_slices(
    base_grain: DataFrame, population: DataFrame, materializer: Materializer
) -> DataFrame:
    """Roll up to a gap-filled monthly series per slice.

    ``exposure`` is the parent slice's volume, and ``excess`` is relative to the parent.
    """
    location_levels = [[], ["side"], ["side", "area_number"]]
    grouping_sets = [
        ["month", *type_cols, *location_cols]
        for type_cols in ([], ["sr_type"])
        for location_cols in location_levels
    ]
    grouped = with_side(base_grain, population).groupingSets(
        grouping_sets, "month", *SLICE_COLUMNS
    )
    is_valid_location = (grouping("side") == 1) | isnotnull("side")
    slices = materializer(
        grouped.agg(is_valid_location.alias("is_place"), *_sum_columns(_SUM_COLUMNS))
        .filter("is_place")
        .drop("is_place")
    )
    parents = slices.select(
        struct(*SLICE_COLUMNS, "month").alias("parent"),
        col("requests").alias("exposure"),
        col("early_requests").alias("early_exposure"),
        try_divide("excess", "timed").alias("parent_excess"),
    )
    parent_key = struct(
        when(isnotnull("side"), col("sr_type")).alias("sr_type"),
        when(isnotnull("area_number"), col("side")).alias("side"),
        lit(None).cast("bigint").alias("area_number"),
        "month",
    )
    series = fill_gaps(
        slices,
        SLICE_COLUMNS,
        "month",
        period_range(slices, "month"),
        expr("INTERVAL 1 MONTH"),
    )
    return (
        series.withColumn("parent", when(~_is_city_total(), parent_key))
        .join(parents, "parent", "left")
        .fillna(0, [*_SUM_COLUMNS, "exposure", "early_exposure", "parent_excess"])
        .withColumns(
            {
                "months": lit(1),
                "excess": col("excess") - col("timed") * col("parent_excess"),
            }
        )
    )


def _month_to_date_baseline(
    name: str, baseline_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``baseline_fn`` to complete months, using month-to-date volumes if the row's month is incomplete."""
    has_ended = col("has_ended")
    mtd_name = f"early_{name}" if name in ("requests", "exposure") else name
    full_month, month_to_date = (
        baseline_fn(when(has_ended, col(measure))) for measure in (name, mtd_name)
    )
    return when(has_ended, full_month).otherwise(month_to_date)


def _with_city_trend(slices: DataFrame) -> DataFrame:
    """Set the city total's exposure to a trend based on its median year-over-year growth."""
    slice_window = Window.partitionBy(SLICE_COLUMNS)
    prior_year = _month_to_date_baseline(
        "requests", lambda measure: lag(measure, 12).over(slice_window.orderBy("month"))
    )
    growth = coalesce(median(nullifzero("ratio")).over(slice_window), lit(1))
    years = row_number().over(slice_window.orderBy("month")) / 12
    trended = slices.withColumn("ratio", try_divide("requests", prior_year)).withColumn(
        "trend", growth**years
    )
    # Days with no requests citywide are missing data, so they cannot serve as a baseline.
    city_exposure = {
        "exposure": col("trend"),
        "early_exposure": col("trend") * signum("early_requests"),
    }
    return trended.withColumns(
        {
            name: when(_is_city_total(), city_exposure[name]).otherwise(col(name))
            for name in city_exposure
        }
    )


def _is_back_to_normal(
    total_col: str, weight_col: str, transform: Callable[[Column], Column] = positive
) -> Column:
    """Return an aggregate that checks whether a month is closer to its slice's other months than its baseline is."""
    observed, baseline, other_months = (
        transform(try_divide(f"{prefix}{total_col}", f"{prefix}{weight_col}"))
        for prefix in ("", "base_", "others.base_")
    )
    return bool_or(
        (col("period") == "month")
        & (F.abs(observed - other_months) < F.abs(baseline - other_months))
    ).eqNullSafe(True)


def _build_baseline_comparisons(slices: DataFrame) -> DataFrame:
    """Compute observed and baseline totals for each slice by month and by year."""
    slice_window = Window.partitionBy(SLICE_COLUMNS)
    baseline_fns = {
        "others": lambda measure: F.sum(measure).over(slice_window)
        - coalesce(measure, lit(0)),
        "earlier": lambda measure: lag(measure, 12).over(slice_window.orderBy("month")),
        "later": lambda measure: lead(measure, 12).over(slice_window.orderBy("month")),
    }

    def build_baseline_struct(baseline_fn: Callable[[Column], Column]) -> Column:
        return struct(
            *(
                _month_to_date_baseline(name, baseline_fn).alias(f"base_{name}")
                for name in _BASELINE_COLUMNS
            )
        )

    def build_period_struct(name: str, baseline: Column) -> Column:
        return struct(
            lit(name).alias("period"),
            trunc("month", name).alias("period_start"),
            baseline.alias("base"),
        )

    # The city total has no prior-year baseline in its first year, so fall back to the following year.
    monthly_baseline = (
        when(isnotnull("side"), col("others"))
        .when(_is_city_total() & isnull("earlier.base_months"), col("later"))
        .otherwise(col("earlier"))
    )
    periods = array(
        build_period_struct("month", monthly_baseline),
        build_period_struct("year", col("earlier")),
    )
    baselines = slices.withColumns(
        {name: build_baseline_struct(fn) for name, fn in baseline_fns.items()}
    )
    comparable = (
        baselines.select("*", inline(periods))
        .select("*", "base.*")
        .filter(col("base_months") > 0)
    )
    sums = _sum_columns(
        [
            *_SUM_COLUMNS,
            "months",
            "exposure",
            *(f"base_{name}" for name in _BASELINE_COLUMNS),
        ]
    )
    return comparable.groupBy(*SLICE_COLUMNS, "period", "period_start").agg(
        *sums,
        _is_back_to_normal("requests", "months", log1p).alias("volume_is_back"),
        _is_back_to_normal("log_wait", "timed").alias("speed_is_back"),
    )


def _finding_struct(metric: str, back_to_normal_col: str, **measures: Column) -> Column:
    double_cols = (value.cast("double").alias(name) for name, value in measures.items())
    return struct(
        lit(metric).alias("metric"),
        col(back_to_normal_col).alias("is_back"),
        *double_cols,
    )


def _conservative_score(a: Column, b: Column) -> Column:
    """Return the score closer to zero, or zero if the two have opposite signs."""
    return greatest(least(a, b), least(greatest(a, b), lit(0)))


def _volume_test() -> Column:
    """Score request volume against the baseline with likelihood-ratio tests, weighted by months and by exposure."""
    requests = col("requests")
    base_requests = col("base_requests")

    def deviance(count: Column, expected: Column) -> Column:
        return when(count > 0, 2 * count * log(count / expected)).otherwise(0)

    def compute_score(weight_col: str) -> Column:
        expected = (
            (requests + base_requests)
            * col(weight_col)
            / (col(weight_col) + col(f"base_{weight_col}"))
        )
        return signum(requests - expected) * sqrt(
            F.abs(
                deviance(requests, expected)
                + deviance(base_requests, requests + base_requests - expected)
            )
        )

    finding = _finding_struct(
        "requests",
        "volume_is_back",
        observed=requests,
        usual=base_requests / col("base_months") * col("months"),
        expected=base_requests / col("base_exposure") * col("exposure"),
        score=_conservative_score(compute_score("months"), compute_score("exposure")),
    )
    return when(
        (least("exposure", "base_exposure") > 0) & (requests + base_requests > 0),
        finding,
    )


def _speed_test(min_sample_weight: float) -> Column:
    """Score raw and parent-adjusted log waits with two-sample z-tests, reporting typical waits in days."""
    weight = col("timed")
    base_weight = col("base_timed")
    log_wait = col("log_wait") / weight
    base_log_wait = col("base_log_wait") / base_weight
    residual_diff = col("excess") / weight - col("base_excess") / base_weight
    std_error = sqrt(col("variance") / weight * (1 / weight + 1 / base_weight))
    finding = _finding_struct(
        "wait_days",
        "speed_is_back",
        observed=expm1(log_wait),
        usual=expm1(base_log_wait),
        expected=expm1(greatest(log_wait - residual_diff, lit(0))),
        score=_conservative_score(log_wait - base_log_wait, residual_diff) / std_error,
    )
    return when(
        (least(weight, base_weight) >= max(min_sample_weight, 1e-9))
        & (col("variance") > 1e-9 * weight),
        finding,
    )


def _filter_significant(tests: DataFrame) -> DataFrame:
    """Keep tests whose absolute score exceeds sqrt(2 ln 10n), which rarely happens by chance among n tests.

    The correction is applied per test family, so the many small slices don't raise the threshold for the few large
    ones.
    """
    with_family = tests.withColumn(
        "kind", struct("metric", "period", *map(isnull, SLICE_COLUMNS))
    )
    thresholds = with_family.groupBy("kind").agg(
        sqrt(2 * log(10 * F.count("*"))).alias("bar")
    )
    return (
        with_family.join(thresholds, "kind")
        .filter(F.abs("score") > col("bar"))
        .select(tests.columns)
    )


def _may_be_sibling_artefact() -> Column:
    """Check whether a finding may be an artefact of another.

    Sibling locations share their parent's total, so the strongest finding biases the others in the opposite
    direction. An event in one side also shifts the city total, and a normal month looks anomalous when its
    year-over-year baseline is an outlier.
    """
    has_location = isnotnull("side")
    score = col("score")
    parent_side = when(isnotnull("area_number"), col("side"))
    sibling_window = Window.partitionBy(
        "metric", "period", "period_start", "sr_type", has_location, parent_side
    )
    opposes_sibling = has_location & (
        (F.max(score).over(sibling_window) + F.min(score).over(sibling_window)) * score
        < 0
    )
    period_window = Window.partitionBy("metric", "period", "period_start")
    max_side_score = F.max(
        when(
            has_location & isnull("sr_type") & isnull("area_number"), F.abs(score)
        ).otherwise(0)
    )
    return (
        opposes_sibling
        | (_is_city_total() & (2 * max_side_score.over(period_window) > F.abs(score)))
        | col("is_back")
    )


def detect_anomalies(
    facts: DataFrame,
    population: DataFrame,
    min_factor: float = MIN_FACTOR,
    min_sample_weight: float = MIN_TIMED_REQUESTS,
) -> DataFrame:
    """Return the periods in which a slice's request volume or typical wait deviated significantly from expectation.

    ``usual`` is the baseline value, and ``expected`` is that value adjusted for the change in the parent slice.
    ``score`` is the distance from the closer of the two in standard deviations. A finding must be statistically
    significant and differ from both values by ``min_factor``, since large samples make trivial effects significant.

    The wait-time test assumes a normally distributed mean, so it runs only where period and baseline both have at
    least ``min_sample_weight`` weighted requests. Possible artefacts of other findings are kept and flagged as
    ``may_be_mirror``.
    """
    last_day = facts.agg(F.max("created_date")).first()[0] or date.today()
    with workspace() as materializer:
        slices = _roll_up_monthly_slices(
            _aggregate_base_grain(facts, last_day, materializer),
            population,
            materializer,
        )
        comparisons = _build_baseline_comparisons(
            _with_city_trend(
                slices.withColumn("has_ended", F.last_day("month") <= last_day)
            )
        )
        test_results = inline(array(_volume_test(), _speed_test(min_sample_weight)))
        columns = (
            *SLICE_COLUMNS,
            "period",
            "period_start",
            col("requests").alias("request_count"),
            test_results,
        )
        tests = materialize(comparisons.select(*columns).dropna(subset="score"))
    is_increase = col("observed") >= min_factor * greatest("usual", "expected")
    is_decrease = col("observed") * min_factor <= least("usual", "expected")
    findings = _filter_significant(tests).filter(is_increase | is_decrease)
    annotated = findings.withColumns(
        {
            "factor": try_divide("observed", "expected"),
            "may_be_mirror": _may_be_sibling_artefact(),
        }
    )
    return annotated.drop("is_back").orderBy(F.abs("score").desc())
