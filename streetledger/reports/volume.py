"""Request volume reports by geography and category."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from streetledger.functions.ordering import top_name_by_amount
from streetledger.operators.counting import (
    counts_with_parent_totals,
    count_distinct_requests,
    request_stats,
    request_stats_by_levels,
)
from streetledger.operators.joins import broadcast_if_small, with_side

HIERARCHY = ["sr_category", "sr_subcategory", "sr_type"]
DASHBOARD_FILTERS = ["year_number", "side", "sr_category", "status"]


def _per_10000(count_column: str, population_column: str) -> Column:
    return try_divide(col(count_column) * 10_000, population_column)


def _with_quarter_and_side(facts: DataFrame, population: DataFrame) -> DataFrame:
    return with_side(facts, population).withColumn(
        "quarter_start", trunc("created_date", "quarter")
    )


def side_scorecard(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Return each side's population, total and open requests, rate per 10,000 residents and mean completion time."""
    sides = population.groupBy("side").agg(F.sum("population").alias("population"))
    stats = request_stats(with_side(facts, population, "inner"), "side")
    return (
        sides.join(stats, "side", "left")
        .fillna(0, ["request_count", "completed_count"])
        .select(
            "side",
            "population",
            "request_count",
            (col("request_count") - col("completed_count")).alias("open_count"),
            _per_10000("request_count", "population").alias("per_10000"),
            "avg_days",
        )
    )


def by_side_and_area(
    facts: DataFrame, population: DataFrame, areas: DataFrame
) -> DataFrame:
    """Count requests per quarter and area, with the side total and the area's rank within its side."""
    parent_keys = ["quarter_start", "side"]
    counts = counts_with_parent_totals(
        _with_quarter_and_side(facts, population), parent_keys, "area_number"
    )
    area_names = broadcast_if_small(
        areas.withColumnRenamed("area_numbe", "area_number")
    )
    return counts.join(area_names, "area_number", "left").select(
        "quarter_start",
        "area_number",
        "side",
        "community",
        "request_count",
        col("parent_count").alias("side_request_count"),
        F.rank()
        .over(Window.partitionBy(parent_keys).orderBy(desc("request_count")))
        .alias("area_rank"),
    )


def by_side_and_category(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Count requests per quarter, side and category, with their share of the side total."""
    parent_keys = ["quarter_start", "side"]
    counts = counts_with_parent_totals(
        _with_quarter_and_side(facts, population), parent_keys, "sr_category"
    )
    share = col("request_count") / col("parent_count")
    return counts.select(
        *parent_keys, "sr_category", "request_count", share.alias("side_share")
    )


def per_capita(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute requests per 10,000 residents for each area and its side."""
    counts = counts_with_parent_totals(
        with_side(facts, population, "inner"), ["side"], "area_number"
    )
    side_window = Window.partitionBy("side")
    areas = population.join(counts, ["area_number", "side"], "left").fillna(
        0, ["request_count", "parent_count"]
    )
    return areas.select(
        "area_number",
        "side",
        "population",
        "request_count",
        _per_10000("request_count", "population").alias("per_10000"),
        F.sum("population").over(side_window).alias("side_population"),
        F.max("parent_count").over(side_window).alias("side_request_count"),
    ).withColumn("side_per_10000", _per_10000("side_request_count", "side_population"))


def top_category_per_side(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Return each side's most requested category and the most requested subcategory within it."""
    categorised = with_side(facts.dropna(subset="sr_category"), population, "inner")
    subcategory = col("sr_subcategory")
    request_count = col("request_count")
    categories = (
        counts_with_parent_totals(
            categorised, ["side", "sr_category"], "sr_subcategory"
        )
        .groupBy("side", "sr_category")
        .agg(
            F.max("parent_count").alias("category_requests"),
            top_name_by_amount(subcategory, request_count).alias("sr_subcategory"),
            F.max(when(subcategory.isNotNull(), request_count).otherwise(0)).alias(
                "subcategory_requests"
            ),
        )
    )
    rank = row_number().over(
        Window.partitionBy("side").orderBy(desc("category_requests"), "sr_category")
    )
    return categories.withColumn("place", rank).filter(col("place") == 1).drop("place")


def hierarchy_totals(facts: DataFrame) -> DataFrame:
    """Roll up row and request counts by category, subcategory and type, with each group's share of its parent."""
    depths = range(len(HIERARCHY) + 1)
    stats = request_stats_by_levels(
        facts, HIERARCHY, [HIERARCHY[:depth] for depth in depths]
    )
    stats_with_depth = stats.withColumn("depth", len(HIERARCHY) - bit_count("totalled"))
    grand_total_placeholder = facts.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("depth")
    )
    levels = (
        stats_with_depth.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("depth", *HIERARCHY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", "request_count")
            )
        )
    )
    # Row counts are additive, so a parent's count is the sum of its children's counts.
    parent_keys = [
        when(col("depth") > level, col(name))
        for level, name in enumerate(HIERARCHY[:-1], 1)
    ]
    share = try_divide(
        "row_count", F.sum("row_count").over(Window.partitionBy("depth", *parent_keys))
    )
    return levels.withColumn("parent_share", when(col("depth") > 0, share))


def dashboard_cube(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Build a cube of distinct request counts and completion time over the dashboard's four filter dimensions."""
    dimensions = DASHBOARD_FILTERS
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    enriched = with_side(facts, population).withColumn(
        "year_number", year("created_date")
    )
    return request_stats_by_levels(enriched, dimensions, grouping_sets).drop(
        "row_count"
    )


def type_concentration(
    facts: DataFrame, min_requests: int = 10, min_factor: int = 2
) -> DataFrame:
    """Compare the request count per area and type with the count expected from the citywide type mix."""
    counts = (
        facts.dropna(subset="area_number")
        .groupBy("area_number", "sr_type")
        .agg(count_distinct_requests())
    )
    # Cast to decimal: products of totals overflow 64-bit integers long before the totals do.
    request_count = col("request_count").cast("decimal(18,0)")

    def sum_by(*keys: str) -> Column:
        return (
            F.sum("request_count").over(Window.partitionBy(*keys)).cast("decimal(18,0)")
        )

    marginals = counts.withColumns(
        {
            "product": sum_by("area_number") * sum_by("sr_type"),
            "city": counts.agg(F.sum("request_count")).scalar(),
        }
    )
    expected = col("product").cast("double") / col("city")
    is_overrepresented = (
        request_count * col("city").cast("decimal(18,0)") >= col("product") * min_factor
    )
    return marginals.select(
        *counts.columns,
        expected.alias("expected_count"),
        (col("request_count") / expected).alias("concentration"),
        ((request_count >= min_requests) & is_overrepresented).alias("is_notable"),
    )
