"""Fast approximate aggregates from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from streetledger.functions.dates import month_start
from streetledger.functions.text import normal_address
from streetledger.operators.changes import compute_table_digest
from streetledger.operators.joins import with_side
from streetledger.reports.completion import PERCENTILES
from streetledger.sources import tables
from streetledger.sources.inputs import Inputs
from streetledger.sources.warehouse import TableSpec, Table, Warehouse

DAILY_SKETCHES = TableSpec(
    "daily_request_sketches",
    {
        "created_date": "date",
        "side": "string",
        "sr_category": "string",
        "sketch": "binary",
    },
    month_of="created_date",
)

GRAINS = {
    "month_side_category": ["month_start", "side", "sr_category"],
    "month": ["month_start"],
    "side": ["side"],
    "category": ["sr_category"],
}

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# With this many counters, the frequent-items sketch overestimates by at most 0.022% of the total row count.
_COUNTERS = 10_000

# Pre-merge the per-task sketches into this many buckets so that no single task receives them all.
_MERGE_BUCKETS = 256


def daily_sketches(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the requests for each day, side and category."""
    # Hash the request number first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sr_number"), _REGISTER_BITS)
    return (
        with_side(facts, population)
        .groupBy("created_date", "side", "sr_category")
        .agg(sketch.alias("sketch"))
    )


def update_sketches(warehouse: Warehouse, inputs: Inputs) -> Table:
    """Incrementally refresh the stored sketches from history.

    If history is a table in the warehouse or the input folder, only its rewritten months are read. History in
    plain files is reread in full when any file changes. With no history, existing sketches are left unchanged.
    """
    sketches = warehouse[DAILY_SKETCHES]
    history = inputs.history_if_any
    warehouses = warehouse, Warehouse(inputs.spark, inputs.folder)
    history_table = next(
        (
            candidate[tables.PROCESSED]
            for candidate in warehouses
            if candidate[tables.PROCESSED].exists()
        ),
        None,
    )
    if not history_table and not history.inputFiles() and sketches.exists():
        return sketches
    population = inputs.population
    population_digest = compute_table_digest(population)
    population_changed = sketches.note("sides") != population_digest
    if history_table:
        return sketches.follow(
            history_table,
            lambda facts: daily_sketches(facts, population),
            population_changed,
            sides=population_digest,
        )
    metadata_cols = (
        f"_metadata.{name}"
        for name in ("file_path", "file_size", "file_modification_time")
    )
    files_digest = compute_table_digest(
        inputs.history.select(*metadata_cols).distinct()
    )
    if population_changed or sketches.note("files") != files_digest:
        sketches.replace(
            daily_sketches(history, population),
            sides=population_digest,
            files=files_digest,
        )
    return sketches


def estimate_unique_requests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct requests at each of the ``GRAINS``. Duplicate sketches do not affect the result."""
    finest_grain_cols = GRAINS["month_side_category"]
    monthly_groups = sketches.withColumn(
        "month_start", month_start("created_date")
    ).groupBy(finest_grain_cols)

    def build_grain_key(grain: str) -> Column:
        key_cols = (
            when(lit(name in GRAINS[grain]), col(name)).alias(name)
            for name in finest_grain_cols
        )
        return struct(lit(grain).alias("grain"), *key_cols)

    grain_keys = inline(array(*map(build_grain_key, GRAINS)))
    sketches_by_grain = monthly_groups.agg(
        hll_union_agg("sketch").alias("sketch")
    ).select("sketch", grain_keys)
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_by_grain.groupBy("grain", *finest_grain_cols).agg(
        estimate.alias("request_estimate")
    )


def completion_quantiles(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Estimate row-level completion time percentiles for each category, per side and across all sides."""
    completed = with_side(facts.filter(isnotnull("completion_days")), population)
    quantiles = percentile_approx(
        "completion_days", [p / 100 for p in PERCENTILES], _QUANTILE_ACCURACY
    )
    group_stats = completed.groupingSets(
        [["sr_category", "side"], ["sr_category"]], "sr_category", "side"
    ).agg(
        (grouping("side") == 1).alias("all_sides"),
        count("*").alias("row_count"),
        quantiles.alias("days"),
    )
    percentile_cols = (
        col("days")[index].alias(f"p{percent}_days")
        for index, percent in enumerate(PERCENTILES)
    )
    return group_stats.select(
        "sr_category", "all_sides", "side", "row_count", *percentile_cols
    )


def frequent_address_types(raw: DataFrame) -> DataFrame:
    """Find the (address, type) pairs that make up at least 0.1% of rows, in one scan and without shuffling rows.

    The sketch never underestimates counts, so there are no false negatives.
    """
    threshold_denominator = 1_000
    pairs = raw.select(
        normal_address(col("street_address")).alias("address"), "sr_type"
    ).dropna()
    max_items_tracked = lit(_COUNTERS)
    partial_sketches = (
        pairs.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            call_function(
                "approx_top_k_accumulate",
                to_json(struct(pairs.columns)),
                max_items_tracked,
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_items = merged_sketch.select(
        "rows",
        inline(
            call_function(
                "approx_top_k_estimate", col("sketch"), lit(2 * threshold_denominator)
            )
        ),
    )
    frequent_pairs = top_items.filter(
        col("count") * threshold_denominator >= col("rows")
    ).withColumn("pair", from_json("item", pairs.schema))
    return frequent_pairs.select("pair.*", col("count").alias("row_estimate"))
