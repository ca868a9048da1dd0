"""Geographic reports: request density by grid cell, hotspot regions and top addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    try_add,
    zeroifnull,
)

from streetledger.functions.geo import MAP_CELL_COLUMNS, has_both_coordinates, map_cell
from streetledger.functions.ordering import top_name_by_amount
from streetledger.functions.text import normal_address
from streetledger.operators.components import with_component
from streetledger.operators.counting import (
    counts_with_parent_totals,
    count_distinct_requests,
)
from streetledger.operators.skew import with_group_aggregates
from streetledger.sources.scratch import materialize

# Offsets to four of a cell's eight neighbours. Adjacency is symmetric, so these cover every pair.
_NEIGHBOUR_STEPS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def _with_map_cell(facts: DataFrame) -> DataFrame:
    return facts.filter(has_both_coordinates()).withColumns(map_cell())


def density_grid(facts: DataFrame) -> DataFrame:
    """Return the request count, mean completion time and most requested type for each grid cell."""
    return (
        counts_with_parent_totals(_with_map_cell(facts), MAP_CELL_COLUMNS, "sr_type")
        .groupBy(MAP_CELL_COLUMNS)
        .agg(
            F.max("parent_count").alias("request_count"),
            F.max("parent_avg_days").alias("avg_days"),
            top_name_by_amount(col("sr_type"), col("request_count")).alias("top_type"),
            F.max("request_count").alias("top_type_count"),
        )
    )


def _adjacent_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return one row for each pair of cells that share an edge or a corner."""
    neighbour_coords = (
        struct(
            *(
                try_add(axis, lit(offset)).alias(axis)
                for axis, offset in zip(MAP_CELL_COLUMNS, step)
            )
        )
        for step in _NEIGHBOUR_STEPS
    )
    neighbours = cells.select(
        col("cell").alias("source"), inline(array(*neighbour_coords))
    )
    return neighbours.join(
        cells.select(*MAP_CELL_COLUMNS, col("cell").alias("target")), MAP_CELL_COLUMNS
    )


def hotspot_regions(facts: DataFrame, min_factor: int = 2) -> DataFrame:
    """Group cells with at least ``min_factor`` times the mean request count into connected regions."""
    counts = (
        _with_map_cell(facts).groupBy(MAP_CELL_COLUMNS).agg(count_distinct_requests())
    )
    cells = materialize(counts.withColumn("cell", monotonically_increasing_id()))
    cell_count, total_requests = cells.agg(
        count("*"), zeroifnull(F.sum("request_count"))
    ).first()
    hotspots = cells.filter(
        col("request_count").cast("decimal(19,0)") * cell_count
        >= total_requests * min_factor
    )
    regions = with_group_aggregates(
        materialize(with_component(hotspots, "cell", _adjacent_cell_pairs(hotspots))),
        "component",
        "cell",
        F.min(
            struct(col("cell_y").alias("region_y"), col("cell_x").alias("region_x"))
        ).alias("region"),
        count("*").alias("region_cells"),
        F.sum("request_count").alias("region_requests"),
    )
    return regions.select(
        *MAP_CELL_COLUMNS,
        "request_count",
        "region.*",
        "region_cells",
        "region_requests"
    )


def busiest_addresses(facts: DataFrame, top_n: int) -> DataFrame:
    """Return each area's ``top_n`` addresses by request count, after normalising case and whitespace."""
    keys = ["area_number", "address"]
    normalised = facts.withColumn(
        "address", normal_address(col("street_address"))
    ).dropna(subset=keys)
    # Use grouping sets: two distinct counts in one aggregate would shuffle every row three times instead of two.
    grouped = normalised.groupingSets(
        [[*keys, "sr_number"], [*keys, "sr_type"]], *keys, "sr_number", "sr_type"
    )
    date_ranges = grouped.agg(
        F.min("created_date").alias("first_day"),
        F.max("created_date").alias("last_day"),
    )
    addresses = date_ranges.groupBy(keys).agg(
        count("sr_number").alias("request_count"),
        count("sr_type").alias("type_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    rank = row_number().over(
        Window.partitionBy("area_number").orderBy(desc("request_count"), "address")
    )
    ranked = addresses.select(
        "area_number", rank.alias("address_rank"), *addresses.columns[1:]
    )
    return ranked.filter(col("address_rank") <= top_n)
