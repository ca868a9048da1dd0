"""Infer area boundaries from requests that have both coordinates and an area label.

Each request counts as a vote for its area in grids of several resolutions. A location is assigned the majority
area of the smallest enclosing cell that has one, so dense data gives precise boundaries and is robust to label
noise, while sparse data falls back to coarser cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from streetledger.functions.geo import MAP_CELL_COLUMNS, map_cell
from streetledger.functions.ordering import top_name_by_amount
from streetledger.operators.joins import broadcast_if_small
from streetledger.operators.skew import skew_join
from streetledger.sources.scratch import materialize

# The smallest cells are about 50 metres across.
_CELLS_PER_DEGREE = 2048

# At each zoom level, cells are 2**zoom times as wide as the smallest cells.
_ZOOM_LEVELS = [0, 2, 3, 4, 5, 6, 8, 11]

_ZOOMED_CELL_COLUMNS = ["zoom", "zoomed_y", "zoomed_x"]


def _explode_zoom_levels(cells: DataFrame) -> DataFrame:
    zoomed_columns = {
        f"zoomed_{axis}": call_function("shiftright", col(f"cell_{axis}"), col("zoom"))
        for axis in "yx"
    }
    return cells.withColumn("zoom", explode(lit(_ZOOM_LEVELS))).withColumns(
        zoomed_columns
    )


def _leader() -> Column:
    return top_name_by_amount(col("community_area"), col("votes"))


def _get_top_area_per_cell(votes: DataFrame) -> DataFrame:
    """Return the area with the most votes per cell and zoom level, flagging cells with no majority."""
    vote_counts = (
        _explode_zoom_levels(votes)
        .groupBy(*_ZOOMED_CELL_COLUMNS, "community_area")
        .agg(F.sum("votes").alias("votes"))
    )
    is_disputed = 2 * F.max("votes") <= F.sum("votes")
    return vote_counts.groupBy(_ZOOMED_CELL_COLUMNS).agg(
        _leader().alias("winner"), is_disputed.alias("is_disputed")
    )


def predict_areas(train_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``predicted_area`` to requests with coordinates. Return no rows if the training data is empty.

    Both inputs are first aggregated to map cells, and the per-cell predictions are then joined back to the requests.
    """
    cell_columns = map_cell(_CELLS_PER_DEGREE)
    by_cell_and_area = train_df.withColumns(cell_columns).groupBy(
        *MAP_CELL_COLUMNS, "community_area"
    )
    votes = materialize(by_cell_and_area.agg(count("*").alias("votes")))
    most_common_area = (
        votes.groupBy("community_area")
        .agg(F.sum("votes").alias("votes"))
        .agg(_leader())
        .scalar()
    )
    requests_with_cell = requests.withColumns(cell_columns)
    best_area = F.min(
        when(isnotnull("winner"), struct("is_disputed", "zoom", "winner"))
    )["winner"]
    predictions = materialize(
        _explode_zoom_levels(requests_with_cell.select(MAP_CELL_COLUMNS).distinct())
        .join(
            broadcast_if_small(materialize(_get_top_area_per_cell(votes))),
            _ZOOMED_CELL_COLUMNS,
            "left",
        )
        .groupBy(MAP_CELL_COLUMNS)
        .agg(best_area.alias("winner"))
        .select(
            *MAP_CELL_COLUMNS,
            coalesce("winner", most_common_area).alias("predicted_area"),
        )
        .dropna(subset="predicted_area")
    )
    return skew_join(
        requests_with_cell, predictions, MAP_CELL_COLUMNS, by="sr_number"
    ).select(*requests.columns, "predicted_area")
