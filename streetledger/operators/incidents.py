"""Cluster requests of the same type into incidents by spatial and temporal proximity.

Pairwise comparison would be quadratic at dense locations, so bounding boxes are compared instead.

1. Bucket requests into space-time grid cells small enough that all requests in a cell are linked.
2. Summarise each cell by its bounding box and its earliest and latest request. For most pairs of
   neighbouring cells, this is enough to confirm or rule out a link.
3. Split the boxes of undecided pairs and compare their child boxes in the same way. Single-point boxes
   are always decidable, so the refinement terminates and the result is exact.
4. Compute the connected components of the linked cells. Each component is an incident.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from streetledger.functions.dates import (
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
)
from streetledger.functions.geo import (
    METRES_PER_DEGREE_EAST,
    METRES_PER_DEGREE_NORTH,
    COORDINATE_COLUMNS,
    squared_distance_metres,
)
from streetledger.functions.ordering import hash_prefixed_keys
from streetledger.operators.components import with_component
from streetledger.operators.skew import skew_join, with_group_aggregates
from streetledger.sources.scratch import Materializer, materialize, workspace

_METRES_PER_DEGREE = dict(
    zip(COORDINATE_COLUMNS, (METRES_PER_DEGREE_NORTH, METRES_PER_DEGREE_EAST))
)

# Side lengths of a cell and a block of cells, in units of the link distance. A cell's diagonal must stay below 1.
_CELL_SIDE = 0.7
_BLOCK_SIDE = 12

# Number of splits per axis for an undecided box. A box with few enough points is split into single points instead.
_SPLITS = 4

# Columns that identify a request's box. ``parent`` is the box it was split from, or -1 for a top-level cell.
_BOX_KEYS = ["parent", "sr_type", "slot", "grid_latitude", "grid_longitude"]
_BOUNDS = [
    f"{corner}_{axis}" for corner in ("low", "high") for axis in COORDINATE_COLUMNS
]
_CELL_PAIR = ["source", "target"]


@dataclass(frozen=True)
class LinkThresholds:
    """Maximum distance and time difference between two directly linked requests."""

    metres: float = 50.0
    hours: int = 24


def _assign_grid_cells(requests: DataFrame, thresholds: LinkThresholds) -> DataFrame:
    cell_side = thresholds.metres * _CELL_SIDE
    slot_micros = thresholds.hours * MICROS_PER_HOUR
    created_micros = col("moment")
    points = requests.select(
        "sr_number",
        "sr_type",
        epoch_micros(col("created_date")).alias("moment"),
        *COORDINATE_COLUMNS,
    )
    return points.withColumns(
        {
            "id": monotonically_increasing_id(),
            "parent": lit(-1),
            "slot": (
                (created_micros - pmod(created_micros, slot_micros)) / slot_micros
            ).cast("bigint"),
            **{
                f"grid_{axis}": rint(col(axis) * (scale / cell_side))
                for axis, scale in _METRES_PER_DEGREE.items()
            },
        }
    )


def _bounding_boxes(points: DataFrame) -> DataFrame:
    """Return one row per box, with its bounds and the time and location of its earliest and latest request."""
    time_and_location = struct("moment", *COORDINATE_COLUMNS)
    boxes = points.groupBy(hash_prefixed_keys(*_BOX_KEYS)).agg(
        F.min("id").alias("box"),
        count("*").alias("size"),
        F.min("sr_number").alias("least_request"),
        *(F.min(axis).alias(f"low_{axis}") for axis in COORDINATE_COLUMNS),
        *(F.max(axis).alias(f"high_{axis}") for axis in COORDINATE_COLUMNS),
        F.min(time_and_location).alias("earliest"),
        F.max(time_and_location).alias("latest"),
    )
    return boxes.drop("key_hash")


def _neighbouring_cells(cells: DataFrame, thresholds: LinkThresholds) -> DataFrame:
    """Return each candidate cell pair (``a``, ``b``) once, joining on blocks that hold a bounded number of cells."""

    def block_index(axis: str, corner: str, margin: float = 0.0) -> Column:
        position = col(f"{corner}_{axis}") * (
            _METRES_PER_DEGREE[axis] / thresholds.metres
        )
        return floor((position + margin) / _BLOCK_SIDE)

    indexed = cells.withColumns(
        {
            "block_slot": col("slot"),
            **{
                f"block_{axis}": block_index(axis, "low") for axis in COORDINATE_COLUMNS
            },
        }
    )
    probes = cells.withColumn("block_slot", explode(array("slot", col("slot") + 1)))
    for axis in COORDINATE_COLUMNS:
        # The low corner of any box within the link distance lies in this range; 0.01 is a rounding tolerance.
        block_range = sequence(
            block_index(axis, "low", -1.01 - _CELL_SIDE),
            block_index(axis, "high", 1.01),
        )
        probes = probes.withColumn(f"block_{axis}", explode(block_range))
    block_key = xxhash64("sr_type", "block_slot", "block_latitude", "block_longitude")
    pairs = (
        probes.withColumn("block", block_key)
        .alias("a")
        .join(indexed.withColumn("block", block_key).alias("b"), "block")
    )
    slot_diff = col("b.slot") - col("a.slot")
    is_in_order = (slot_diff == 1) | ((slot_diff == 0) & (col("a.box") < col("b.box")))
    # Guard against hash collisions between types. An equality would become a second join key and slow the sort.
    is_same_type = col("a.sr_type").between(col("b.sr_type"), col("b.sr_type"))
    unique_pairs = pairs.filter(is_in_order & is_same_type)
    return unique_pairs.withColumns({"source": col("a.box"), "target": col("b.box")})


def _compare_box_pairs(
    pairs: DataFrame, thresholds: LinkThresholds, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the confirmed cell links and the box pairs that remain undecided.

    Box ``b`` is in the same time slot as box ``a`` or the next one, so the time threshold only needs
    to be checked for the latest request of ``a`` and the earliest request of ``b``.
    """

    def axis_gap(axis: str) -> Column:
        a_low, a_high, b_low, b_high = (
            col(f"{box}.{corner}_{axis}") for box in "ab" for corner in ("low", "high")
        )
        return greatest(a_low - b_high, b_low - a_high, lit(0.0))

    latest = col("a.latest")
    earliest = col("b.earliest")
    is_within_time_limit = (
        earliest.moment - latest.moment <= thresholds.hours * MICROS_PER_HOUR
    )
    is_candidate = is_within_time_limit & (
        squared_distance_metres(*map(axis_gap, COORDINATE_COLUMNS))
        <= thresholds.metres**2
    )
    is_confirmed = (
        squared_distance_metres(
            *(latest[axis] - earliest[axis] for axis in COORDINATE_COLUMNS)
        )
        <= thresholds.metres**2
    )
    box_pair = array(
        *(
            struct(*(f"{box}.{name}" for name in ("box", "size", *_BOX_KEYS, *_BOUNDS)))
            for box in "ab"
        )
    )
    classified = checkpoint(
        pairs.filter(is_candidate).select(
            *_CELL_PAIR, when(~is_confirmed, box_pair).alias("in_doubt")
        )
    )
    return classified.filter(isnull("in_doubt")).select(_CELL_PAIR), classified.filter(
        isnotnull("in_doubt")
    )


def _split_undecided_boxes(
    points: DataFrame, undecided: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return the points of the undecided boxes, each reassigned to the child box that contains it."""

    def child_coordinate(axis: str) -> Column:
        low = col(f"low_{axis}")
        high = col(f"high_{axis}")
        bin_index = least(
            floor(try_divide(col(axis) - low, high - low) * _SPLITS), lit(_SPLITS - 1)
        )
        return when(col("size") > _SPLITS**2, bin_index).otherwise(col(axis))

    undecided_boxes = checkpoint(undecided.select(inline("in_doubt")).distinct())
    child_keys = {
        "parent": col("box"),
        **{f"grid_{axis}": child_coordinate(axis) for axis in COORDINATE_COLUMNS},
    }
    return checkpoint(
        skew_join(points, undecided_boxes, _BOX_KEYS, by="id")
        .withColumns(child_keys)
        .select(points.columns)
    )


def _child_box_pairs(undecided: DataFrame, child_boxes: DataFrame) -> DataFrame:
    parent_a, parent_b = (col("in_doubt")[index]["box"] for index in (0, 1))
    with_a_children = undecided.join(
        child_boxes.alias("a"), col("a.parent") == parent_a
    )
    return with_a_children.join(child_boxes.alias("b"), col("b.parent") == parent_b)


def _find_linked_cells(
    points: DataFrame,
    cells: DataFrame,
    thresholds: LinkThresholds,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the cell pairs connected by at least one pair of linked requests."""
    confirmed, undecided = _compare_box_pairs(
        _neighbouring_cells(cells, thresholds), thresholds, checkpoint
    )
    links = [confirmed]
    while not undecided.isEmpty():
        points = _split_undecided_boxes(points, undecided, checkpoint)
        confirmed, still_undecided = _compare_box_pairs(
            _child_box_pairs(undecided, checkpoint(_bounding_boxes(points))),
            thresholds,
            checkpoint,
        )
        undecided = still_undecided.join(confirmed, _CELL_PAIR, "left_anti")
        links.append(confirmed)
    return reduce(DataFrame.union, links)


def link_incidents(
    requests: DataFrame, thresholds: LinkThresholds = LinkThresholds()
) -> DataFrame:
    """Label each request with its incident's ID (the lowest request number), size and start time.

    ``requests`` must have one row per ``sr_number``, each with a type, a creation time and both coordinates.
    """
    with workspace() as checkpoint:
        points = checkpoint(_assign_grid_cells(requests, thresholds))
        cells = checkpoint(_bounding_boxes(points))
        cell_stats = cells.select(
            *_BOX_KEYS, "box", "size", "least_request", "earliest.moment"
        )
        with workspace() as checkpoint_links:
            components = with_component(
                cell_stats,
                "box",
                _find_linked_cells(points, cells, thresholds, checkpoint_links),
                checkpoint,
            )
        incidents = with_group_aggregates(
            checkpoint(components),
            "component",
            "box",
            F.min("least_request").alias("incident_id"),
            F.sum("size").alias("incident_size"),
            from_epoch_micros(F.min("moment")).alias("incident_start"),
        )
        labelled = skew_join(points, incidents, _BOX_KEYS, by="id")
        return materialize(
            labelled.select(
                "sr_number", "incident_id", "incident_size", "incident_start"
            )
        )
