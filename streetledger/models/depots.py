"""Choose crew depot sites by minimising the squared distance to historical requests.

Spark ML's k-means runs its iterations on a weighted grid, whose size depends on the city's extent rather than
the number of requests. Lloyd iterations over all points then refine the sites, usually converging in one pass.
"""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    element_at,
    greatest,
    least,
    lit,
    sqrt,
)

from streetledger.functions.geo import (
    MAP_CELL_COLUMNS,
    METRES_PER_DEGREE_EAST,
    METRES_PER_DEGREE_NORTH,
    COORDINATE_COLUMNS,
    map_cell,
    squared_distance_metres,
)
from streetledger.sources.scratch import materialize

Site = tuple[float, float]

# A site has converged when it is within this distance of the centroid of its assigned points.
CONVERGENCE_TOLERANCE_METRES = 75.0

_CELLS_PER_DEGREE = 500


@dataclass(frozen=True)
class CityBoundingBox:
    """Valid coordinate ranges for the city. Zeroed and swapped coordinates fall outside them."""

    latitude: tuple[float, float] = (44.0, 45.5)
    longitude: tuple[float, float] = (-32.5, -31.0)


def _initialise_sites(points: DataFrame, n_depots: int) -> list[Site]:
    position = array(
        avg("latitude") * METRES_PER_DEGREE_NORTH,
        avg("longitude") * METRES_PER_DEGREE_EAST,
    )
    by_cell = points.withColumns(map_cell(_CELLS_PER_DEGREE)).groupBy(MAP_CELL_COLUMNS)
    grid = materialize(
        by_cell.agg(
            array_to_vector(position).alias("features"), count("*").alias("weight")
        )
    )
    if n_depots == 1 or grid.isEmpty():
        return [(0.0, 0.0)]
    # The default solver fails when it finds fewer than k centroids.
    k_means = KMeans(
        k=n_depots,
        weightCol="weight",
        solver="row",
        tol=CONVERGENCE_TOLERANCE_METRES * 2 / 3,
        maxIter=200,
        seed=1,
    )
    centroids = (centroid.tolist() for centroid in k_means.fit(grid).clusterCenters())
    return sorted(
        (north / METRES_PER_DEGREE_NORTH, east / METRES_PER_DEGREE_EAST)
        for north, east in centroids
    )


def _assign_nearest_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    """Add the nearest site's ``depot_no`` and the ``squared`` distance to it. Ties go to the lowest depot number."""
    squared_distances = array(
        *(
            squared_distance_metres(col("latitude") - lat, col("longitude") - lon)
            for lat, lon in sites
        )
    )
    min_squared = array_min("squares")
    with_distances = points.withColumn("squares", squared_distances)
    return with_distances.withColumns(
        {
            "squared": min_squared,
            "depot_no": array_position("squares", min_squared).cast("int"),
        }
    )


def _clamped_mean(axis: str) -> Column:
    """Return the mean clamped to [min, max], so identical points yield their exact coordinate despite rounding."""
    return least(greatest(avg(axis), F.min(axis)), F.max(axis))


def _distance_metres(a: Site, b: Site) -> float:
    return math.hypot(
        (a[0] - b[0]) * METRES_PER_DEGREE_NORTH, (a[1] - b[1]) * METRES_PER_DEGREE_EAST
    )


def _refine_sites(points: DataFrame, sites: list[Site], n_depots: int) -> list[Site]:
    """Run Lloyd iterations until convergence, seeding each missing site at the point farthest from any site."""
    while True:
        centroid_rows = (
            _assign_nearest_site(points, sites)
            .groupBy("depot_no")
            .agg(*map(_clamped_mean, COORDINATE_COLUMNS))
            .collect()
        )
        centroids = {
            sites[depot_no - 1]: (lat, lon) for depot_no, lat, lon in centroid_rows
        }
        has_converged = all(
            _distance_metres(site, centroid) <= CONVERGENCE_TOLERANCE_METRES
            for site, centroid in centroids.items()
        )
        if not centroids or (has_converged and len(centroids) == n_depots):
            return sites
        sites = sorted(centroids.values())
        if len(sites) < n_depots:
            farthest = (
                _assign_nearest_site(points, sites)
                .filter(col("squared") > 0)
                .orderBy(desc("squared"), *COORDINATE_COLUMNS)
                .first()
            )
            if farthest is None:
                return sites
            sites = sorted([*sites, (farthest.latitude, farthest.longitude)])


def place_depots(
    facts: DataFrame, n_depots: int, bounds: CityBoundingBox = CityBoundingBox()
) -> DataFrame:
    """Return depot sites numbered from south to north, each with its request count and mean request distance."""
    in_city = facts.filter(
        col("latitude").between(*bounds.latitude)
        & col("longitude").between(*bounds.longitude)
    )
    points = materialize(
        in_city.select(*COORDINATE_COLUMNS, "sr_number")
        .distinct()
        .select(COORDINATE_COLUMNS)
    )
    sites = _refine_sites(points, _initialise_sites(points, n_depots), n_depots)
    degrees_by_axis = dict(zip(COORDINATE_COLUMNS, map(list, zip(*sites))))
    coordinates = (
        element_at(lit(degrees), col("depot_no")).alias(axis)
        for axis, degrees in degrees_by_axis.items()
    )
    by_depot = _assign_nearest_site(points, sites).groupBy("depot_no")
    depot_stats = by_depot.agg(
        count("*").alias("request_count"), avg(sqrt("squared")).alias("mean_metres")
    )
    return depot_stats.select("depot_no", *coordinates, "request_count", "mean_metres")
