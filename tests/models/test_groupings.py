"""Validate depot placement and area clustering against NumPy reference calculations."""

import numpy as np
import pytest

from streetledger.models import depots, queries
from streetledger.schemas import PROCESSED
from tests.support.comparing import assert_same_rows, run_sql
from tests.support.rows import fact

METRES_PER_DEGREE = np.array([111_000, 79_000])


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_depots_are_at_centroids_of_assigned_requests(spark, data_dir):
    depots_pdf = (
        queries.place_crew_depots(spark, data_dir)
        .toPandas()
        .sort_values(["latitude", "longitude"])
    )
    city_requests_pdf = run_sql(
        data_dir,
        """SELECT DISTINCT sr_number, latitude, longitude FROM request_history
        WHERE latitude BETWEEN 44 AND 45.5 AND longitude BETWEEN -32.5 AND -31""",
    ).df()
    request_coords, depot_coords = (
        pdf[["latitude", "longitude"]].to_numpy() * METRES_PER_DEGREE
        for pdf in (city_requests_pdf, depots_pdf)
    )
    distances = np.linalg.norm(request_coords[:, None] - depot_coords, axis=2)
    assert list(depots_pdf.depot_no) == list(range(1, 13))
    for index, depot in enumerate(depots_pdf.itertuples()):
        is_assigned = distances.argmin(axis=1) == index
        assert depot.request_count == is_assigned.sum()
        assert depot.mean_metres == pytest.approx(
            distances[is_assigned, index].mean(), abs=1e-6
        )
        assert (
            np.linalg.norm(
                request_coords[is_assigned].mean(axis=0) - depot_coords[index]
            )
            <= 100
        )
    assert (distances.min(axis=1) ** 2).sum() <= 0.12 * (
        (request_coords - request_coords.mean(axis=0)) ** 2
    ).sum()


def test_each_distinct_location_gets_a_depot_when_fewer_locations_than_depots(frame):
    latitudes = [44.7, 44.7, 44.7, 44.700001, 44.9, 0.0]
    facts_df = frame(
        PROCESSED,
        *(fact(str(i), latitude=latitude) for i, latitude in enumerate(latitudes)),
    )
    expected = [
        (1, 44.7, -31.7, 3, 0.0),
        (2, 44.700001, -31.7, 1, 0.0),
        (3, 44.9, -31.7, 1, 0.0),
    ]
    assert_same_rows(depots.place_depots(facts_df, 12), expected)


def test_single_location_gets_single_depot(frame):
    assert_same_rows(
        depots.place_depots(frame(PROCESSED, fact()), 12), [(1, 44.7, -31.7, 1, 0.0)]
    )


def test_areas_are_assigned_to_nearest_centroid_with_inertia_no_worse_than_grouping_by_side(
    spark, data_dir
):
    clusters_pdf = (
        queries.cluster_areas_by_request_mix(spark, data_dir)
        .toPandas()
        .set_index("area_number")
        .sort_index()
    )
    counts_pdf = run_sql(
        data_dir,
        """SELECT area_number, side, sr_type, count(DISTINCT sr_number) AS n
        FROM request_history JOIN area_population USING (area_number) GROUP BY ALL""",
    ).df()
    type_counts = counts_pdf.pivot_table("n", "area_number", "sr_type", fill_value=0)
    profiles = type_counts.div(type_counts.sum(axis=1), axis=0)
    sides = counts_pdf.groupby("area_number").side.first()
    centroids = profiles.groupby(clusters_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert clusters_pdf.request_count.to_dict() == type_counts.sum(axis=1).to_dict()
    assert (
        list(clusters_pdf.cluster_no.unique()) == list(range(1, len(centroids) + 1))
        and len(centroids) <= sides.nunique()
    )
    assert list(clusters_pdf.cluster_no) == list(distances.argmin(axis=1) + 1)
    assert np.allclose(clusters_pdf.centre_distance, distances.min(axis=1))
    baseline_inertia = (
        ((profiles - profiles.groupby(sides).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (clusters_pdf.centre_distance**2).sum() <= baseline_inertia + 1e-12
