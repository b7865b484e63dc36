"""Test spatial joins against brute-force pairwise comparison."""

import math
import random

import pytest

from hazeline.operators.neighbourhoods import build_neighbourhoods
from hazeline.operators.spatial import find_nearest_sites, find_neighbours_within
from tests.archives import make_df
from tests.compare import assert_same_rows

POSITIONS_SCHEMA = "location_name string, latitude double, longitude double"


def haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def generate_points(seed, points_per_cluster):
    """Generate random point clusters around a town, the North Pole, the antimeridian and (0, 0)."""
    rng = random.Random(seed)

    def sample_nearby_point(latitude, longitude, lon_jitter):
        wrapped_lon = (
            longitude + rng.uniform(-lon_jitter, lon_jitter) + 180
        ) % 360 - 180
        return min(90.0, latitude + rng.uniform(-0.04, 0.04)), wrapped_lon

    clusters = ((46.5, 22, 0.05), (89.98, 0, 180), (-17, 180, 0.04), (0, 0, 0.04))
    return [
        sample_nearby_point(*cluster)
        for cluster in clusters
        for _ in range(points_per_cluster)
    ]


def make_positions_df(spark, points):
    return make_df(
        spark,
        POSITIONS_SCHEMA,
        [(str(index), *point) for index, point in enumerate(points)],
    )


@pytest.mark.parametrize("chunk_points", [3, 512])
def test_finds_all_neighbour_pairs_within_radius(spark, chunk_points):
    points = generate_points(1, 40) + [(46.5, 22.0)] * 3
    expected = [
        (str(i), str(j), *points[i], haversine_km(points[i], points[j]))
        for i in range(len(points))
        for j in range(len(points))
        if i != j and haversine_km(points[i], points[j]) <= 2
    ]
    assert_same_rows(
        find_neighbours_within(
            make_positions_df(spark, points), chunk_points=chunk_points
        ),
        expected,
    )


@pytest.mark.parametrize(
    "sites",
    [
        generate_points(2, 150),
        [(-46.5, -158.0)],
        [(10.0, 21.0), (10.0, 19.0), (10.000001, 19.0)],
    ],
    ids=["clusters", "antipode", "ties"],
)
def test_finds_nearest_site_at_any_distance(spark, sites):
    rng = random.Random(3)
    worldwide_points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)
    ]
    points = [*generate_points(4, 20), *worldwide_points, (10.0, 20.0), (46.5, 22.0)]
    expected = []
    for index, point in enumerate(points):
        distance_m, site = min(
            (round(haversine_km(point, site) * 1000), site) for site in sites
        )
        expected.append((str(index), *site, distance_m))
    assert_same_rows(
        find_nearest_sites(
            make_positions_df(spark, points), make_positions_df(spark, sites)
        ),
        expected,
    )


@pytest.mark.parametrize("direct_pairs", [1, 64])
def test_neighbourhoods_cover_each_pair_within_radius_exactly_once(spark, direct_pairs):
    boundary_points = [
        (10 + math.degrees(km / 6371), 5.0) for km in (0, 1e-8, 2 - 1e-7, 2 + 1e-7)
    ]
    points = generate_points(5, 150) + boundary_points
    neighbourhoods = build_neighbourhoods(
        make_positions_df(spark, points + points[:9]), direct_pairs=direct_pairs
    )
    neighbours_df = neighbourhoods.members.selectExpr(
        "spot AS other", "group AS nearby"
    )
    pairs = (
        neighbourhoods.members.join(neighbourhoods.links, "group")
        .join(neighbours_df, "nearby")
        .select("spot", "other")
        .collect()
    )
    actual = sorted(
        tuple(tuple(map(float, position_key.split(","))) for position_key in pair)
        for pair in pairs
    )
    assert actual == sorted(
        (a, b) for a in points for b in points if haversine_km(a, b) <= 2
    )


def test_dense_cluster_within_radius_produces_few_links(spark):
    rng = random.Random(6)
    points = [(rng.uniform(45, 45.009), rng.uniform(19, 19.0127)) for _ in range(2000)]
    assert build_neighbourhoods(make_positions_df(spark, points)).links.count() <= 64
