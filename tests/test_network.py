"""Test graph algorithms and linear solvers against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hazeline.operators.graph import connected_components, find_nearest_origins
from hazeline.operators.linear import solve
from hazeline.queries.definitions import get_definition_sql
from hazeline.queries.operations import network_bias_fit
from hazeline.queries.places import (
    monitor_hop_distance,
    neighbour_outliers,
    silent_location_infill,
    smog_events,
)
from tests.archives import hours_after_start, make_df, make_sensor_row, write_archive
from tests.compare import assert_same_rows, run_sql_definition, run_duckdb_query


def compute_hop_counts(start, get_neighbours):
    """Return the minimum hop count from `start` to each reachable node, using breadth-first search."""
    hop_counts, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in hop_counts:
                hop_counts[neighbour] = hop_counts[node] + 1
                queue.append(neighbour)
    return hop_counts


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(source)
    return adjacency


def nearest(origins, adjacency):
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in compute_hop_counts(origin, adjacency.__getitem__).items():
            candidates_by_node[node].append((hops, origin))
    return {node: min(candidates) for node, candidates in candidates_by_node.items()}


@pytest.fixture(scope="module")
def crowded_archive(tmp_path_factory):
    """Archive with points 1.7 km apart on a line, most shared by several locations, plus one invalid position."""
    rng, readings = random.Random(4), []
    for location in range(36):
        position = {
            "location_latitude": (
                45 + 0.015 * rng.choice((0, 0, 0, 1, 2, 3, 4, 5, 9)) if location else 99
            )
        }
        for day in range(3):
            for hour in rng.sample(range(24), rng.choice((3, 3, 20))):
                value = (
                    rng.choice((40, 90))
                    if rng.random() < 0.2
                    else rng.choice((-5, 10, 20, 30))
                )
                readings.append(
                    make_sensor_row(
                        24 * day + hour,
                        value,
                        location_name=f"place {location}",
                        **position,
                    )
                )
    monitors = [
        {"location_name": f"place {location}", "hour_timestamp": hours_after_start(0)}
        for location in (0, 7, 8, 21)
    ]
    return write_archive(
        tmp_path_factory.mktemp("crowded"),
        sensor_readings=readings,
        monitor_hours=monitors,
    )


@pytest.fixture(scope="module")
def town_archive(tmp_path_factory):
    """Archive of densely packed locations with distinct coordinates, spanning several times the neighbour radius."""
    rng, readings = random.Random(5), []
    for location in range(300):
        position = {
            "location_latitude": rng.uniform(45, 45.07),
            "location_longitude": rng.uniform(19, 19.01),
        }
        for hour in rng.sample(range(24), rng.choice((3, 20))):
            has_smog = hour < 3 and position["location_latitude"] < 45.03
            value = (
                rng.randint(36, 120)
                if has_smog or rng.random() < 0.03
                else rng.randint(0, 35)
            )
            readings.append(
                make_sensor_row(
                    hour, value, location_name=f"place {location}", **position
                )
            )
    monitors = [
        {"location_name": f"place {location}", "hour_timestamp": hours_after_start(0)}
        for location in (0, 7)
    ]
    return write_archive(
        tmp_path_factory.mktemp("town"),
        sensor_readings=readings,
        monitor_hours=monitors,
    )


@pytest.fixture(
    params=["medium_archive", "odd_archive", "crowded_archive", "town_archive"]
)
def archive(request):
    return request.getfixturevalue(request.param)


def load_neighbour_graph(archive):
    pairs = run_sql_definition(archive, "location_neighbours")
    return build_adjacency(
        (row["location_name"], row["neighbour_name"]) for row in pairs
    )


@pytest.mark.parametrize("block_edges", [4, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, block_edges):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        (f"c{source}", f"c{target}")
        for source, target in zip(chain, chain[1:], strict=False)
    ]
    edges += [("hub", f"s{spoke}") for spoke in range(100)] + [
        ("a", "b"),
        ("b", "a"),
        ("loop", "loop"),
    ]
    members = defaultdict(set)
    edges_df = make_df(spark, "source string, target string", edges)
    for node, component in connected_components(edges_df, block_edges).collect():
        members[component].add(node)
    adjacency = build_adjacency(edges)
    assert members == {
        component: set(compute_hop_counts(component, adjacency.__getitem__))
        for component in members
    }
    assert len(members) == 4


def test_nearest_origins_on_long_chain(spark):
    edges = [(f"{i:03d}", f"{i + 1:03d}") for i in range(400)] + [
        ("010", "390"),
        ("x", "y"),
    ]
    adjacency = build_adjacency(edges)
    edges_df = make_df(
        spark,
        "source string, target string",
        [(source, target) for source in adjacency for target in adjacency[source]],
    )
    origins = ["100", "300", "alone"]
    result_df = find_nearest_origins(
        make_df(
            spark, "node string, origin string", [(name, name) for name in origins]
        ),
        edges_df,
    )
    assert_same_rows(
        result_df, [(node, *best) for node, best in nearest(origins, adjacency).items()]
    )


@pytest.mark.parametrize("max_task_links", [2, 1000])
def test_solves_linear_systems_within_and_across_tasks(spark, max_task_links):
    rng = random.Random(2)
    systems = {
        "ring": [(0, 1), (1, 2), (2, 3), (3, 4), (4, 0), (0, 2)],
        "pair": [(0, 1)],
        "unlinked": [],
    }
    systems |= {
        "huge": [(0, 1), (0, 2), (0, 3)],
        "tiny": systems["ring"],
        "zero": systems["ring"],
    }
    scales = dict.fromkeys(systems, 1.0) | {"huge": 1e15, "tiny": 1e-15, "zero": 0.0}
    unknowns, links, expected = [], [], []
    for system, pairs in systems.items():
        matrix, constants = np.eye(5) * 3.5, [rng.uniform(-5, 5) for _ in range(5)]
        for i, j in pairs:
            matrix[i, j] = matrix[j, i] = rng.uniform(-1, 1)
        unknowns += [
            (system, str(index), 3.5, scales[system] * constant)
            for index, constant in enumerate(constants)
        ]
        links += [(system, str(i), str(j), matrix[i, j]) for i, j in pairs]
        solution = np.linalg.solve(matrix, constants) * bool(scales[system])
        expected += [
            (system, str(index), value) for index, value in enumerate(solution)
        ]
    result_df = solve(
        make_df(
            spark,
            "system string, unknown string, diagonal double, constant double",
            unknowns,
        ),
        make_df(
            spark, "system string, unknown string, other string, weight double", links
        ),
        max_task_links,
    )
    rescaled = [
        (system, name, value / (scales[system] or 1))
        for system, name, value in result_df.collect()
    ]
    assert_same_rows(make_df(spark, result_df.schema, rescaled), expected)


def test_smog_events(spark, archive):
    adjacency = load_neighbour_graph(archive)
    hourly_rows = run_sql_definition(archive, "location_hourly_pm")
    pm2_5_by_node = {
        (row["hour_timestamp"], row["location_name"]): row["pm2_5"] or 0
        for row in hourly_rows
    }
    polluted = {node: value for node, value in pm2_5_by_node.items() if value > 35.4}

    def get_polluted_neighbours(node):
        hour, location = node
        neighbours = [(hour + timedelta(hours=offset), location) for offset in (-1, 1)]
        neighbours += [(hour, neighbour) for neighbour in adjacency[location]]
        return [neighbour for neighbour in neighbours if neighbour in polluted]

    expected, unvisited = [], set(polluted)
    while unvisited:
        event = set(compute_hop_counts(min(unvisited), get_polluted_neighbours))
        unvisited -= event
        (start, origin), (end, _) = min(event), max(event)
        locations = {location for _, location in event}
        expected.append(
            (
                origin,
                start,
                end,
                len(locations),
                len(event),
                max(map(polluted.get, event)),
            )
        )
    assert_same_rows(smog_events(spark, archive), expected)


@pytest.mark.parametrize("archive", ["crowded_archive", "town_archive"], indirect=True)
def test_outliers_among_many_neighbours(spark, archive):
    expected = run_duckdb_query(archive, get_definition_sql("neighbour_outliers"))
    assert len(expected) > 0
    assert_same_rows(neighbour_outliers(spark, archive), expected)


def test_monitor_hop_distance(spark, archive):
    locations = {
        row["location_name"] for row in run_sql_definition(archive, "positions")
    }
    monitors = locations & {
        row.location_name
        for row in spark.read.parquet(f"{archive}/monitor_hours.parquet").collect()
    }
    nearest_monitors = nearest(monitors, load_neighbour_graph(archive))
    expected = [
        (location, *nearest_monitors.get(location, (None, None)))
        for location in locations
    ]
    assert_same_rows(monitor_hop_distance(spark, archive), expected)


@pytest.mark.parametrize("archive", ["medium_archive", "odd_archive"], indirect=True)
def test_network_bias_fit(spark, archive):
    groups = defaultdict(list)
    for row in run_sql_definition(archive, "device_hours"):
        if (row["avg_pm2_5"] or 0) > 0:
            groups[row["location_name"], row["hour_timestamp"]].append(
                (row["name"], np.log(row["avg_pm2_5"]))
            )
    colocated_groups = [group for group in groups.values() if len(group) >= 2]
    hours_by_device = Counter(
        device for group in colocated_groups for device, _ in group
    )
    devices = list(hours_by_device)
    # Substituting the optimal level for each location-hour reduces the fit to a ridge regression on centred values.
    matrix = np.diag([0.1 * hours_by_device[device] for device in devices])
    constants = np.zeros(len(devices))
    for group in colocated_groups:
        indices = [devices.index(device) for device, _ in group]
        centring_matrix = np.eye(len(group)) - 1 / len(group)
        matrix[np.ix_(indices, indices)] += centring_matrix
        constants[indices] += centring_matrix @ [log_pm2_5 for _, log_pm2_5 in group]
    gains = np.exp(np.linalg.solve(matrix, constants))
    expected = list(zip(devices, hours_by_device.values(), gains, strict=True))
    assert_same_rows(network_bias_fit(spark, archive), expected, tolerance=1e-7)


def test_silent_location_infill(spark, archive):
    adjacency = load_neighbour_graph(archive)
    observed_by_day = defaultdict(dict)
    for row in run_sql_definition(archive, "valid_days"):
        if row["pollutant"] == "PM2.5":
            observed_by_day[row["date"]][row["location_name"]] = row["cents"] / 100
    expected = []
    for day, observed in observed_by_day.items():
        missing = [
            location
            for location in nearest(observed, adjacency)
            if location not in observed
        ]
        laplacian = [
            [
                len(adjacency[node]) * (node == other) - (other in adjacency[node])
                for other in missing
            ]
            for node in missing
        ]
        constants = [
            sum(observed.get(other, 0) for other in adjacency[location])
            for location in missing
        ]
        for location, value in zip(
            missing,
            np.linalg.solve(laplacian, constants) if missing else [],
            strict=True,
        ):
            expected.append(
                (location, day, len(adjacency[location] & set(observed)), value)
            )
    assert expected
    assert_same_rows(silent_location_infill(spark, archive), expected, tolerance=1e-7)


@pytest.mark.parametrize("query", [network_bias_fit, silent_location_infill])
def test_distributed_solve_matches_single_task_solve_across_magnitudes(
    spark, tmp_path, query
):
    readings = [
        make_sensor_row(
            hour,
            scale * (1 + location + device),
            name=f"{base_lat} {location + device}",
            **position,
        )
        for base_lat, scale in ((45, 0.01), (50, 1e9))
        for location, num_hours in enumerate((18, 1, 1, 18))
        for position in [
            {
                "location_name": f"{base_lat} {location}",
                "location_latitude": base_lat + 0.015 * location,
            }
        ]
        for hour in range(num_hours)
        for device in range(1 if hour or location > 1 else 2)
    ]
    data_dir = write_archive(tmp_path, sensor_readings=readings)
    single_task_result = query(spark, data_dir).toArrow()
    assert len(single_task_result) >= 4
    assert_same_rows(query(spark, data_dir, max_task_links=0), single_task_result)
