"""Test spatial search and site grouping against brute force on dense clusters and edge cases."""

import random

import numpy as np
import pytest

from skyledger.operators.components import find_component_roots
from skyledger.operators.sites import (
    group_colocated_stations,
    find_nearest_reporting_station,
)
from tests.builders import make_dataframe, make_reading, make_station
from tests.comparison import get_physical_plan, collect_sorted_rows

METRES_PER_DEGREE = 111_195


@pytest.fixture(scope="module")
def stations():
    rng = random.Random(3)

    def sample_coordinates(n, latitude, longitude, spread_m):
        spread_deg = spread_m / METRES_PER_DEGREE
        return [
            (
                latitude + rng.uniform(0, spread_deg),
                longitude + rng.uniform(0, spread_deg),
            )
            for _ in range(n)
        ]

    coordinates = [
        *[(10.0, 10.0)] * 300,
        *sample_coordinates(500, 10.003, 10.0, 40),
        *sample_coordinates(300, 10.0078, 10.0, 40),
        *sample_coordinates(300, 10.0127, 10.0, 3),
        *sample_coordinates(300, 9.9, 9.9, 12_000),
        *sample_coordinates(60, 9.0, 9.0, 300_000),
        *sample_coordinates(20, -20.0, -60.0, 3_000_000),
        *[(90.0, rng.uniform(-180, 180)) for _ in range(150)],
        *[(rng.uniform(89.98, 90), rng.uniform(-180, 180)) for _ in range(30)],
        *[
            (rng.uniform(0, 0.03), rng.choice([-1, 1]) * rng.uniform(179.99, 180))
            for _ in range(30)
        ],
        *[(-30 + step * 499 / METRES_PER_DEGREE, 50.0) for step in range(40)],
        *[(-50 + step * 501 / METRES_PER_DEGREE, 50.0) for step in range(5)],
    ]
    rng.shuffle(coordinates)
    return [make_station(f"S{i:05}", *point) for i, point in enumerate(coordinates)]


@pytest.fixture(scope="module")
def metres(stations):
    lat, lon = np.radians([[s["latitude"], s["longitude"]] for s in stations]).T
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def reference_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (next_labels == labels).all():
            return labels
        labels = next_labels


def test_nearest_reporting_station_matches_brute_force(spark, stations, metres):
    station_ids = [row["station_id"] for row in stations]
    is_donor = np.arange(len(station_ids)) % 3 > 0
    readings = [
        make_reading(station_id, "2020-01-01", q_flag=None if is_valid else "X")
        for station_id, is_valid in zip(station_ids, is_donor)
    ]
    donor_distances = np.where(is_donor, np.floor(metres + 0.5), np.inf)
    expected = [
        (
            (station_ids[i], station_ids[row.argmin()], row.min())
            if row.min() <= 50_000
            else (station_ids[i], None, None)
        )
        for i, row in enumerate(donor_distances)
        if not is_donor[i]
    ]
    assert any(donor_id is None for _, donor_id, _ in expected)

    nearest_df = find_nearest_reporting_station(
        make_dataframe(spark, "stations", stations),
        make_dataframe(spark, "weather", readings),
    )
    assert collect_sorted_rows(nearest_df) == expected


def test_donor_distance_is_rounded_before_radius_filter(spark):
    offsets_deg = np.degrees(np.array([50_000.4, 50_000.6]) / 6_371_000).tolist()
    stations = [
        make_station("D", 0, 0),
        make_station("IN", offsets_deg[0], 0),
        make_station("OUT", -offsets_deg[1], 0),
    ]
    nearest_df = find_nearest_reporting_station(
        make_dataframe(spark, "stations", stations),
        make_dataframe(spark, "weather", [make_reading("D", "2020-01-01")]),
    )
    assert collect_sorted_rows(nearest_df) == [("IN", "D", 50_000), ("OUT", None, None)]


def test_site_grouping_matches_brute_force(spark, stations, metres):
    station_ids = [row["station_id"] for row in stations]
    labels = reference_connected_components(metres <= 500)
    sizes = np.bincount(labels)
    sites_df = group_colocated_stations(make_dataframe(spark, "stations", stations))
    assert collect_sorted_rows(sites_df) == [
        (station_ids[i], station_ids[label], sizes[label])
        for i, label in enumerate(labels)
    ]


def test_clusters_merge_when_any_station_pair_is_within_range(spark):
    offsets_m = {
        "A": 0,
        "B": 540,
        "C": 21,
        "D": 519,
        "E": 5000,
        "F": 5540,
        "G": 5019,
        "H": 5521,
    }
    stations = [
        make_station(station_id, 7 + offset / METRES_PER_DEGREE, 3)
        for station_id, offset in offsets_m.items()
    ]
    sites_df = group_colocated_stations(make_dataframe(spark, "stations", stations))
    assert (
        "".join(site_id for _, site_id, _ in collect_sorted_rows(sites_df))
        == "AAAAEFEF"
    )


@pytest.mark.parametrize("edges_per_batch", ["1", "50", "10000"])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    rng = random.Random(5)
    chain = rng.sample(range(400), 400)
    edges = list(zip(chain, chain[1:]))
    edges += [(599, leaf) for leaf in range(400, 599)]
    edges += [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)
    ] + [(900, 900)]
    adjacency = np.eye(901, dtype=bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True

    roots_df = find_component_roots(spark.createDataFrame(edges, "a int, b int"))
    labels = enumerate(reference_connected_components(adjacency))
    assert collect_sorted_rows(roots_df) == [
        (node, root) for node, root in labels if node != root
    ]


def test_site_grouping_does_not_broadcast_station_data(spark, stations, monkeypatch):
    stations_df = make_dataframe(spark, "stations", stations[:200])
    plans = []
    original_checkpoint = type(stations_df).checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(stations_df), "checkpoint", capture_plan_and_checkpoint)
    plans.append(get_physical_plan(group_colocated_stations(stations_df)))
    assert any("Generate" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_graph_size_estimate_stays_bounded_across_iterations(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    roots_df = find_component_roots(spark.range(6).selectExpr("id", "id + 1 AS next"))
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
    )
