"""Test the spatial operators against brute-force pairwise comparison, including dense station clusters."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from airskill.operators.components import connected_components
from airskill.operators.neighbours import (
    neighbour_consistency,
    station_site_groups,
    replicate_values_to_tiles,
)
from airskill.operators.proximity import compute_proximity
from tests.building import make_hourly_series, station, table
from tests.comparing import assert_same_rows, collect_sorted_rows


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(h))


def within(positions: dict, radius_km: float) -> dict[int, set]:
    return {
        a: {
            b
            for b in positions
            if haversine_km(positions[a], positions[b]) <= radius_km
        }
        for a in positions
    }


@pytest.fixture(scope="module")
def positions():
    rng = random.Random(5)
    points = [(59.4, 24.7)] * 90
    points += [(rng.gauss(59.4, 0.04), rng.gauss(24.7, 0.08)) for _ in range(130)]
    points += [
        (rng.uniform(-0.1, 0.1), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
        for _ in range(20)
    ]
    points += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(20)]
    points += [(10 + 0.04 * step, 0.0) for step in range(40)]
    return dict(zip(rng.sample(range(-500, 500), len(points)), points))


@pytest.fixture(scope="module")
def stations(spark, positions):
    return table(
        spark,
        "dim_station",
        [station(station_id, *point) for station_id, point in positions.items()],
    )


def test_proximity_covers_each_nearby_pair_exactly_once_in_fewer_rows(
    positions, stations
):
    proximity = compute_proximity(stations, 5, small_cell=8)
    pairs = proximity.reach.join(proximity.members.toDF("part", "other"), "part")
    expected = sorted(
        (a, b) for a, neighbours in within(positions, 5).items() for b in neighbours
    )
    assert collect_sorted_rows(pairs, "station_id", "other") == expected
    assert proximity.reach.count() < len(expected) / 3


def test_site_groups(positions, stations):
    adjacency, expected = within(positions, 5), []
    for start in positions:
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        expected.append(
            (start, min(component), len(component), len(adjacency[start]) - 1)
        )
    assert collect_sorted_rows(station_site_groups(stations)) == sorted(expected)


def test_neighbour_deviation_in_sparse_and_dense_areas(spark, positions, stations):
    rng = random.Random(6)
    values = {
        station_id: [rng.choice([None, 1.0, 2.0, rng.random() * 9]) for _ in range(4)]
        for station_id in positions
    }
    deviations = defaultdict(list)
    for station_id, neighbours in within(positions, 10).items():
        for hour, value in enumerate(values[station_id]):
            neighbour_values = [
                values[neighbour][hour]
                for neighbour in neighbours - {station_id}
                if values[neighbour][hour] is not None
            ]
            if value is not None and len(neighbour_values) >= 2:
                deviations[station_id].append(
                    value - statistics.median(neighbour_values)
                )
    expected = [
        (station_id, 23, len(d), statistics.fmean(d), statistics.fmean(map(abs, d)))
        for station_id, d in deviations.items()
    ]

    facts = table(
        spark,
        "hourly_facts",
        [
            row
            for station_id in positions
            for row in make_hourly_series(values[station_id], station=station_id)
        ],
    )
    assert_same_rows(
        collect_sorted_rows(
            neighbour_consistency(facts, stations, values_per_task=300)
        ),
        expected,
    )


def test_shuffle_size_scales_linearly_with_station_density(spark):
    rng, shuffle_row_counts = random.Random(7), []
    for num_stations in (500, 2000):
        station_rows = [
            station(station_id, rng.gauss(59.4, 0.08), rng.gauss(24.7, 0.16))
            for station_id in range(num_stations)
        ]
        facts = table(
            spark,
            "hourly_facts",
            [
                row
                for station_id in range(num_stations)
                for row in make_hourly_series([1.0], station=station_id)
            ],
        )
        shuffle_row_counts.append(
            replicate_values_to_tiles(
                facts, table(spark, "dim_station", station_rows), 10
            ).count()
        )
    assert shuffle_row_counts[1] <= 8 * 2000 and shuffle_row_counts[
        1
    ] / shuffle_row_counts[0] == pytest.approx(4, rel=0.15)


def test_connected_components_of_random_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in (*range(1001, 1100), 2000)),
    ]
    assert (
        collect_sorted_rows(connected_components(table(spark, "a int, b int", edges)))
        == expected
    )
