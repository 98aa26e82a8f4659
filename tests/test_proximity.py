"""Tests for connected components, geospatial clustering and nearest neighbours against brute-force references."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.operators.proximity import EARTH_RADIUS_KM, with_cluster_id
from tests.builders import table


def collect_components(labelled_nodes) -> set[frozenset]:
    components = defaultdict(set)
    for node, label in labelled_nodes:
        components[label].add(node)
    return set(map(frozenset, components.values()))


def flood_fill_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_haversine_edges(points: list[tuple], radius_km: float) -> list[list[int]]:
    lat, lon = np.radians(points).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat))
        * np.sin(np.subtract.outer(lon, lon) / 2) ** 2
    )
    haversines = np.sin(np.subtract.outer(lat, lat) / 2) ** 2 + lon_term
    return np.argwhere(
        haversines <= np.sin(radius_km / EARTH_RADIUS_KM / 2) ** 2
    ).tolist()


def generate_points(
    rng: Random, latitude: float, longitude: float, span_degrees: float, size: int
) -> list[tuple]:
    return [
        (
            latitude + rng.random() * span_degrees,
            longitude + rng.random() * span_degrees,
        )
        for _ in range(size)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ] + [(5000, 5000)] * 2
    actual = connected_components(table(spark, "a long, b long", edges)).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert collect_components(actual) == flood_fill_components(nodes, edges)


def test_clusters_match_brute_force_in_dense_areas_at_poles_and_across_antimeridian(
    spark,
):
    rng = Random(0)
    points = generate_points(rng, 40, 10, 2, 200) + [(-33.0, 151.0)] * 700
    points += [
        (5.0, 179.95),
        (5.0, -179.95),
        (90.0, 0.0),
        (89.9, 120.0),
        (-90.0, 3.0),
        (-89.8, 3.0),
    ]
    # Dense groups of points separated by just under or just over the clustering radius.
    for latitude in np.cumsum([0.15, 0.152, 0.153, 0.154, 0.155, 0.156]):
        points += generate_points(rng, float(latitude), 60, 0.02, 200)
    df = table(
        spark,
        "id long, latitude double, longitude double",
        [(n, *point) for n, point in enumerate(points)],
    )
    actual = with_cluster_id(df, 15, "cluster").select("id", "cluster").collect()
    assert len(actual) == len(points)
    assert collect_components(actual) == flood_fill_components(
        range(len(points)), find_haversine_edges(points, 15)
    )


def run_neighbour_search(
    spark, vectors: np.ndarray, **options
) -> tuple[list, np.ndarray]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = table(spark, "id long, unit array<double>", enumerate(unit_vectors.tolist()))
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    return nearest_neighbours(df, ["id"], "unit", 5, **options).collect(), similarities


def test_neighbour_search_is_accurate_with_small_blocks_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    weeks = np.arange(26)
    peaks, widths, heights = (
        rng.uniform(low, high, (2, 4000, 1)) for low, high in ((0, 26), (1, 4), (0, 1))
    )
    curves = (heights * np.exp(-(((weeks - peaks) / widths) ** 2))).sum(axis=0)
    matches, similarities = run_neighbour_search(
        spark, np.vstack([curves, [curves[0]] * 2000]), block_rows=128
    )
    exact_top_k = -np.sort(-similarities, axis=1)[:, :5]
    assert sorted((row.id, row.rank_no) for row in matches) == [
        (n, rank) for n in range(6000) for rank in range(1, 6)
    ]
    assert len({(row.id, row.match.id) for row in matches}) == len(matches)
    assert all(
        abs(row.similarity - similarities[row.id, row.match.id]) < 1e-9
        for row in matches
    )
    assert (
        np.mean(
            [
                exact_top_k[row.id, row.rank_no - 1] - row.similarity <= 0.02
                for row in matches
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("size", [1, 3])
def test_neighbour_search_returns_all_pairs_with_fewer_than_k_rows(spark, size):
    matches, _ = run_neighbour_search(spark, np.eye(size))
    expected = [(i, j) for i in range(size) for j in range(size) if i != j]
    assert sorted((row.id, row.match.id) for row in matches) == expected
