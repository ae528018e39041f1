"""Test distance joins and connected components against brute-force pairwise comparison."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from airloom import schema
from airloom.operators.components import connected_components, cluster_by_proximity
from airloom.operators.proximity import join_nearest, join_within_distance
from tests.support import NAN, make_df, haversine_m

INVALID_COORDINATES = [(None, 139.0), (NAN, NAN), (35.0, 499.0), (91.0, 0.0)]


def make_random_coordinates(seed, count):
    """Generate coordinates in a region, in a dense cluster, and near the antimeridian and pole."""
    rng = Random(seed)
    coordinates = [(90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    for _ in range(count):
        coordinates += [
            (35 + rng.uniform(0, 0.6), 139 + rng.uniform(0, 0.6)),
            (35.3 + seed / 20 + rng.uniform(0, 0.001), 139.3 + rng.uniform(0, 0.001)),
            (rng.uniform(-0.2, 0.2), rng.choice([-1, 1]) * rng.uniform(179.7, 180)),
            (rng.uniform(89.7, 90), rng.uniform(-180, 180)),
        ]
    return coordinates + coordinates[5:10]


def numbered(spark, id_column, coordinates, get_step=lambda row_id: 0):
    coordinate_types = schema.get_column_types(schema.PLACES, "lat", "lon")
    df_schema = schema.table(
        **{id_column: schema.LONG}, **coordinate_types, step=schema.INT
    )
    rows = (
        {id_column: row_id, "lat": lat, "lon": lon, "step": get_step(row_id)}
        for row_id, (lat, lon) in enumerate(coordinates + INVALID_COORDINATES)
    )
    return make_df(spark, df_schema, rows)


def group_by_label(node_labels):
    groups = defaultdict(list)
    for node, label in node_labels:
        groups[label].append(node)
    return sorted(sorted(group) for group in groups.values())


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        label_a, label_b = labels[a], labels[b]
        if label_a != label_b:
            labels = {
                node: label_a if label == label_b else label
                for node, label in labels.items()
            }
    return group_by_label(labels.items())


@pytest.mark.parametrize("targets_per_cube", [8, 10_000])
def test_join_nearest_matches_brute_force(spark, targets_per_cube):
    points = make_random_coordinates(1, 60)
    targets = make_random_coordinates(2, 40)
    expected = {}
    for point_id, point in enumerate(points):
        distances = [haversine_m(point, target) for target in targets]
        _, nearest_id = min(
            (round(distance, 3), index) for index, distance in enumerate(distances)
        )
        if distances[nearest_id] <= 7000:
            expected[point_id] = (
                nearest_id,
                pytest.approx(distances[nearest_id], abs=1e-6),
            )

    input_dfs = numbered(spark, "point", points), numbered(spark, "target", targets)
    actual = join_nearest(
        *input_dfs, "target", 7000, targets_per_cube=targets_per_cube
    ).collect()
    assert len(actual) == len(expected) < len(points)
    assert {row.point: (row.target, row.distance_m) for row in actual} == expected


def test_join_nearest_breaks_submillimetre_ties_by_lowest_target_id(spark):
    targets_df = numbered(
        spark, "target", [(0.0, 0.0100000001), (0.0, -0.01), (0.01, 0.0)]
    )
    point_df = numbered(spark, "point", [(0.0, 0.0)])
    assert (
        join_nearest(point_df, targets_df, "target", 15_000, targets_per_cube=1)
        .first()
        .target
        == 0
    )


@pytest.mark.parametrize("block_size", [2, 256])
def test_join_within_distance_returns_each_pair_once(spark, monkeypatch, block_size):
    monkeypatch.setattr("airloom.operators.proximity.TARGETS_PER_CUBE", block_size)
    left = make_random_coordinates(1, 25)
    right = make_random_coordinates(2, 25)
    expected = [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if haversine_m(a, b) <= 10_000
    ]
    pairs_df = join_within_distance(
        numbered(spark, "a", left), numbered(spark, "b", right), 10_000, ["step"]
    )
    assert sorted((row.a, row.b) for row in pairs_df.collect()) == expected


def test_connected_components_handles_long_chain_star_and_small_graphs(spark):
    edges = [(node, node + 1) for node in range(600)] + [
        (1000, 1001 + leaf) for leaf in range(200)
    ]
    edges += [(-1, -2), (-2, -1), (-2, -2), (2**62, -(2**62))]
    edge_schema = schema.table(a=schema.LONG, b=schema.LONG)
    actual_df = connected_components(
        make_df(spark, edge_schema, ({"a": a, "b": b} for a, b in edges))
    )
    assert group_by_label(actual_df.collect()) == find_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_dense_clusters_merge_only_when_a_pair_is_within_distance(spark):
    rng = Random(5)
    coordinates = [
        (lat + rng.uniform(0, 1e-4), 139 + rng.uniform(0, 1e-4))
        for lat in (35.0, 35.0092, 35.01825)
        for _ in range(2500)
    ]
    actual = cluster_by_proximity(numbered(spark, "id", coordinates), 1000).collect()
    expected = [list(range(2500)), list(range(2500, 7500))]
    assert group_by_label((row.id, row.cluster) for row in actual) == expected


def test_clustering_is_transitive_across_space_and_adjacent_steps(spark):
    coordinates = make_random_coordinates(3, 50)
    steps = Random(4).choices(
        [0, 1, 2, 4], k=len(coordinates) + len(INVALID_COORDINATES)
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(coordinates), 2)
        if haversine_m(a, b) <= 8000 and abs(steps[i] - steps[j]) <= 1
    ]
    actual_df = cluster_by_proximity(
        numbered(spark, "id", coordinates, steps.__getitem__), 8000, "step"
    )
    expected = find_connected_components(range(len(coordinates)), edges)
    assert (
        group_by_label((row.id, row.cluster) for row in actual_df.collect()) == expected
    )
