"""Tests for connected components, tiled joins and spatial searches against brute-force pairwise results."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, permutations, product
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from perilbook.operators import proximity
from perilbook.operators.components import connected_components
from perilbook.operators.predecessors import EVENT_KEYS, aggregate_stronger_predecessors
from perilbook.operators.tiles import tiled_join
from tests.builders import at
from tests.comparison import collect_tuples

RADIUS_KM, WINDOW_MINUTES = 10, 60
WINDOW = timedelta(minutes=WINDOW_MINUTES)


def group_nodes_by_label(node_labels):
    """Return the sets of nodes that share a label."""
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        old, new = labels[a], labels[b]
        labels = {
            node: new if label == old else label for node, label in labels.items()
        }
    return group_nodes_by_label(labels.items())


def is_within_radius(point_a, point_b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a[:2], *point_b[:2]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
        <= RADIUS_KM
    )


@pytest.fixture
def spots():
    """Return (lat, lon, minute) points by ID, covering a dense cluster, duplicates, the antimeridian and the pole."""
    rng = Random(4)
    locations = [(rng.gauss(40, 0.06), rng.gauss(-100, 0.08)) for _ in range(200)]
    locations += [
        (rng.gauss(0, 0.15), rng.gauss(0, 0.15) % 360 - 180) for _ in range(100)
    ]
    locations += [(90 - rng.random() / 4, rng.uniform(-180, 180)) for _ in range(100)]
    points = [(*location, 30 * rng.randrange(40)) for location in locations]
    return dict(enumerate(points + points[:3] * 10))


@pytest.fixture
def spot_rows(spark, spots):
    rows = [
        (point_id, lat, lon, at(minute))
        for point_id, (lat, lon, minute) in spots.items()
    ]
    point_col = proximity.point(col("north"), col("east"), col("time"))
    return spark.createDataFrame(rows, ["name", "north", "east", "time"]).select(
        "name", point_col.alias("point")
    )


@pytest.mark.parametrize("edges_at_once", [20, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, edges_at_once):
    edges = [(n, n + 1) for n in range(150)] + [(500, n) for n in range(501, 600)]
    edges += [(700, 701), (701, 702), (702, 700), (701, 700), (800, 801), (800, 801)]
    Random(5).shuffle(edges)
    edges_df = spark.createDataFrame(
        [*edges, (900, 900), (901, None)], "a bigint, b bigint"
    )
    actual = collect_tuples(connected_components(edges_df, edges_at_once))
    assert group_nodes_by_label(actual) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_tiled_join_returns_each_pair_once(spark, tile_rows):
    rows = [(n % 5 if n % 2 else 0, n) for n in range(80)] + [(0, 3)] * 3
    left_df, right_df = (
        spark.createDataFrame(rows, ["key", value_col]) for value_col in ("a", "b")
    )
    expected = [
        (a, b)
        for (left_key, a), (right_key, b) in product(rows, rows)
        if left_key == right_key and a < b
    ]
    result_df = tiled_join(
        left_df, right_df, ["key"], expr("a < b"), tile_rows=tile_rows
    )
    assert collect_tuples(result_df, "a", "b") == sorted(expected)


def test_join_within_radius_finds_all_pairs(spots, spot_rows):
    result_df = proximity.join_within_radius(
        spot_rows, spot_rows.toDF("partner", "other"), RADIUS_KM
    )
    expected = [
        (a, b) for a, b in product(spots, spots) if is_within_radius(spots[a], spots[b])
    ]
    assert collect_tuples(result_df, "name", "partner") == expected


@pytest.mark.parametrize("tile_rows", [4, 1000])
def test_join_earlier_neighbours_includes_window_lower_bound(
    spots, spot_rows, tile_rows
):
    right_df = spot_rows.toDF("partner", "other")
    result_df = proximity.join_earlier_neighbours(
        spot_rows, right_df, RADIUS_KM, WINDOW, tile_rows
    )
    assert collect_tuples(result_df, "name", "partner") == [
        (a, b)
        for a, b in permutations(spots, 2)
        if 0 < spots[a][2] - spots[b][2] <= WINDOW_MINUTES
        and is_within_radius(spots[a], spots[b])
    ]


@pytest.mark.parametrize("tile_rows", [1, 1000])
def test_clusters_match_connected_components(spots, spot_rows, tile_rows):
    edges = [
        (a, b)
        for a, b in combinations(spots, 2)
        if abs(spots[a][2] - spots[b][2]) <= WINDOW_MINUTES
        and is_within_radius(spots[a], spots[b])
    ]
    result_df = proximity.with_cluster(spot_rows, RADIUS_KM, WINDOW, tile_rows)
    assert group_nodes_by_label(
        collect_tuples(result_df, "name", "cluster")
    ) == find_connected_components(spots, edges)


@pytest.mark.parametrize(
    ("crowd_rows", "tile_rows"), [(10_000, 10_000), (0, 10_000), (20, 150)]
)
def test_predecessor_aggregates_are_exact_for_dense_and_sparse_cells(
    spark, spots, crowd_rows, tile_rows
):
    rng = Random(6)
    dense_points = [
        (rng.gauss(40, 0.03), rng.gauss(-100, 0.04), rng.randrange(150))
        for _ in range(1200)
    ]
    colocated_points = [(-20.0, 30.0, rng.randrange(150)) for _ in range(400)]
    events = {
        (rng.randrange(12) / 2, point)
        for point in [*spots.values(), *dense_points, *colocated_points]
    }
    ranked_events = list(enumerate(sorted(events, reverse=True)))

    expected = []
    for rank, (strength, point) in ranked_events:
        predecessors = [
            other_rank
            for other_rank, (other_strength, other) in ranked_events[:rank]
            if other_strength > strength
            and 0 < point[2] - other[2] <= WINDOW_MINUTES
            and is_within_radius(point, other)
        ]
        if predecessors:
            expected.append(
                (
                    rank,
                    sum(1 + other_rank % 3 for other_rank in predecessors),
                    min(predecessors),
                )
            )

    rows = [
        (rank, 1 + rank % 3, strength, *point[:2], at(point[2]))
        for rank, (strength, point) in ranked_events
    ]
    events_df = spark.createDataFrame(
        rows, ["rank", "weight", "strength", "north", "east", "time"]
    )
    events_df = events_df.withColumn(
        "point", proximity.point(col("north"), col("east"), col("time"))
    )
    result_df = aggregate_stronger_predecessors(
        events_df, RADIUS_KM, WINDOW, crowd_rows, tile_rows
    )
    joined_df = result_df.join(
        events_df.selectExpr("point.*", "strength", "rank AS own_rank"), EVENT_KEYS
    )
    assert collect_tuples(joined_df, "own_rank", "weight", "rank") == expected
