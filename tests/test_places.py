"""Test neighbour counts, clusters and connected regions against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from kerbstone.functions.geo import EARTH_RADIUS_METRES
from kerbstone.operators import clustering, neighbours
from kerbstone.operators.clustering import cluster_points
from kerbstone.operators.components import connected_components
from kerbstone.operators.hotspots import find_dense_regions
from kerbstone.queries.places import location_clusters
from kerbstone.queries.shared_sql import CLEANED_CTES
from kerbstone.runtime.snapshots import snapshot
from tests.comparing import fetch_sql_rows, to_sorted_tuples


def haversine_distances(points):
    lat, lon = np.radians(points).T
    haversines = np.sin((lat[:, None] - lat) / 2) ** 2
    haversines += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversines.clip(0, 1)))


def assert_converged(rows, n_clusters, tolerance):
    """Assert that k-means has converged. Each row must end with (x, y, cluster ID, centroid x, centroid y)."""
    centroids = {row[-3:] for row in rows}
    assert sorted(cluster_id for cluster_id, _, _ in centroids) == list(
        range(n_clusters)
    )
    if not rows:
        return
    centroids = np.array([centroid[1:] for centroid in sorted(centroids)])
    points = np.array([row[-5:-3] for row in rows])
    assignments = np.array([row[-3] for row in rows])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(rows)), assignments] <= distances.min(axis=1) + 1e-9
    ).all()
    for cluster_id, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[assignments == cluster_id].mean(axis=0) - centroid)
            <= tolerance
        )


def test_count_neighbours_handles_dense_areas_antimeridian_and_poles(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "LEAF_RECORDS", 4)
    rng = random.Random(3)
    points = [(rng.gauss(51, 0.0012), rng.gauss(0, 0.002)) for _ in range(1200)]
    points += [(51.0, 0.0)] * 300 + [
        (rng.gauss(51, 1e-6), rng.gauss(0.003, 1e-6)) for _ in range(200)
    ]
    points += [
        (10.0, 179.9995),
        (10.0, -179.9995),
        (90.0, 0.0),
        (89.999, 135.0),
        (-90.0, 5.0),
        (0.0, 0.0),
    ]
    df = table(
        "id int, north double, east double",
        [(i, *point) for i, point in enumerate(points)],
    )
    is_query = expr("id % 7 = 0 OR id >= 1700")
    is_flagged = expr("id % 3 = 0")
    actual = to_sorted_tuples(
        neighbours.count_neighbours(
            df, "id", ["north", "east"], is_query, is_flagged, metres=250
        )
    )

    distances = haversine_distances(points)
    np.fill_diagonal(distances, np.inf)
    assert [row[0] for row in actual] == [
        i for i in range(len(points)) if i % 7 == 0 or i >= 1700
    ]
    for i, n_neighbours, n_flagged, nearest_distance in actual:
        in_radius = distances[i] <= 250
        assert (n_neighbours, n_flagged) == (in_radius.sum(), in_radius[::3].sum())
        assert nearest_distance == (
            pytest.approx(distances[i].min(), abs=1e-6) if in_radius.any() else None
        )


def test_finer_grid_levels_group_only_records_in_unresolved_cells(table, monkeypatch):
    boxes_spy = Mock(wraps=neighbours._boxes)
    monkeypatch.setattr(neighbours, "_boxes", boxes_spy)
    rng = random.Random(4)
    points = [
        (rng.gauss(51, stddev), rng.gauss(0, stddev))
        for stddev in [0.0005] * 300 + [5] * 3000
    ]
    df = table(
        "id int, north double, east double",
        [(i, *point) for i, point in enumerate(points)],
    )
    neighbours.count_neighbours(
        df, "id", ["north", "east"], expr("id % 10 = 0"), lit(False), metres=250
    )
    top_level_count, *finer_level_counts = [
        call.args[0].count() for call in boxes_spy.call_args_list
    ]
    assert (
        top_level_count == len(points)
        and finer_level_counts
        and max(finer_level_counts) <= 300
    )


def test_snapshot_row_count_scales_at_most_linearly_with_point_density(
    table, monkeypatch
):
    def count_snapshot_rows(n_points):
        snapshots = []

        def snapshot_spy(*args):
            snapshots.append(snapshot(*args))
            return snapshots[-1]

        monkeypatch.setattr(neighbours, "snapshot", snapshot_spy)
        rng = random.Random(6)
        points = [
            (rng.uniform(51, 51.01), rng.uniform(1, 1.016)) for _ in range(n_points)
        ]
        points += points[::25]
        df = table(
            "id int, north double, east double",
            [(i, *point) for i, point in enumerate(points)],
        )
        is_query = expr("id % 5 = 0")
        is_flagged = expr("id % 3 = 0")
        actual = to_sorted_tuples(
            neighbours.count_neighbours(
                df, "id", ["north", "east"], is_query, is_flagged, metres=250
            )
        )

        distances = haversine_distances(points)
        np.fill_diagonal(distances, np.inf)
        in_radius = distances <= 250
        assert actual == [
            (
                i,
                in_radius[i].sum(),
                in_radius[i, ::3].sum(),
                pytest.approx(distances[i].min(), abs=1e-6),
            )
            for i in range(0, len(points), 5)
        ]
        return sum(snap.n_rows for snap in snapshots)

    assert count_snapshot_rows(2000) <= 11 * count_snapshot_rows(200)


def test_clusters_are_independent_of_collect_and_broadcast_limits(
    spark, small_dir, request
):
    baseline = to_sorted_tuples(location_clusters(spark, small_dir))
    request.getfixturevalue("nothing_is_small")
    assert to_sorted_tuples(location_clusters(spark, small_dir)) == baseline


def test_all_accidents_with_coordinates_are_assigned_to_converged_clusters(
    spark, data_dir
):
    rows = to_sorted_tuples(location_clusters(spark, data_dir))
    expected_sql = "SELECT record_id, latitude, longitude FROM cleaned WHERE latitude + longitude IS NOT NULL ORDER BY 1"
    assert [row[:3] for row in rows] == fetch_sql_rows(
        f"WITH {CLEANED_CTES} {expected_sql}", data_dir
    )
    assert_converged(rows, min(20, len({row[1:3] for row in rows})), tolerance=0.01)


@pytest.mark.parametrize(("n_places", "n_clusters"), [(1, 1), (3, 3), (9, 5)])
def test_points_closer_than_tolerance_form_distinct_clusters(
    table, n_places, n_clusters
):
    df = table(
        "u double, v double",
        [(40 + 1e-7 * (i % n_places), -3.0) for i in range(30)] + [(None, 1.0)],
    )
    rows = to_sorted_tuples(cluster_points(df, ["u", "v"], k=5, tolerance=0.01))
    assert len(rows) == 30
    assert_converged(rows, n_clusters, tolerance=0.01)


@pytest.mark.parametrize("n_seed_cells", [clustering.SEED_CELLS, 300])
def test_clusters_are_independent_of_input_partitioning(
    table, monkeypatch, n_seed_cells
):
    monkeypatch.setattr(clustering, "SEED_CELLS", n_seed_cells)
    rng = random.Random(5)
    df = table(
        "u double, v double",
        [(rng.gauss(i % 4, 0.4), rng.gauss(0, 1)) for i in range(500)],
    )
    baseline, actual = (
        to_sorted_tuples(
            cluster_points(df.repartition(n), ["u", "v"], k=6, tolerance=0.01)
        )
        for n in (1, 7)
    )
    assert baseline == actual
    assert_converged(baseline, 6, tolerance=0.01)


@pytest.mark.usefixtures("nothing_is_small")
def test_path_and_star_graphs_each_form_one_component(table):
    path_nodes = random.Random(2).sample(range(30), 30)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((100, leaf) for leaf in range(101, 120)),
        (200, 201),
        (201, 200),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        table("a bigint, b bigint", edges)
    ).rows.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(path_nodes),
        set(range(100, 120)),
        {200, 201},
    ]


def test_dense_cells_connect_diagonally_but_not_across_gaps(table):
    cell_counts = {(-1, 0): 3, (0, -1): 3, (1, 0): 4, (1, 2): 3, (1, 1): 1, (9, 9): 1}
    points = [
        (y + 0.5, x + 0.5)
        for (y, x), count in cell_counts.items()
        for _ in range(count)
    ]
    regions_df = find_dense_regions(
        table("north double, east double", points),
        ["north", "east"],
        cells_per_degree=1,
    )
    assert to_sorted_tuples(regions_df) == [
        (-1, 0, 3, -1, 0, 3, 10),
        (0, -1, 3, -1, 0, 3, 10),
        (1, 0, 4, -1, 0, 3, 10),
        (1, 2, 3, 1, 2, 1, 3),
    ]


def test_uniform_density_produces_no_hotspots(table):
    df = table("north double, east double", [(0.5, 0.5), (0.5, 1.5)])
    assert find_dense_regions(df, ["north", "east"], cells_per_degree=1).isEmpty()
