"""Deterministic 2D k-means that runs to convergence and leaves no cluster empty.

MLlib's k-means offers none of these guarantees: its initialisation depends on input partitioning.
Here, Lloyd iterations are aggregations with exact decimal sums. Centres are initialised by clustering
a weighted sample of grid cells, which is close enough that only a few full passes are needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    hypot,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kerbstone.functions.columns import columns
from kerbstone.runtime.snapshots import snapshot

Point = tuple[float, float]

# Maximum number of grid cells sampled for initialisation. The sampling rule is the same for any input size.
SEED_CELLS = 16_384

_MAX_ITERATIONS = 500
_KMEANS_RESTARTS = 3
_EXACT_MEAN_EXPRS = [
    f"double(avg(CAST({axis} AS decimal(16, 8)))) AS mean_{axis}" for axis in "uv"
]


def cluster_points(
    rows: DataFrame,
    coordinate_cols: Sequence[str],
    k: int,
    tolerance: float,
    seed: int = 0,
) -> DataFrame:
    """Add `cluster_no` and one `centre_<name>` column per coordinate, dropping rows with a null coordinate.

    Produces `k` clusters, or one per distinct point if there are fewer than `k`. Each row is assigned
    to its nearest centre, and each centre is within `tolerance` of its cluster's mean.
    """
    u, v = columns(coordinate_cols)
    with_coordinates = snapshot(rows.filter(u.isNotNull() & v.isNotNull()))
    points = with_coordinates.rows.select(u.alias("u"), v.alias("v"))
    centres = [(0.0, 0.0)]
    if with_coordinates.n_rows:
        initial_centres = _fit_grid_kmeans(
            _sample_weighted_grid(points, 4 * tolerance, seed),
            k,
            np.random.default_rng(seed),
        )
        centres = _refine_centres(points, initial_centres, k, tolerance)
    return with_coordinates.rows.withColumn(
        "cluster_no", _nearest_centre(u, v, centres)
    ).withColumns(
        {
            f"centre_{name}": get(lit(list(axis_values)), "cluster_no")
            for name, axis_values in zip(coordinate_cols, zip(*centres))
        }
    )


def _nearest_centre(u: Column, v: Column, centres: Sequence[Point]) -> Column:
    offsets = [(u - centre_u, v - centre_v) for centre_u, centre_v in centres]
    distances = array(*[du * du + dv * dv for du, dv in offsets])
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_centres(
    points: DataFrame, centres: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Run Lloyd iterations: move centres to their cluster means, drop empty clusters and reseed missing ones.

    These updates reduce the sum of squared distances, so the iterations converge.
    """
    for _ in range(_MAX_ITERATIONS):
        assignments = points.withColumn(
            "cluster_no", _nearest_centre(col("u"), col("v"), centres)
        )
        means = (
            assignments.groupBy("cluster_no")
            .agg(*map(expr, _EXACT_MEAN_EXPRS))
            .collect()
        )
        new_centres = [
            _update_centre(centres[mean.cluster_no], mean, tolerance)
            for mean in sorted(means)
        ]
        if len(new_centres) < k:
            new_centres += _farthest_points(assignments, centres)[
                : k - len(new_centres)
            ]
        if new_centres == centres:
            return centres
        centres = new_centres
    raise RuntimeError(
        f"k-means did not converge in {_MAX_ITERATIONS} steps; raise the tolerance"
    )


def _update_centre(centre: Point, mean: Row, tolerance: float) -> Point:
    centroid = (mean.mean_u, mean.mean_v)
    # The 1% margin allows for coordinate rounding in the decimal sums.
    return centre if math.dist(centre, centroid) <= 0.99 * tolerance else centroid


def _farthest_points(assignments: DataFrame, centres: Sequence[Point]) -> list[Point]:
    """Return each cluster's farthest point from its centre, by descending distance, excluding zero distances."""
    centre_u, centre_v = (
        get(lit(list(axis_values)), "cluster_no") for axis_values in zip(*centres)
    )
    distance_expr = hypot(col("u") - centre_u, col("v") - centre_v)
    farthest = (
        assignments.groupBy("cluster_no")
        .agg(F.max(struct(distance_expr, "u", "v")).alias("point"))
        .collect()
    )
    return [
        (u, v)
        for distance, u, v in sorted((row.point for row in farthest), reverse=True)
        if distance > 0
    ]


def _sample_weighted_grid(points: DataFrame, cell_size: float, seed: int) -> np.ndarray:
    """Return (u, v, weight) for a priority sample of the non-empty grid cells (Duffield, Lund and Thorup, 2007).

    A cell's priority is its weight divided by a uniform hash. Each sampled weight is raised to at least
    the highest unsampled priority, which makes the sample an unbiased estimate of the full grid.
    """
    uniform = (pmod(xxhash64(lit(seed), "cell_u", "cell_v"), lit(2**53)) + 1) / 2**53
    sampled_cells = (
        points.groupBy(
            *[floor(col(axis) / cell_size).alias(f"cell_{axis}") for axis in "uv"]
        )
        .agg(*map(expr, _EXACT_MEAN_EXPRS), count("*").alias("weight"))
        .withColumn("priority", col("weight") / uniform)
        .orderBy(desc("priority"), "cell_u", "cell_v")
        .limit(SEED_CELLS + 1)
        .toArrow()
    )
    u, v, weights, priorities = (
        sampled_cells[name].to_numpy()
        for name in ("mean_u", "mean_v", "weight", "priority")
    )
    grid = np.column_stack([u, v, np.maximum(weights, priorities[SEED_CELLS:].sum())])[
        :SEED_CELLS
    ]
    return grid[np.lexsort(grid.T)]


def _fit_grid_kmeans(grid: np.ndarray, k: int, rng: np.random.Generator) -> list[Point]:
    """Run weighted k-means on the grid with several restarts and return the lowest-cost centres."""
    cells, weights = grid[:, :2], grid[:, 2]
    solutions = [
        _run_weighted_kmeans(
            cells, weights, _init_kmeans_plus_plus(cells, weights, k, rng)
        )
        for _ in range(_KMEANS_RESTARTS)
    ]
    best = min(
        solutions,
        key=lambda centres: weights @ _squared_distances(cells, centres).min(axis=1),
    )
    return sorted(map(tuple, best.tolist()))


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to `k` distinct cells with k-means++, favouring high-weight cells far from existing centres."""
    centres = np.empty((0, 2))
    sampling_weights = weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centres).min(axis=1)
    return centres


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, start: np.ndarray
) -> np.ndarray:
    centres, labels = start.copy(), None
    for _ in range(_MAX_ITERATIONS):
        previous_labels = labels
        labels = _squared_distances(cells, centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster_no in np.unique(labels):
            centres[cluster_no] = np.average(
                cells[labels == cluster_no],
                axis=0,
                weights=weights[labels == cluster_no],
            )
    return centres


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (cells[:, [0]] - centres[:, 0]) ** 2 + (cells[:, [1]] - centres[:, 1]) ** 2
