"""Exact fixed-radius neighbour counts, without materializing all pairs.

Space is divided into grid cells. Each probe (query point) is compared with the bounding boxes of
the records in nearby sub-cells: a box entirely inside the radius is counted in one step, and a box
entirely outside it is pruned. Only boxes that cross the search boundary or may contain the nearest
neighbour need refinement. Leaf boxes store their few records inline, so these are compared
directly, and nothing is shuffled or stored per probe-box pair. Only dense boxes are subdivided.
A probe with m neighbours therefore takes O(sqrt(m)) steps, and any number of records at the same
location takes a single step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from kerbstone.functions.columns import column, sum_columns
from kerbstone.functions.features import flag
from kerbstone.functions.geo import chord_to_arc, arc_to_chord, to_cartesian
from kerbstone.operators.joins import lookup_join, shuffle_lookup_join
from kerbstone.runtime.session import get_compute_partition_count
from kerbstone.runtime.snapshots import Snapshot, snapshot

# Boxes with at most this many records are leaves, whose records are compared individually.
LEAF_RECORDS = 256

_SPLITS_PER_AXIS = 8
_MIN_CELL_SIZE_METRES = 2.0**-24
_AXES = ("x", "y", "z")
_PROBE_COLUMNS = [f"probe_{axis}" for axis in _AXES]
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
_SUB_CELL_COLUMNS = [f"sub_{axis}" for axis in _AXES]


def count_neighbours(
    rows: DataFrame,
    record_id: str,
    coordinate_cols: Sequence[str],
    focus: Column,
    marked: Column,
    metres: float,
) -> DataFrame:
    """For each row matching `focus`, count the other rows within a great-circle distance of `metres`.

    `coordinate_cols` names the latitude and longitude columns; rows missing either value are ignored.
    The result has the columns `record_id`, n_neighbours, n_marked (neighbours matching `marked`)
    and nearest_metres, which is null if there are no neighbours.
    """
    position = to_cartesian(*[column(name) for name in coordinate_cols])
    points = snapshot(
        rows.select(
            column(record_id).alias("id"),
            *[value.alias(axis) for axis, value in zip(_AXES, position)],
            flag(focus).alias("focus"),
            flag(marked).alias("marked"),
        ).filter("x IS NOT NULL"),
        {"n_focused": zeroifnull(F.sum("focus"))},
    )
    focus_df = points.rows.filter("focus = 1").withColumnsRenamed(
        dict(zip(_AXES, _PROBE_COLUMNS))
    )
    probes_df = focus_df.groupBy(*_PROBE_COLUMNS).agg(F.min("id").alias("probe_id"))
    totals_df = _search_within_radius(
        points.rows, probes_df, points.figures["n_focused"], arc_to_chord(metres)
    )
    return lookup_join(focus_df, snapshot(totals_df), _PROBE_COLUMNS).select(
        col("id").alias(record_id),
        expr("n_records - 1 AS n_neighbours"),
        expr("n_marked - marked AS n_marked"),
        chord_to_arc(sqrt("best")).alias("nearest_metres"),
    )


def _search_within_radius(
    points: DataFrame, probes_df: DataFrame, n_probes: int, reach: float
) -> DataFrame:
    """Count the records within radius `reach` of each probe, including the probe's own.

    The `best` column holds the squared distance to the nearest neighbour.
    """
    # Side lengths are powers of two, so sub-cells nest exactly despite floating-point rounding.
    side = _SPLITS_PER_AXIS * 2.0 ** math.ceil(math.log2(max(2 * reach, 1.0)))
    # The initial sub-cells are at least as wide as the search diameter, so at most eight per probe need refinement.
    boxes = snapshot(_boxes(_with_cells(points, side), side, with_records=False))
    candidates_df = lookup_join(
        _repartition_by_probe(
            _get_candidate_cells(probes_df, side, reach), 8 * n_probes
        ),
        boxes,
        _CELL_COLUMNS,
        "inner",
    )
    level_dfs = []
    while True:
        level = snapshot(
            _evaluate_candidates(candidates_df, reach), {"n_open": count_if("is_open")}
        )
        level_dfs.append(level.rows)
        unresolved_df = level.rows.filter("is_open")
        n_open = level.figures["n_open"]
        if not n_open:
            break
        side /= _SPLITS_PER_AXIS
        unresolved_cells_df = _repartition_by_probe(
            unresolved_df.select(
                "probe_id", *_PROBE_COLUMNS, *_CELL_COLUMNS, "counted", "best"
            ),
            n_open,
        )
        points = _get_points_in_cells(points, unresolved_df, side)
        boxes = _boxes(points, side, with_records=True)
        candidates_df = shuffle_lookup_join(
            unresolved_cells_df, boxes, _CELL_COLUMNS, "inner", keys_from=unresolved_df
        )
    return (
        reduce(DataFrame.unionByName, level_dfs)
        .groupBy(*_PROBE_COLUMNS)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_marked").alias("n_marked"),
            F.min("best").alias("best"),
        )
    )


def _get_candidate_cells(probes_df: DataFrame, side: float, reach: float) -> DataFrame:
    """Pair each probe with the cells its search radius may overlap (at most eight)."""
    for probe_col, cell_col in zip(_PROBE_COLUMNS, _CELL_COLUMNS):
        first, last = (
            floor((col(probe_col) + offset) / side) for offset in (-reach, reach)
        )
        probes_df = probes_df.withColumn(cell_col, explode(sequence(first, last)))
    return probes_df.selectExpr("*", "false AS counted", "double(NULL) AS best")


def _repartition_by_probe(unresolved_cells_df: DataFrame, n_open: int) -> DataFrame:
    return unresolved_cells_df.repartition(
        get_compute_partition_count(unresolved_cells_df.sparkSession, n_open),
        "probe_id",
    )


def _with_cells(points: DataFrame, side: float) -> DataFrame:
    return points.select(
        *_AXES,
        "marked",
        *[floor(col(axis) / side).alias(f"cell_{axis}") for axis in _AXES],
    )


def _get_points_in_cells(
    points: DataFrame, unresolved_cells_df: DataFrame, side: float
) -> DataFrame:
    """Materialize the points in unresolved cells, with `cell_records`, so finer levels scan only those points."""
    cells = snapshot(
        unresolved_cells_df.groupBy(*_CELL_COLUMNS).agg(
            F.max("box_records").alias("cell_records")
        )
    )
    return snapshot(
        lookup_join(_with_cells(points, side), cells, _CELL_COLUMNS, "inner")
    ).rows


def _boxes(points: DataFrame, side: float, *, with_records: bool) -> DataFrame:
    """Compute the counts and bounding box of each sub-cell, optionally with the `records` of leaf boxes."""
    sub_side = side / _SPLITS_PER_AXIS
    points = points.withColumns(
        {
            sub_cell_col: floor(col(axis) / sub_side)
            for sub_cell_col, axis in zip(_SUB_CELL_COLUMNS, _AXES)
        }
    )
    bounds = [
        expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in _AXES
        for agg_func in ("min", "max")
    ]
    agg_exprs = [
        expr("count(*) AS box_records"),
        expr("sum(marked) AS box_marked"),
        *bounds,
    ]
    if not with_records:
        return points.groupBy(*_CELL_COLUMNS, *_SUB_CELL_COLUMNS).agg(*agg_exprs)
    points = lookup_join(points, _find_dense_boxes(points), _SUB_CELL_COLUMNS)
    # At the minimum cell size, group by exact location. Such boxes never need refinement, so the search terminates.
    location_cols = _AXES if side <= _MIN_CELL_SIZE_METRES else ()
    dense_boxes_df = (
        points.filter("crowded")
        .groupBy(*_CELL_COLUMNS, *_SUB_CELL_COLUMNS, *location_cols)
        .agg(*agg_exprs)
        .drop(*location_cols)
    )
    return (
        points.filter("crowded IS NULL")
        .select(*_AXES, "marked", *_CELL_COLUMNS, *_SUB_CELL_COLUMNS)
        # Every record has to be shuffled anyway, so map-side aggregation would only add counts and bounds to the shuffle.
        .repartition(*_SUB_CELL_COLUMNS)
        .groupBy(*_CELL_COLUMNS, *_SUB_CELL_COLUMNS)
        .agg(*agg_exprs, collect_list(struct(*_AXES, "marked")).alias("records"))
        .unionByName(dense_boxes_df, allowMissingColumns=True)
    )


def _find_dense_boxes(points: DataFrame) -> Snapshot:
    counts_df = (
        points.filter(col("cell_records") > LEAF_RECORDS)
        .groupBy(*_SUB_CELL_COLUMNS)
        .count()
    )
    return snapshot(
        counts_df.filter(col("count") > LEAF_RECORDS).select(
            *_SUB_CELL_COLUMNS, lit(True).alias("crowded")
        )
    )


def _explode_boxes(candidates_df: DataFrame, wanted: Column) -> DataFrame:
    """Explode each leaf box matching `wanted` into one box per record."""
    offsets = [col(f"record.{axis}") - col(f"probe_{axis}") for axis in _AXES]
    squared_distance = sum_columns(offset * offset for offset in offsets)
    record_exprs = {
        "near": squared_distance,
        "far": squared_distance,
        "box_records": lit(1),
        "box_marked": col("record.marked"),
    }
    return candidates_df.withColumn(
        "record", explode_outer(when(wanted, col("records")))
    ).withColumns(
        {
            name: when(col("record").isNull(), col(name)).otherwise(value)
            for name, value in record_exprs.items()
        }
    )


def _evaluate_candidates(candidates_df: DataFrame, reach: float) -> DataFrame:
    """Evaluate the probe-box pairs in `candidates_df`, which joins each probe to the boxes in its unresolved cells.

    `near` and `far` are the squared distances from a probe to the closest and farthest points of a box.
    Each probe gets one row per box that may need subdividing, plus one row aggregating all other boxes.
    `counted` flags a box whose records have already been counted, so it only affects the nearest distance.
    """
    min_offsets = [
        expr(f"greatest(min_{axis} - probe_{axis}, probe_{axis} - max_{axis}, 0)")
        for axis in _AXES
    ]
    max_offsets = [
        expr(f"greatest(probe_{axis} - min_{axis}, max_{axis} - probe_{axis})")
        for axis in _AXES
    ]
    near = col("near")
    far = col("far")
    squared_radius = reach * reach
    within_radius = far <= squared_radius
    should_count = within_radius & ~col("counted")
    has_colocated_neighbour = F.sum(when(far == 0, col("box_records"))) > 1
    nearest_upper_bound = F.min(least("best", when(within_radius & (far > 0), far)))
    needs_refinement = (near < far) & (
        ~within_radius | expr("best IS NULL OR near < best")
    )
    next_cell = [
        when(needs_refinement, col(f"sub_{axis}")).alias(f"next_{axis}")
        for axis in _AXES
    ]
    squared_distances = {
        "near": sum_columns(offset * offset for offset in min_offsets),
        "far": sum_columns(offset * offset for offset in max_offsets),
    }
    overlapping_df = candidates_df.withColumns(squared_distances).filter(
        near <= squared_radius
    )
    if "records" in candidates_df.columns:
        overlapping_df = _explode_boxes(overlapping_df, needs_refinement).filter(
            near <= squared_radius
        )
    return (
        overlapping_df.groupBy("probe_id", *_PROBE_COLUMNS, *next_cell)
        .agg(
            F.sum(when(should_count, col("box_records")).otherwise(0)).alias(
                "n_records"
            ),
            F.sum(when(should_count, col("box_marked")).otherwise(0)).alias("n_marked"),
            when(has_colocated_neighbour, 0.0)
            .otherwise(nearest_upper_bound)
            .alias("best"),
            F.max("box_records").alias("box_records"),
            F.max(within_radius).alias("counted"),
            F.min(near).alias("near"),
        )
        .withColumnsRenamed({f"next_{axis}": f"cell_{axis}" for axis in _AXES})
        .withColumn("best", F.min("best").over(Window.partitionBy("probe_id")))
        .withColumn(
            "is_open", expr("cell_x IS NOT NULL AND (NOT counted OR near < best)")
        )
        .drop("near")
    )
