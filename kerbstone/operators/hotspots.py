"""Hotspot detection: connected regions of grid cells with more records than the average non-empty cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, ifnull, lag, when, zeroifnull

from kerbstone.functions.columns import columns
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.snapshots import snapshot_small_table, snapshot

# Pack cell coordinates into a single ID that sorts in row-major order, and unpack the lowest ID.
_CELL_ID_EXPR = "shiftleft(bigint(cell_y), 32) + cell_x + 2147483648"
_FIRST_CELL_Y_EXPR = "int(shiftright(min(cell_no), 32))"
_FIRST_CELL_X_EXPR = "int((min(cell_no) & 4294967295) - 2147483648)"


def find_dense_regions(
    df: DataFrame, coordinate_cols: Sequence[str], cells_per_degree: int
) -> DataFrame:
    """Return one row per dense cell, with its region's first cell and size.

    Dense cells that share an edge or a corner belong to the same region. `coordinate_cols` names the
    latitude and longitude columns; rows missing either value are ignored.
    """
    cells_df = snapshot_small_table(
        _with_run_ids(_find_dense_cells(df, coordinate_cols, cells_per_degree))
    ).rows
    components = connected_components(_find_adjacent_runs(cells_df))
    run_components = components.narrowed(
        components.rows.withColumnRenamed("node", "run")
    )
    members_df = lookup_join(cells_df, run_components, ["run"]).withColumn(
        "component", ifnull("component", "run")
    )
    regions_df = members_df.groupBy("component").agg(
        expr(_FIRST_CELL_Y_EXPR).alias("region_y"),
        expr(_FIRST_CELL_X_EXPR).alias("region_x"),
        count("*").alias("region_cells"),
        F.sum("n_records").alias("region_records"),
    )
    return lookup_join(
        members_df, snapshot_small_table(regions_df), ["component"]
    ).drop("cell_no", "run", "component")


def _find_dense_cells(
    df: DataFrame, coordinate_cols: Sequence[str], cells_per_degree: int
) -> DataFrame:
    cell_y, cell_x = (
        floor(degrees * cells_per_degree).cast("int")
        for degrees in columns(coordinate_cols)
    )
    cell_counts = snapshot(
        df.groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(count("*").alias("n_records"))
        .filter("cell_y IS NOT NULL AND cell_x IS NOT NULL"),
        {"n_records": zeroifnull(F.sum("n_records"))},
    )
    # Floor division is safe: an integer exceeds the mean if and only if it exceeds the floor of the mean.
    return cell_counts.rows.filter(
        col("n_records")
        > cell_counts.figures["n_records"] // max(cell_counts.n_rows, 1)
    )


def _with_run_ids(cells_df: DataFrame) -> DataFrame:
    """Label each run of consecutive cells in a grid row with its first cell's ID, to shrink the graph."""
    row_window = Window.partitionBy("cell_y").orderBy("cell_x")
    is_run_start = ~lag("cell_x").over(row_window).eqNullSafe(col("cell_x") - 1)
    return (
        cells_df.withColumn("cell_no", expr(_CELL_ID_EXPR))
        .withColumn("run", when(is_run_start, col("cell_no")))
        .withColumn("run", F.max("run").over(row_window))
    )


def _find_adjacent_runs(cells_df: DataFrame) -> DataFrame:
    neighbours_above_df = cells_df.selectExpr(
        "run AS a",
        "cell_y + 1 AS cell_y",
        "explode(sequence(cell_x - 1, cell_x + 1)) AS cell_x",
    )
    cell_runs_df = cells_df.selectExpr("run AS b", "cell_y", "cell_x")
    return (
        neighbours_above_df.join(cell_runs_df, ["cell_y", "cell_x"])
        .select("a", "b")
        .distinct()
    )
