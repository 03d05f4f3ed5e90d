"""Spatial analysis of the cleaned accidents: neighbour counts, clusters and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.accidents import COORDINATES, SEVERITY, is_severe
from kerbstone.operators.clustering import cluster_points
from kerbstone.operators.hotspots import find_dense_regions
from kerbstone.operators.neighbours import count_neighbours
from kerbstone.queries.inputs import load_cleaned_accidents


def fatal_site_neighbours(
    spark: SparkSession, data_dir: str, metres: float = 250.0
) -> DataFrame:
    """Count total and severe neighbours within `metres` of each fatal accident, and find the distance to the nearest.

    Uses great-circle distance on a spherical Earth. Other accidents at identical coordinates count as neighbours.
    """
    cleaned_df = load_cleaned_accidents(
        spark, data_dir, "record_id", SEVERITY, *COORDINATES
    )
    is_fatal = col(SEVERITY) == "fatal"
    counts_df = count_neighbours(
        cleaned_df,
        "record_id",
        COORDINATES,
        focus=is_fatal,
        marked=is_severe(),
        metres=metres,
    )
    return counts_df.withColumnRenamed("n_marked", "n_severe")


def location_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Cluster the accident locations using k-means with a tolerance of 0.01 degrees.

    Returns fewer than `k` clusters only if there are fewer than `k` distinct locations. Results are deterministic.
    """
    cleaned_df = load_cleaned_accidents(spark, data_dir, "record_id", *COORDINATES)
    return cluster_points(cleaned_df, COORDINATES, k, tolerance=0.01)


def hotspot_regions(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 64
) -> DataFrame:
    """Group adjacent grid cells with above-average accident counts into connected regions.

    Returns one row per dense cell. A region is identified by its southernmost cell, taking the westernmost on ties.
    """
    regions_df = find_dense_regions(
        load_cleaned_accidents(spark, data_dir, *COORDINATES),
        COORDINATES,
        cells_per_degree,
    )
    return regions_df.withColumnsRenamed(
        {"n_records": "n_accidents", "region_records": "region_accidents"}
    )
