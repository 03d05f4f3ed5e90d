"""Data profiling queries on raw tables, used to inform the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, when

from kerbstone.accidents import (
    CATEGORICAL_COLUMNS,
    DISTRICT,
    GRID_COORDINATES,
    KEY_COLUMN,
    MEASURE_COLUMNS,
    PLACEHOLDER,
    ROAD_WEATHER_SUMMARY,
    SEVERITY,
    TIME_FORMATS,
)
from kerbstone.functions.datetimes import parse_time
from kerbstone.operators import profiling
from kerbstone.operators.conversion import normalize_text, standardize_text
from kerbstone.operators.outliers import describe_fences
from kerbstone.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
    build_quantile_table,
)
from kerbstone.operators.summaries import compute_histogram
from kerbstone.sources.tables import read_table

_NUMERIC_COLUMNS = (*GRID_COORDINATES, *MEASURE_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blank strings in the accidents table, per column and overall."""
    return profiling.null_profile(read_table(spark, data_dir, "accidents"))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and spelling variants of each label and category."""
    return profiling.compute_value_histograms(
        read_table(spark, data_dir, "accidents"), [SEVERITY, *CATEGORICAL_COLUMNS]
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label and category drift from the extract to the feed, to detect when dictionaries need refitting."""
    baseline_df = read_table(spark, data_dir, "accidents")
    feed_df = read_table(spark, data_dir, "accident_feed")
    return profiling.compare_histograms(
        baseline_df, feed_df, [SEVERITY, *CATEGORICAL_COLUMNS]
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for each column and for (road type, weather) pairs.

    A column whose cardinality is close to the row count is an identifier, not a category.
    """
    return profiling.compute_cardinalities(
        read_table(spark, data_dir, "accidents"), [ROAD_WEATHER_SUMMARY.keys]
    )


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of accident keys and LSOAs, per district and overall."""
    columns_by_alias = {
        "approx_indexes": KEY_COLUMN,
        "approx_areas": "lsoa_of_accident_location",
    }
    raw_df = read_table(spark, data_dir, "accidents")
    df = normalize_text(
        standardize_text(raw_df, PLACEHOLDER, [DISTRICT]), columns_by_alias.values()
    )
    scope = when(col("is_total"), "all").otherwise("district").alias("scope")
    return profiling.estimate_cardinalities(df, DISTRICT, columns_by_alias).select(
        scope, DISTRICT, "n_rows", *columns_by_alias
    )


def quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of the measures in lineitem.

    No interpolation is used, so each quartile is an observed value. Nulls, NaN and infinities are ignored.
    """
    measures = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    percentiles = (25, 50, 75)
    quantiles = compute_exact_quantiles(
        read_table(spark, data_dir, "lineitem"), measures, percentiles
    )
    return build_quantile_table(spark, quantiles, percentiles)


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Q1 and Q3 of the numeric accident columns with a rank error of 1%."""
    percentiles = (25, 75)
    quantiles = compute_approx_quantiles(
        read_table(spark, data_dir, "accidents"),
        _NUMERIC_COLUMNS,
        percentiles,
        rank_error=0.01,
    )
    return build_quantile_table(spark, quantiles, percentiles)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds and outlier counts for the numeric accident columns."""
    return describe_fences(read_table(spark, data_dir, "accidents"), _NUMERIC_COLUMNS)


def hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw accidents per hour of day, sorted by hour with missing or unparseable times first."""
    hour = F.hour(parse_time(col("accident_time"), TIME_FORMATS))
    hours_df = read_table(spark, data_dir, "accidents").select(
        hour.alias("hour_of_day")
    )
    return compute_histogram(hours_df, "hour_of_day").orderBy(
        asc_nulls_first("hour_of_day")
    )
