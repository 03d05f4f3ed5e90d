"""Frequency and severity reports on all cleaned accidents, by location, time and conditions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    month,
    rint,
    trunc,
    year,
    zeroifnull,
)

from kerbstone.accidents import (
    CALENDAR_FEATURES,
    CATEGORICAL_COLUMNS,
    SEVERITY_CLASSES,
    DISTRICT,
    MEASURE_COLUMNS,
    RISK_FEATURES,
    ROAD_WEATHER_SUMMARY,
    SEVERITY,
    TIME_PERIOD,
    is_severe,
)
from kerbstone.functions.numbers import weighted_mean
from kerbstone.operators.derivation import add_features
from kerbstone.operators.reshaping import melt
from kerbstone.operators.summaries import (
    get_top_groups,
    get_top_groups_by_stratum,
    with_share,
)
from kerbstone.plans.cleaning import N_ROWS
from kerbstone.queries.inputs import load_cleaned_accidents, load_accident_counts

_WEIGHTED_ROAD_WEATHER = replace(ROAD_WEATHER_SUMMARY, weight=N_ROWS)


def top_road_weather_groups(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent combinations of road type and weather."""
    return get_top_groups(
        load_accident_counts(spark, data_dir, *ROAD_WEATHER_SUMMARY.inputs),
        _WEIGHTED_ROAD_WEATHER,
        k,
    )


def district_top_conditions(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent combinations of road type and weather per district."""
    counts_df = load_accident_counts(
        spark, data_dir, DISTRICT, *ROAD_WEATHER_SUMMARY.inputs
    )
    return get_top_groups_by_stratum(
        counts_df, [DISTRICT], _WEIGHTED_ROAD_WEATHER, k, share="district_share"
    )


def severity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down accident severity by road type, weather, surface, light and area type."""
    cleaned_df = load_cleaned_accidents(spark, data_dir, SEVERITY, *CATEGORICAL_COLUMNS)
    return (
        melt(
            cleaned_df,
            {name: col(name) for name in CATEGORICAL_COLUMNS},
            keep=[SEVERITY],
        )
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("total_accidents"),
            *[
                count_if(col(SEVERITY) == label).alias(f"n_{label}")
                for label in SEVERITY_CLASSES
            ],
            (count_if(is_severe()) / count("*")).alias("severe_share"),
        )
    )


def risk_conditions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accident outcomes by high-risk conditions flag, area type and speed limit."""
    condition_columns = [name for name in CATEGORICAL_COLUMNS if name != "road_type"]
    weight = col(N_ROWS)
    # Scale to whole hundredths so the sum is exact and the mean does not depend on row order.
    scaled_ratio = rint(col("vehicles_per_casualty") * 100)
    return (
        add_features(
            load_accident_counts(
                spark, data_dir, SEVERITY, *condition_columns, *MEASURE_COLUMNS
            ),
            RISK_FEATURES,
        )
        .groupBy("high_risk_conditions", "urban_or_rural_area", "speed_limit")
        .agg(
            F.sum(weight).alias("total_accidents"),
            weighted_mean(col("severity_score"), weight).alias("avg_severity_score"),
            weighted_mean(col("number_of_casualties"), weight).alias("avg_casualties"),
            (weighted_mean(scaled_ratio, weight) / 100).alias(
                "avg_vehicles_per_casualty"
            ),
        )
    )


def weekday_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and severe accidents by quarter, day of week and time period."""
    cleaned_df = load_cleaned_accidents(
        spark, data_dir, SEVERITY, "date_std", "time_std"
    )
    counts_df = (
        add_features(cleaned_df, [*CALENDAR_FEATURES, TIME_PERIOD])
        .groupBy("quarter", "day_of_week", "time_period", "is_weekend")
        .agg(
            count("*").alias("total_accidents"),
            count_if(isnull("time_std")).alias("n_no_time"),
            count_if(is_severe()).alias("n_severe"),
        )
    )
    return with_share(counts_df, "total_accidents", "share")


def district_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in monthly accident counts per district.

    Months without accidents have no row. For the same month a year later, `year_before` is 0 and the change is null.
    """
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy(DISTRICT).orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        load_cleaned_accidents(spark, data_dir, DISTRICT, SEVERITY, "date_std")
        .filter("date_std IS NOT NULL")
        .groupBy(DISTRICT, trunc("date_std", "month").alias("month_start"))
        .agg(
            count("*").alias("total_accidents"), count_if(is_severe()).alias("n_severe")
        )
        .withColumn(
            "year_before", zeroifnull(F.sum("total_accidents").over(prior_year_window))
        )
        .withColumn(
            "change_share",
            expr("try_divide(total_accidents - year_before, year_before)"),
        )
    )
