"""Category encoding and feature engineering for raw accidents, and correlations between numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.accidents import (
    CALENDAR_FEATURES,
    CATEGORICAL_COLUMNS,
    COORDINATES,
    GRID_COORDINATES,
    HOUR_OF_DAY,
    KEY_COLUMN,
    MEASURE_COLUMNS,
    RISK_FEATURES,
    SEVERITY,
    TIME_PERIOD,
)
from kerbstone.operators.conversion import normalize_text
from kerbstone.operators.correlation import compute_pairwise_correlations
from kerbstone.operators.derivation import add_features
from kerbstone.operators.encoding import CategoryDictionary, fit_dictionary
from kerbstone.plans.outcome import JobResult
from kerbstone.queries.cleaning import parse_dates_times
from kerbstone.queries.inputs import load_cleaned_accidents
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.sources.tables import read_table


def category_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the values of each categorical column in code point order, and save the dictionary.

    Values are trimmed and lower-cased first. `CategoryDictionary.load` reads the result from `<output>/dictionary`.
    """
    path = f"{output or new_scratch_path(spark, 'category_dictionary')}/dictionary"
    fit_dictionary(
        normalize_text(read_table(spark, data_dir, "accidents"), CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    ).save(path)
    return CategoryDictionary.load(spark, path).entries.withColumn(
        "category_index", col("category_index").cast("int")
    )


def index_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add a numeric index for each of the five categorical columns, as required by tree models.

    The index is the position of the trimmed, lower-cased value in code point order. Nulls get a null index.
    """
    normalized_df = normalize_text(
        read_table(spark, data_dir, "accidents").select(
            "record_id", *CATEGORICAL_COLUMNS
        )
    )
    dictionary = fit_dictionary(normalized_df, CATEGORICAL_COLUMNS)
    return JobResult(
        dictionary.encode(normalized_df), {"n_categories": dictionary.n_values}
    ).delivered(output)


def index_encode_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dense, ordered indexes for the high-cardinality LSOA code and accident key columns."""
    code_columns = ["lsoa_of_accident_location", KEY_COLUMN]
    normalized_df = normalize_text(
        read_table(spark, data_dir, "accidents").select("record_id", *code_columns)
    )
    encoded_df = fit_dictionary(normalized_df, code_columns, many_values=True).encode(
        normalized_df, "bigint"
    )
    return encoded_df.toDF("record_id", *code_columns, "area_idx", "accident_idx")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive day of week, weekend flag, month, quarter, hour and time period.

    Day of week starts at 1 for Sunday. The weekend flag is 0 for a null date; the period is night for a null time.
    """
    features = [*CALENDAR_FEATURES, HOUR_OF_DAY, TIME_PERIOD]
    features_df = add_features(parse_dates_times(spark, data_dir), features)
    return features_df.select("record_id", *[feature.name for feature in features])


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive vehicles per casualty, the severity score and the flag for high-risk conditions."""
    normalized_df = normalize_text(
        read_table(spark, data_dir, "accidents"), [SEVERITY, *CATEGORICAL_COLUMNS]
    )
    return add_features(normalized_df, RISK_FEATURES).select(
        "record_id", *[feature.name for feature in RISK_FEATURES]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features, grid coordinates and severity score for cleaned accidents.

    A coefficient near 1 or -1 indicates redundant columns. The rank correlation detects this even when a few
    outliers distort the Pearson correlation.
    """
    numeric_columns = [
        *COORDINATES,
        *GRID_COORDINATES,
        "accident_year",
        *MEASURE_COLUMNS,
    ]
    features = [HOUR_OF_DAY, *CALENDAR_FEATURES, *RISK_FEATURES]
    source_columns = [name for feature in features for name in feature.sources]
    features_df = add_features(
        load_cleaned_accidents(spark, data_dir, *numeric_columns, *source_columns),
        features,
    )
    return compute_pairwise_correlations(
        features_df, [*numeric_columns, *[feature.name for feature in features]]
    )
