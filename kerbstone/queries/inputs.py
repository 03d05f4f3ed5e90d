"""Loaders for the cleaned accidents that select only the columns a report needs, to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.accidents import CLEANING_RULES
from kerbstone.plans.cleaning import clean_columns, clean_with_counts
from kerbstone.sources.tables import read_table


def load_cleaned_accidents(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the given columns of the cleaned accidents."""
    return clean_columns(
        read_table(spark, data_dir, "accidents"), CLEANING_RULES, columns
    ).rows


def load_accident_counts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the cleaned accidents grouped by the given columns, with row counts in `n_rows`."""
    return clean_with_counts(
        read_table(spark, data_dir, "accidents"), CLEANING_RULES, columns
    ).rows
