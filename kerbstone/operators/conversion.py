"""String normalization and type conversion for multiple columns in a single projection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from kerbstone.functions.columns import (
    column,
    existing_columns,
    text_columns,
    sum_columns,
)
from kerbstone.functions.datetimes import parse_date, parse_time
from kerbstone.functions.features import flag
from kerbstone.functions.numbers import parse_number
from kerbstone.functions.text import fold, standardize


def map_text(
    df: DataFrame,
    transform: Callable[[Column], Column],
    column_names: Iterable[str] | None = None,
) -> DataFrame:
    """Apply `transform` to the given columns, or to all string columns by default."""
    column_names = text_columns(df) if column_names is None else column_names
    return df.withColumns({name: transform(column(name)) for name in column_names})


def normalize_text(
    df: DataFrame, column_names: Iterable[str] | None = None
) -> DataFrame:
    """Trim and lowercase string columns, preserving nulls."""
    return map_text(df, fold, column_names)


def standardize_text(
    df: DataFrame,
    placeholder: str,
    column_names: Iterable[str] | None = None,
    *,
    blank_as_missing: bool = False,
) -> DataFrame:
    """Fill missing values in string columns with `placeholder`, then trim and lowercase the columns."""
    return map_text(
        df,
        lambda text: standardize(text, placeholder, blank_as_missing=blank_as_missing),
        column_names,
    )


def cast_numbers(
    df: DataFrame, target_types: Mapping[str, str], failures: str | None = None
) -> DataFrame:
    """Cast columns to the numeric `target_types`, skipping columns that are not in `df`.

    Strings must be finite decimal numbers. Integer casts truncate toward zero. Unparseable or out-of-range
    values become null. If `failures` is given, a column with that name counts the failed casts per row.
    """
    current_types = dict(df.dtypes)
    text_cols = text_columns(df)
    converted = {
        name: (
            parse_number(column(name), target_types[name])
            if name in text_cols
            else column(name).try_cast(target_types[name])
        )
        for name in existing_columns(df, target_types)
        if current_types[name] != target_types[name]
    }
    if failures:
        failure_flags = [
            flag(column(name).isNotNull() & value.isNull())
            for name, value in converted.items()
        ]
        converted[failures] = sum_columns(failure_flags)
    return df.withColumns(converted)


def add_dates(
    df: DataFrame, column_mapping: Mapping[str, str], formats: Sequence[str]
) -> DataFrame:
    """Parse each source column in `column_mapping` into its target date column, skipping missing columns."""
    return df.withColumns(
        {
            column_mapping[name]: parse_date(column(name), formats)
            for name in existing_columns(df, column_mapping)
        }
    )


def add_times(
    df: DataFrame, column_mapping: Mapping[str, str], formats: Sequence[str]
) -> DataFrame:
    """Parse each source column in `column_mapping` into its target time column, skipping missing columns."""
    return df.withColumns(
        {
            column_mapping[name]: parse_time(column(name), formats)
            for name in existing_columns(df, column_mapping)
        }
    )
