"""Helpers for referencing columns by literal name and inspecting schemas."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


class MissingColumnsError(ValueError):
    """Raised when a job's input is missing required columns."""


def quoted(name: str) -> str:
    """Escape and backtick-quote `name` as a SQL identifier."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


@lru_cache(maxsize=4096)
def column(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots, brackets or backticks.

    Results are cached because expressions are immutable and building one takes several JVM calls.
    """
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return a column reference for each literal name."""
    return [column(name) for name in names]


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that exist in `df`, in the order given."""
    available = set(df.columns)
    return [name for name in names if name in available]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Check that `df` has all required columns, raising `MissingColumnsError` with any that are missing."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnsError(
            f"the input lacks the needed columns {', '.join(missing)}; it has {', '.join(available)}"
        )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def variable_width_columns(df: DataFrame) -> list[str]:
    """Return the names of the variable-width columns, such as strings and arrays."""
    return [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return _reduce_columns(operator.or_, conditions, False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return _reduce_columns(operator.and_, conditions, True)


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return _reduce_columns(operator.add, cols, 0)


def _reduce_columns(
    op: Callable[[Column, Column], Column], cols: Iterable[Column], default: int
) -> Column:
    return reduce(op, list(cols) or [lit(default)])
