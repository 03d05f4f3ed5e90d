"""Row-level validation: non-null label and numeric range checks."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, count_if, lit, when

from kerbstone.functions.columns import any_of, column, existing_columns, text_columns
from kerbstone.functions.numbers import parse_decimal

MISSING_LABEL = "missing_label"


@dataclass(frozen=True)
class Range:
    """Inclusive bounds for a numeric value. NaN is always out of range; null is always accepted."""

    low: float = -math.inf
    high: float = math.inf

    def excludes(self, value: Column) -> Column:
        """Check whether the value is out of range. The result is never null."""
        return value.isNotNull() & ~value.between(self.low, self.high)

    def excludes_text(self, text: Column) -> Column:
        """Check whether the string is a finite decimal number that is out of range. The result is never null."""
        # Nearly every row is in range after the lenient cast, so the strict parse is rarely evaluated.
        cast_out_of_range = ~text.try_cast("double").between(self.low, self.high)
        return cast_out_of_range.eqNullSafe(True) & parse_decimal(text).isNotNull()


@dataclass(frozen=True)
class RowChecks:
    """Row validation rules. Checks on columns missing from the DataFrame are skipped."""

    label: str
    ranges: Mapping[str, Range]

    def lacks_label(self, df: DataFrame) -> Column:
        """Check whether the label is null. Blank labels are not treated as missing."""
        return column(self.label).isNull() if self.label in df.columns else lit(False)

    def out_of_range(self, df: DataFrame) -> Column:
        """Check whether any validated column is out of range, regardless of the label."""
        return any_of(self._violations(df).values())

    def passes(self, df: DataFrame) -> Column:
        """Check whether the row has a label and passes all range checks."""
        return ~self.lacks_label(df) & ~self.out_of_range(df)

    def first_failure(self, df: DataFrame) -> Column:
        """Return `MISSING_LABEL`, the name of the first out-of-range column, or null if the row is valid."""
        failures = {MISSING_LABEL: self.lacks_label(df), **self._violations(df)}
        return coalesce(
            *[when(condition, reason) for reason, condition in failures.items()]
        )

    def tallies(self, df: DataFrame) -> list[Column]:
        """Return aggregates for n_rows, its split into n_missing_label, n_invalid and n_valid, and rows_removed."""
        is_unlabelled = self.lacks_label(df)
        n_rows = count("*")
        n_missing_label = count_if(is_unlabelled)
        n_invalid = count_if(~is_unlabelled & self.out_of_range(df))
        return [
            n_rows.alias("n_rows"),
            n_missing_label.alias("n_missing_label"),
            n_invalid.alias("n_invalid"),
            (n_rows - n_missing_label - n_invalid).alias("n_valid"),
            (n_missing_label + n_invalid).alias("rows_removed"),
        ]

    def _violations(self, df: DataFrame) -> dict[str, Column]:
        string_cols = text_columns(df)
        return {
            name: _violates_range(name, self.ranges[name], name in string_cols)
            for name in existing_columns(df, self.ranges)
        }


@lru_cache(maxsize=256)
def _violates_range(name: str, limits: Range, is_text: bool) -> Column:
    return (
        limits.excludes_text(column(name)) if is_text else limits.excludes(column(name))
    )


def keep_valid(df: DataFrame, checks: RowChecks) -> DataFrame:
    """Return the rows that pass all checks, unchanged. Also supports streaming DataFrames."""
    return df.filter(checks.passes(df))
