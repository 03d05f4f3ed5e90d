"""Strict numeric parsing and guards for floating-point values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, when

# Spark's cast also accepts 'NaN', 'inf', '1d', '0x1p3' and tabs, none of which are valid in a
# measurement. Possessive quantifiers avoid backtracking on long digit sequences.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite. NaN yields false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    as_double = number.cast("double")
    return when(is_finite(as_double), as_double)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal string as a double, allowing a sign, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_whole(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint; return null on invalid input or 64-bit overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a finite decimal as `data_type`. For bigint, integers skip the double cast to avoid precision loss."""
    rounded = parse_decimal(text).try_cast(data_type)
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).otherwise(rounded)
        if data_type == "bigint"
        else rounded
    )


def clamp(number: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the number to [lower, upper].

    Nulls are preserved and NaN becomes the upper bound. Null bounds are ignored.
    """
    return when(number > upper, upper).when(number < lower, lower).otherwise(number)


def weighted_mean(number: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    return F.sum(number.cast("double") * weight) / F.sum(
        when(isnotnull(number), weight)
    )
