"""Column expressions for feature engineering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, weekday, when

from kerbstone.functions.columns import any_of

_SATURDAY = 5  # `F.weekday` starts at Monday = 0


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def weekend_flag(date: Column) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return flag(weekday(date) >= _SATURDAY)


def bucketize(
    value: Column, buckets: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Return the name of the first bucket whose inclusive range contains the value, or `default`."""
    cases = [
        when(value.between(low, high), name) for name, (low, high) in buckets.items()
    ]
    return coalesce(*cases, lit(default))


def ordinal_score(
    label: Column, scores: Mapping[str, int], default: int | None = 0
) -> Column:
    """Map a label to its score, using `default` for null and unknown labels."""
    cases = [when(label == name, score) for name, score in scores.items()]
    return coalesce(*cases, lit(default))


def guarded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Return the ratio rounded half up, treating a null or non-positive denominator as 1."""
    return F.round(numerator / when(denominator > 0, denominator).otherwise(1), digits)


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text contains any keyword as a substring, ignoring word boundaries."""
    return any_of(text.contains(keyword) for keyword in keywords)
