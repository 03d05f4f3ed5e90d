"""String expressions. "Spaces" means U+0020 only; tabs and non-breaking spaces are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate, ifnull, lit, lower, nullif, trim


def lower_case(text: Column) -> Column:
    """Convert text to lower case using locale-independent Unicode rules.

    Plain `lower` uses the JVM locale, so an executor with a Turkish locale would produce a dotless i.
    The UNICODE collation forces the root locale, and the cast restores binary collation.
    """
    return lower(collate(text, "UNICODE")).cast("string")


def fold(text: Column) -> Column:
    """Trim and lower-case text for case-insensitive comparison, preserving nulls."""
    return lower_case(trim(text))


def fill_and_trim(
    text: Column, placeholder: str, *, blank_as_missing: bool = False
) -> Column:
    """Trim text and fill nulls with `placeholder`. Also fill blank strings if `blank_as_missing` is set."""
    trimmed = trim(text)
    return ifnull(
        empty_to_null(trimmed) if blank_as_missing else trimmed, lit(placeholder)
    )


def standardize(
    text: Column, placeholder: str, *, blank_as_missing: bool = False
) -> Column:
    """Trim text, fill missing values and convert to lower case. The result is never null."""
    return lower_case(
        fill_and_trim(text, placeholder, blank_as_missing=blank_as_missing)
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces, or null for null input."""
    return trim(text) == ""
