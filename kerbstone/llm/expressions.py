"""Column expressions shared by the corpus operators. All of them run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    lit,
    regexp_extract_all,
    transform,
)

# In Java regexes, whitespace is exactly the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of the pattern in order, or an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    A column referenced inside an array function may be inlined and re-evaluated for every element.
    Binding it to a lambda variable prevents this.
    """
    return transform(array(value), body)[0]


def assign_fold(doc_id: Column, n_folds: int = 5) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo `n_folds`."""
    return crc32(null_to_empty(doc_id.cast("string")).cast("binary")) % n_folds
