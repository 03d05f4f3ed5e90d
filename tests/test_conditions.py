"""Tests that SQL filter conditions compare numeric columns as numbers, regardless of their type in each extract."""

from __future__ import annotations

import pytest

from kerbstone.queries.files import union_severe_accidents
from kerbstone.queries.shared_sql import GRID, MEASURES, decimal
from tests.comparing import fetch_sql_rows, to_sorted_tuples

LIMITS = dict(
    zip([*GRID, *MEASURES, "accident_year"], [400_000, 300_000, 40, 3, 2, 2005])
)


@pytest.mark.parametrize(("name", "limit"), LIMITS.items())
def test_numeric_condition_filters_both_extracts(spark, small_dir, name, limit):
    expected_sql = f"""
        SELECT 'accident_archive', count(*) FROM accident_archive WHERE {decimal(name)} >= {limit}
        UNION ALL SELECT 'accidents', count(*) FROM accidents WHERE {name} >= {limit}"""
    actual_df = (
        union_severe_accidents(spark, small_dir, f"{name} >= {limit}")
        .groupBy("source")
        .count()
    )
    assert to_sorted_tuples(actual_df) == sorted(
        fetch_sql_rows(expected_sql, small_dir)
    )
