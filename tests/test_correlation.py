"""Tests for running totals and pairwise correlations, checked against plain Python, NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from kerbstone.operators.correlation import compute_pairwise_correlations
from kerbstone.operators.running_totals import with_exclusive_running_total
from tests.comparing import assert_same_rows, to_sorted_tuples


def test_running_total_accumulates_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS amount").repartition(3)
    totals = [
        total
        for _, _, total in to_sorted_tuples(
            with_exclusive_running_total(df, 500, ["id"], "amount", "before")
        )
    ]
    assert totals == [
        sum(prior_id % 7 for prior_id in range(row_id)) for row_id in range(500)
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_missing_values_are_dropped_pairwise_and_spearman_ignores_monotonic_transform(
    table,
):
    rng = np.random.default_rng(0)
    a = rng.integers(-5, 6, 200).astype(float)
    pdf = pd.DataFrame(
        {"a": a, "b": a + rng.normal(size=200), "cubed": a**3, "flat": 0.1}
    )
    pdf.loc[::9, "b"] = [math.inf, math.nan] * 11 + [-math.inf]
    df = table(
        "a double, b double, cubed double, flat double",
        list(pdf.itertuples(index=False, name=None)),
    )

    finite_pdf = pdf.where(np.isfinite(pdf))
    pearson = finite_pdf.corr()
    spearman = finite_pdf.rank().corr()
    expected = [
        (
            x,
            y,
            len(finite_pdf[[x, y]].dropna()),
            *([None, None] if y == "flat" else [pearson[x][y], spearman[x][y]]),
        )
        for x in pdf
        for y in pdf
        if x < y
    ]
    assert_same_rows(
        compute_pairwise_correlations(df, list(pdf)[::-1]).collect(), expected
    )
    assert spearman["a"]["cubed"] == pytest.approx(1)
