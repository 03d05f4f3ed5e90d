"""Multi-column quantiles. Nulls, NaN and infinities are ignored throughout.

Quantiles use the nearest-rank method: the value at rank ceil(percent * n / 100) among a column's n values.
There is no interpolation, so the result always occurs in the column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from kerbstone.functions.columns import column, columns
from kerbstone.functions.numbers import finite
from kerbstone.operators.order_statistics import OrderStatistics, get_values_at_ranks
from kerbstone.runtime.snapshots import Snapshot, create_local_table

# Merging sketches across many partitions loses accuracy, so build them with more than requested.
_SKETCH_MARGIN = 4


class Quantiles(NamedTuple):
    """A column's value count and its quantiles keyed by percent. `at` is empty if there are no values."""

    n_values: int
    at: Mapping[int, float]


def compute_exact_quantiles(
    df: DataFrame,
    col_names: Sequence[str],
    percents: Sequence[int],
    weight: Column | None = None,
) -> dict[str, Quantiles]:
    """Compute exact quantiles for each column, using `weight` as an optional frequency weight."""
    _validate_percents(percents)
    order_stats = OrderStatistics(
        df, {name: finite(column(name)) for name in col_names}, weight
    )
    counts = order_stats.sizes
    requested = [
        (name, percent) for name in col_names if counts[name] for percent in percents
    ]
    values = order_stats.values_at(
        [(name, (counts[name] * percent + 99) // 100) for name, percent in requested]
    )
    quantiles_by_col = {name: {} for name in col_names}
    for (name, percent), value in zip(requested, values):
        quantiles_by_col[name][percent] = value
    return {name: Quantiles(counts[name], quantiles_by_col[name]) for name in col_names}


def compute_approx_quantiles(
    df: DataFrame, col_names: Sequence[str], percents: Sequence[int], rank_error: float
) -> dict[str, Quantiles]:
    """Approximate `compute_exact_quantiles` in a single pass; each rank is off by at most `rank_error` * n."""
    _validate_percents(percents)
    fractions = [percent / 100 for percent in percents]
    accuracy = math.ceil(_SKETCH_MARGIN / rank_error)
    agg_exprs = [
        struct(count(value), percentile_approx(value, fractions, accuracy))
        for value in map(finite, columns(col_names))
    ]
    return {
        name: Quantiles(n_values, dict(zip(percents, values or ())))
        for name, (n_values, values) in zip(col_names, df.agg(*agg_exprs).first())
    }


def build_quantile_table(
    spark: SparkSession, quantiles: Mapping[str, Quantiles], percents: Sequence[int]
) -> DataFrame:
    """Build a DataFrame with one row (column_name, percent, n_values, value) per column and percent."""
    return create_local_table(
        spark,
        [
            (name, percent, stats.n_values, stats.at.get(percent))
            for name, stats in quantiles.items()
            for percent in percents
        ],
        "column_name string, percent int, n_values bigint, value double",
    ).rows


def compute_grouped_quantiles(
    df: DataFrame,
    col_names: Sequence[str],
    percents: Sequence[int],
    group_cols: Sequence[str],
) -> Snapshot:
    """Compute exact quantiles for any number of groups, as rows (group_cols..., column_no, rank, value).

    `column_no` is the column's index in `col_names`. Percents that map to the same rank share a row.
    """
    _validate_percents(percents)
    exploded_values = posexplode(array(*map(finite, columns(col_names)))).alias(
        "column_no", "value"
    )

    def build_rank_exprs(n_values: Column) -> list[Column]:
        return [
            call_function("div", n_values * percent + 99, lit(100))
            for percent in percents
        ]

    return get_values_at_ranks(
        df.select(*columns(group_cols), exploded_values).filter("value IS NOT NULL"),
        [*group_cols, "column_no"],
        build_rank_exprs,
    )


def _validate_percents(percents: Sequence[int]) -> None:
    if not all(
        isinstance(percent, int) and 1 <= percent <= 100 for percent in percents
    ):
        raise ValueError(
            f"percents must be whole numbers from 1 to 100, not {list(percents)}"
        )
