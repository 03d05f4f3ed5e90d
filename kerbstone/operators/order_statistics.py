"""Exact order statistics (k-th smallest values), without sorting or shuffling the values.

The first pass builds a coarse histogram and finds the bucket containing each target rank, called
its bracket. If a bracket has more than one distinct value, the next pass builds a finer histogram
of just that range, and so on. Counts are aggregated before the shuffle and the number of buckets is
bounded, so data skew has no effect. Small integers take one pass; other values take two or three.

Use `OrderStatistics` for a few named series, and `get_values_at_ranks` for any number of groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from kerbstone.functions.columns import any_of, columns
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.snapshots import Snapshot, snapshot_small_table

# Maximum number of buckets per bracket. Brackets share a total bucket budget, so that a task
# produces far fewer counts than it has input rows.
FINE_BUCKETS = 65_536
_MIN_FINE_BUCKETS = 256
_BUCKET_BUDGET = 2**20

# Round the value to eight significant bits using Veltkamp splitting, which preserves order and is
# much cheaper than a logarithm. Clamping prevents the product from overflowing.
_CLAMPED_VALUE_EXPR = "least(greatest(double(value), -1e290), 1e290)"
_SCALED_VALUE_EXPR = f"{_CLAMPED_VALUE_EXPR} * {2**45 + 1}D"
_ROUNDED_VALUE_EXPR = (
    f"({_SCALED_VALUE_EXPR} - ({_SCALED_VALUE_EXPR} - {_CLAMPED_VALUE_EXPR}))"
)


class _Bracket(NamedTuple):
    """A range [`low`, `high`] of a series, with `n_inside` values in it and `n_before` values below it."""

    low: float
    high: float
    n_inside: int
    n_before: int


class _Histogram(NamedTuple):
    """The minimum, maximum and count of each non-empty bucket, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray

    def bracket_of(self, rank: int, n_before: int = 0) -> _Bracket:
        cumulative_counts = n_before + self.sizes.cumsum()
        index = cumulative_counts.searchsorted(rank)
        n_inside = int(self.sizes[index])
        return _Bracket(
            self.lows[index].item(),
            self.highs[index].item(),
            n_inside,
            int(cumulative_counts[index]) - n_inside,
        )


class OrderStatistics:
    """Exact order statistics for a few numeric series in one DataFrame. The constructor runs the first pass.

    The series must be expressions of the same type with finite or null values; nulls are ignored.
    `weight` is an optional frequency weight for each row. The DataFrame is scanned multiple times.
    """

    def __init__(
        self,
        rows: DataFrame,
        series: Mapping[str, Column],
        weight: Column | None = None,
    ) -> None:
        self._rows, self._series = rows, series
        self._weight = lit(1) if weight is None else weight
        coarse_histograms = self._histograms(
            self._values(rows, list(series.values())), _coarse_bucket(), len(series)
        )
        self._coarse = dict(zip(series, coarse_histograms))

    @property
    def sizes(self) -> dict[str, int]:
        """The number of values in each series."""
        return {
            name: int(histogram.sizes.sum()) for name, histogram in self._coarse.items()
        }

    def values_at(self, ranks: Sequence[tuple[str, int]]) -> list[float]:
        """Return the value for each (series name, rank) pair.

        Ranks are 1-based, in ascending value order, and must not exceed the size of the series.
        """
        brackets = {
            (name, rank): self._coarse[name].bracket_of(rank) for name, rank in ranks
        }
        while unresolved := {
            target: bracket
            for target, bracket in brackets.items()
            if bracket.low < bracket.high
        }:
            fine_histograms = self._look_inside(
                [(name, bracket) for (name, _), bracket in unresolved.items()]
            )
            for ((name, rank), bracket), histogram in zip(
                unresolved.items(), fine_histograms
            ):
                brackets[name, rank] = histogram.bracket_of(rank, bracket.n_before)
        return [brackets[target].low for target in ranks]

    def _look_inside(
        self, brackets: Sequence[tuple[str, _Bracket]]
    ) -> list[_Histogram]:
        series = [self._series[name] for name, _ in brackets]
        range_conditions = [
            value.between(bracket.low, bracket.high)
            for value, (_, bracket) in zip(series, brackets)
        ]
        values = self._values(
            self._rows.filter(any_of(range_conditions)),
            list(map(when, range_conditions, series)),
        )
        bounds = {
            field_name: get(
                lit([getattr(bracket, field_name) for _, bracket in brackets]), "series"
            )
            for field_name in ("low", "high", "n_inside")
        }
        return self._histograms(
            values.withColumns(bounds), _fine_bucket(len(brackets)), len(brackets)
        )

    def _values(self, rows: DataFrame, series: Sequence[Column]) -> DataFrame:
        unpivoted_df = rows.select(posexplode(F.array(*series)), self._weight).toDF(
            "series", "value", "weight"
        )
        return unpivoted_df.filter("value IS NOT NULL")

    @staticmethod
    def _histograms(
        values: DataFrame, bucket_keys: Sequence[Column], n_series: int
    ) -> list[_Histogram]:
        agg_exprs = ("min(value) AS low", "max(value) AS high", "sum(weight) AS size")
        buckets = (
            values.groupBy("series", *bucket_keys)
            .agg(*map(expr, agg_exprs))
            .toArrow()
            .sort_by("low")
        )
        series_ids, *arrays = (
            buckets[name].to_numpy() for name in ("series", "low", "high", "size")
        )
        return [
            _Histogram(*(array[series_ids == i] for array in arrays))
            for i in range(n_series)
        ]


def get_values_at_ranks(
    values: DataFrame,
    group_cols: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> Snapshot:
    """Return the values at the requested 1-based ascending ranks for each group.

    `values` must have the `group_cols` columns and a finite, non-null number in `value`. `ranks_fn`
    derives the target ranks from the group size. The result has one row (group_cols..., rank, value)
    per group and distinct rank; out-of-range ranks are omitted.
    """
    brackets = snapshot_small_table(
        _build_initial_brackets(values, group_cols, ranks_fn)
    )
    while not (unresolved_df := brackets.rows.filter("low < high")).isEmpty():
        narrowed_df = _narrow_brackets(
            values, group_cols, brackets.narrowed(unresolved_df)
        )
        brackets = snapshot_small_table(
            narrowed_df.unionByName(brackets.rows.filter("low = high"))
        )
    return brackets.narrowed(
        brackets.rows.select(*columns(group_cols), "rank", expr("low AS value"))
    )


def _build_initial_brackets(
    values: DataFrame,
    group_cols: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    keys = columns(group_cols)
    group_size = F.sum("n_inside").over(Window.partitionBy(*keys))
    return _filter_buckets_containing_rank(
        _compute_grouped_histograms(values, keys, _coarse_bucket())
        .withColumn("n_values", group_size)
        .withColumn("ranks", F.array(*ranks_fn(col("n_values"))).cast("array<bigint>"))
        .withColumn("rank", explode(array_distinct("ranks")))
        .drop("n_values", "ranks")
    )


def _narrow_brackets(
    values: DataFrame, group_cols: Sequence[str], brackets: Snapshot
) -> DataFrame:
    in_range_df = (
        lookup_join(values, brackets, group_cols, "inner")
        .filter("value BETWEEN low AND high")
        .withColumnRenamed("n_before", "n_skipped")
    )
    return _filter_buckets_containing_rank(
        _compute_grouped_histograms(
            in_range_df,
            columns([*group_cols, "rank", "n_skipped"]),
            _fine_bucket(brackets.n_rows),
        )
        .withColumn("n_before", expr("n_skipped + n_before"))
        .drop("n_skipped")
    )


def _coarse_bucket() -> list[Column]:
    """Return the coarse bucket keys: the rounded value, and whether the value is below, equal to or above it.

    This gives each small integer its own bucket, even if the data also contains fractional values.
    """
    return [
        expr(f"{_ROUNDED_VALUE_EXPR} AS bucket"),
        expr(f"signum({_CLAMPED_VALUE_EXPR} - {_ROUNDED_VALUE_EXPR}) AS side"),
    ]


def _fine_bucket(n_brackets: int) -> list[Column]:
    """Return an equal-width bucket key between `low` and `high`, or the value itself if the bracket has few values."""
    n_buckets = min(max(_BUCKET_BUDGET // n_brackets, _MIN_FINE_BUCKETS), FINE_BUCKETS)
    # A bracket never spans zero, so the differences cannot overflow.
    equal_width_expr = f"floor((value - low) / (high - low) * {n_buckets})"
    return [expr(f"IF(n_inside <= {n_buckets}, value, {equal_width_expr}) AS bucket")]


def _compute_grouped_histograms(
    values: DataFrame, keys: Sequence[Column], bucket_keys: Sequence[Column]
) -> DataFrame:
    """Compute each bucket's minimum, maximum and count, and the total count of preceding buckets in its group."""
    cumulative_count = F.sum("n_inside").over(Window.partitionBy(*keys).orderBy("low"))
    return (
        values.groupBy(*keys, *bucket_keys)
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("count(*) AS n_inside"),
        )
        .select(
            *keys,
            "low",
            "high",
            "n_inside",
            (cumulative_count - col("n_inside")).alias("n_before"),
        )
    )


def _filter_buckets_containing_rank(buckets: DataFrame) -> DataFrame:
    return buckets.filter("n_before < rank AND rank <= n_before + n_inside")
