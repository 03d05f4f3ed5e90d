"""Exact pairwise Pearson and rank correlations, with pairwise deletion of missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from kerbstone.functions.columns import column
from kerbstone.functions.numbers import finite
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.running_totals import with_exclusive_running_total
from kerbstone.operators.summaries import value_counts
from kerbstone.runtime.snapshots import Snapshot, create_local_table, snapshot

_SCHEMA = "column_a string, column_b string, n_rows bigint, correlation double, rank_correlation double"
_RANK_ENTRY_BYTES = 24
_SAFE_EXPONENT = 480


def compute_pairwise_correlations(
    df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of the values and of the ranks for each pair of numeric columns.

    Pairs are listed by column name in code point order. Each pair uses the `n_rows` rows where both
    values are finite. Each column is ranked once over all its finite values, and ties get their average
    rank. A coefficient is null unless both columns vary.
    """
    column_names = sorted(column_names)
    value_cols = [f"value_{i}" for i in range(len(column_names))]
    finite_df = df.select(
        *[
            finite(column(name)).alias(value_col)
            for name, value_col in zip(column_names, value_cols)
        ]
    )
    values = snapshot(
        finite_df, {value_col: F.max(F.abs(value_col)) for value_col in value_cols}
    )
    scaled = [
        col(value_col) * _get_safe_scale_factor(max_abs or 0.0)
        for value_col, max_abs in values.figures.items()
    ]
    pairs = list(combinations(range(len(column_names)), 2))
    index_exprs = [get(lit(list(indices)), "pair") for indices in zip(*pairs)]
    # One row per pair keeps the aggregation narrow enough for codegen; only partial aggregates are shuffled.
    pairs_df = (
        _with_ranks(values.rows, value_cols)
        .select(
            array(*scaled).alias("values"),
            array(*[f"rank_{value_col}" for value_col in value_cols]).alias("ranks"),
        )
        .withColumn("pair", explode(sequence(lit(0), lit(len(pairs) - 1))))
        .select(
            "pair",
            *[
                get(array_col, index)
                for array_col in ("values", "ranks")
                for index in index_exprs
            ],
        )
        .toDF("pair", "a", "b", "rank_a", "rank_b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    stats_df = pairs_df.groupBy("pair").agg(
        count("*"),
        _pearson_correlation("a", "b"),
        _pearson_correlation("rank_a", "rank_b"),
    )
    stats_by_pair = {pair: stats for pair, *stats in stats_df.collect()}
    results = [
        (column_names[a], column_names[b], *stats_by_pair.get(pair, (0, None, None)))
        for pair, (a, b) in enumerate(pairs)
    ]
    return create_local_table(df.sparkSession, results, _SCHEMA).rows


def _get_safe_scale_factor(max_abs: float) -> float:
    """Return a power of two that prevents sums of squares from overflowing; 1 unless values are extremely large."""
    return 2.0 ** min(0, _SAFE_EXPONENT - math.frexp(max_abs)[1])


def _pearson_correlation(a: str, b: str) -> Column:
    # Spark's built-in `corr` fails on a constant column, and rounding can give such a column a tiny variance.
    coefficient = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), coefficient)


def _with_ranks(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add `rank_<column>`: the average rank plus a per-column offset, which does not affect correlations."""
    counts = snapshot(value_counts(df, value_cols).filter("value IS NOT NULL"))
    cumulative_df = with_exclusive_running_total(
        counts.rows, counts.n_rows, ["column_name", "value"], "n_rows", "n_before"
    )
    ranks = snapshot(
        cumulative_df.select(
            "column_name", "value", (col("n_before") + col("n_rows") / 2).alias("rank")
        ),
        {
            value_col: count_if(col("column_name") == value_col)
            for value_col in value_cols
        },
    )
    ranked_df = df
    for value_col, n_values in ranks.figures.items():
        lookup_df = (
            ranks.rows.filter(col("column_name") == value_col)
            .select("value", "rank")
            .toDF(value_col, f"rank_{value_col}")
        )
        ranked_df = lookup_join(
            ranked_df,
            Snapshot(lookup_df, n_values, n_values * _RANK_ENTRY_BYTES),
            [value_col],
            keys_from=df,
        )
    return ranked_df
