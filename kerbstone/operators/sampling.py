"""Undersampling classes to equal size.

The first n rows of a class are those up to its n-th smallest sort key. Finding that cutoff takes a
few counting passes and reduces sampling to a filter, so no class is ever ranked in a single task.
Sort keys must be numeric and unique.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64, zeroifnull

from kerbstone.functions.columns import any_of, column, columns
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.order_statistics import OrderStatistics, get_values_at_ranks
from kerbstone.runtime.session import run_concurrently


@dataclass(frozen=True)
class BalancePlan:
    """An undersampling plan. The `keeps` predicate selects `sample_rows` rows from each class."""

    n_rows: int
    class_rows: Mapping[str, int]
    sample_rows: int
    keeps: Column


def random_sort_key(record_id: Column, seed: int) -> Column:
    """Return a seeded pseudorandom sort key for each record.

    The hash is one-to-one on 64-bit integers, so distinct IDs never collide.
    """
    return xxhash64(lit(seed).cast("bigint"), record_id.cast("bigint"))


def plan_balance(
    df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    sort_key: Column,
    *,
    other_labels_limit: bool = False,
) -> BalancePlan:
    """Plan a filter that selects the same number of rows from each class, lowest `sort_key` first.

    The sample size is that of the smallest non-empty class in `classes`. With `other_labels_limit`, a
    smaller group with any other label lowers it further, although its rows are never sampled.
    """
    class_filters = {name: column(label_col) == name for name in classes}
    label_counts_df = df.groupBy(column(label_col).alias("label")).count()
    order_stats, (n_rows, min_label_count) = run_concurrently(
        df.sparkSession,
        lambda: OrderStatistics(
            df,
            {
                name: when(in_class, sort_key)
                for name, in_class in class_filters.items()
            },
        ),
        label_counts_df.agg(
            zeroifnull(F.sum("count")), zeroifnull(F.min("count"))
        ).first,
    )
    class_counts = {name: size for name, size in order_stats.sizes.items() if size}
    sample_size = (
        min_label_count if other_labels_limit else min(class_counts.values(), default=0)
    )

    cutoffs = order_stats.values_at([(name, sample_size) for name in class_counts])
    sample_filter = any_of(
        class_filters[name] & (sort_key <= cutoff)
        for name, cutoff in zip(class_counts, cutoffs)
    )
    # The upper bound shared by all classes allows predicate pushdown, so the scan can skip later rows.
    return BalancePlan(
        n_rows,
        class_counts,
        sample_size,
        (sort_key <= max(cutoffs, default=0)) & sample_filter,
    )


def balance_by_stratum(
    df: DataFrame,
    strata_cols: Sequence[str],
    label_col: str,
    classes: Sequence[str],
    sort_key: Column,
) -> DataFrame:
    """Undersample `classes` to the smallest one present in each stratum, and add a `sample_rows` column."""
    group_cols = [*strata_cols, label_col]
    eligible_df = df.filter(column(label_col).isin(*classes))
    stratum_window = Window.partitionBy(*columns(strata_cols))
    rank_values = get_values_at_ranks(
        eligible_df.select(*columns(group_cols), sort_key.alias("value")),
        group_cols,
        lambda class_count: [F.min(class_count).over(stratum_window)],
    )
    cutoffs_df = rank_values.rows.select(
        *columns(group_cols),
        col("rank").alias("sample_rows"),
        col("value").alias("_cut_off"),
    )
    return (
        lookup_join(eligible_df, rank_values.narrowed(cutoffs_df), group_cols, "inner")
        .filter(sort_key <= col("_cut_off"))
        .drop("_cut_off")
    )
