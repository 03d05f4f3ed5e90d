"""Grouped aggregations and rankings that support high-cardinality grouping keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from kerbstone.functions.columns import column, columns
from kerbstone.functions.numbers import weighted_mean
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.snapshots import (
    create_local_table,
    snapshot_small_table,
    snapshot,
)


@dataclass(frozen=True)
class GroupSummary:
    """An aggregation by `keys`: a row count named `count` and rounded `means` (output name to input column).

    If set, `weight` names a column of frequency weights.
    """

    keys: tuple[str, ...]
    count: str
    means: Mapping[str, str]
    digits: int = 2
    weight: str | None = None

    @property
    def inputs(self) -> list[str]:
        """The grouping keys and the columns to average."""
        return [*self.keys, *self.means.values()]

    @property
    def largest_first(self) -> list[Column]:
        """Sort expressions that order groups by descending count, breaking ties by key."""
        return [column(self.count).desc(), *columns(self.keys)]

    def of(self, df: DataFrame, strata_cols: Sequence[str] = ()) -> DataFrame:
        """Aggregate to one row per group, optionally stratified by `strata_cols`. Means ignore nulls."""
        weight = column(self.weight) if self.weight else lit(1)
        mean_exprs = {
            alias: F.round(weighted_mean(column(name), weight), self.digits)
            for alias, name in self.means.items()
        }
        return df.groupBy(*columns([*strata_cols, *self.keys])).agg(
            F.sum(weight).alias(self.count),
            *[expr.alias(alias) for alias, expr in mean_exprs.items()],
        )


def compute_histogram(
    df: DataFrame, col_name: str, count_col: str = "n_rows"
) -> DataFrame:
    """Count the rows for each value of a column, including null."""
    return df.groupBy(column(col_name)).agg(F.count("*").alias(count_col))


def value_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Count the values of several same-typed columns in one pass, as rows (column_name, value, n_rows)."""
    # Grouping by column index is much cheaper than hashing the column name for every value.
    return (
        df.select(posexplode(array(*columns(col_names))).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n_rows"))
        .select(
            get(lit(list(col_names)), "column_no").alias("column_name"),
            "value",
            "n_rows",
        )
    )


def get_top_groups(df: DataFrame, summary: GroupSummary, k: int) -> DataFrame:
    """Return the `k` largest groups, with their rank in `position` and the overall group count in `total_groups`."""
    groups = snapshot_small_table(summary.of(df))
    # Derive positions from an array of the top `k` groups; a window would rank all groups in one task.
    sortable_entry = struct(
        (-column(summary.count)).alias("order"), struct("*").alias("entry")
    )
    return (
        groups.rows.orderBy(*summary.largest_first)
        .limit(k)
        .agg(sort_array(collect_list(sortable_entry)).alias("ranked"))
        .select(posexplode("ranked"))
        .select((col("pos") + 1).alias("position"), "col.entry.*")
        .withColumn("total_groups", lit(groups.n_rows).cast("bigint"))
    )


def get_top_groups_by_stratum(
    df: DataFrame, strata_cols: Sequence[str], summary: GroupSummary, k: int, share: str
) -> DataFrame:
    """Return the `k` largest groups in each stratum, with their `position` and `share` of the stratum."""
    groups_df = snapshot(summary.of(df, strata_cols)).rows
    totals_df = groups_df.groupBy(*columns(strata_cols)).agg(
        F.sum(column(summary.count)).alias("_total")
    )
    rank_window = Window.partitionBy(*columns(strata_cols)).orderBy(
        *summary.largest_first
    )
    top_groups_df = groups_df.select(
        *columns(strata_cols),
        row_number().over(rank_window).alias("position"),
        *columns([*summary.keys, summary.count, *summary.means]),
    ).filter(col("position") <= k)
    return (
        lookup_join(top_groups_df, snapshot_small_table(totals_df), strata_cols)
        .withColumn(share, column(summary.count) / col("_total"))
        .drop("_total")
    )


def rank_by_size(groups_df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, defined as 1 plus the number of larger groups.

    Only the distinct sizes are sorted. Groups totalling n rows have fewer than sqrt(2n)
    distinct sizes, regardless of the number of groups.
    """
    ranks, n_larger = [], 0
    for size, n_groups in sorted(
        compute_histogram(groups_df, count_col, "_n_groups").collect(), reverse=True
    ):
        ranks.append((size, n_larger + 1))
        n_larger += n_groups
    rank_lookup = create_local_table(
        groups_df.sparkSession, ranks, "size bigint, rank bigint"
    )
    return lookup_join(
        groups_df,
        rank_lookup.narrowed(rank_lookup.rows.toDF(count_col, rank_col)),
        [count_col],
    )


def with_share(groups_df: DataFrame, count_col: str, share: str) -> DataFrame:
    """Add each group's `share` of the `count_col` total, evaluating `groups_df` only once."""
    materialised_df = snapshot_small_table(groups_df).rows
    return materialised_df.withColumn(
        share,
        column(count_col) / materialised_df.agg(F.sum(column(count_col))).scalar(),
    )
