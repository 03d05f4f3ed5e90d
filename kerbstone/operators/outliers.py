"""Outlier capping at Tukey's fences, which lie a multiple of the interquartile range (IQR) beyond the quartiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from kerbstone.functions.columns import column, columns, existing_columns
from kerbstone.functions.numbers import clamp, finite
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
    compute_grouped_quantiles,
)
from kerbstone.operators.reshaping import compute_column_metrics
from kerbstone.runtime.files import read_json, write_json
from kerbstone.runtime.snapshots import snapshot_small_table

IQR_MULTIPLIER = 1.5
_Q1, _Q3 = 25, 75
_FENCES_FILE = "fences.json"


@dataclass(frozen=True)
class Fence:
    """A column's quartiles and the outlier bounds derived from them. `reach` is the IQR multiplier."""

    q1: float
    q3: float
    reach: float = IQR_MULTIPLIER

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def lower_bound(self) -> float:
        return self.q1 - self.reach * self.iqr

    @property
    def upper_bound(self) -> float:
        return self.q3 + self.reach * self.iqr


def fit_fences(
    df: DataFrame,
    column_names: Sequence[str],
    *,
    reach: float = IQR_MULTIPLIER,
    rank_error: float = 0.0,
    skip_flat: bool = False,
    weight: Column | None = None,
) -> dict[str, Fence]:
    """Compute fences for the given columns, skipping any that are missing or have no finite values.

    Quartiles are exact unless `rank_error` is non-zero, and always exact when a frequency `weight` is
    given. If the IQR is zero, capping makes the column constant; set `skip_flat` to skip such
    columns instead.
    """
    column_names = existing_columns(df, column_names)
    if not column_names:
        return {}
    if rank_error and weight is None:
        quartiles = compute_approx_quantiles(df, column_names, (_Q1, _Q3), rank_error)
    else:
        quartiles = compute_exact_quantiles(df, column_names, (_Q1, _Q3), weight)
    fences = {
        name: Fence(stats.at[_Q1], stats.at[_Q3], reach)
        for name, stats in quartiles.items()
        if stats.n_values
    }
    return {name: fence for name, fence in fences.items() if fence.iqr or not skip_flat}


def save_fences(
    spark: SparkSession, fences: Mapping[str, Fence], directory: str
) -> None:
    """Save fences as JSON in `directory`, overwriting any existing ones."""
    write_json(
        spark,
        f"{directory}/{_FENCES_FILE}",
        {name: asdict(fence) for name, fence in fences.items()},
    )


def load_fences(spark: SparkSession, directory: str) -> dict[str, Fence]:
    """Load fences written by `save_fences`."""
    fences = read_json(spark, f"{directory}/{_FENCES_FILE}")
    if fences is None:
        raise FileNotFoundError(f"no fences in {directory}")
    return {name: Fence(**fence) for name, fence in fences.items()}


def cap_outliers(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Clamp columns to their fences, as doubles. No rows are dropped and nulls are preserved."""
    return df.withColumns(
        {
            name: clamp(
                column(name), fences[name].lower_bound, fences[name].upper_bound
            )
            for name in existing_columns(df, fences)
        }
    )


def cap_outliers_by_group(
    df: DataFrame,
    column_names: Sequence[str],
    group_cols: Sequence[str],
    *,
    reach: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Clamp columns to exact per-group fences, except where the group's IQR is zero."""
    bounds, capped_cols = {}, {}
    for i, name in enumerate(column_names):
        quartile_value = expr(f"IF(column_no = {i}, value, NULL)")
        q1 = F.min(quartile_value)
        q3 = F.max(quartile_value)
        margin = when(q1 < q3, (q3 - q1) * reach)
        lower_col = f"_lower_{i}"
        upper_col = f"_upper_{i}"
        bounds |= {lower_col: q1 - margin, upper_col: q3 + margin}
        capped_cols[name] = clamp(column(name), col(lower_col), col(upper_col))

    quartiles_df = compute_grouped_quantiles(
        df, column_names, (_Q1, _Q3), group_cols
    ).rows
    fences_df = quartiles_df.groupBy(*columns(group_cols)).agg(
        *[bound.alias(alias) for alias, bound in bounds.items()]
    )
    return (
        lookup_join(df, snapshot_small_table(fences_df), group_cols)
        .withColumns(capped_cols)
        .drop(*bounds)
    )


def describe_fences(
    df: DataFrame, column_names: Sequence[str], *, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each column's finite value count, quartiles, IQR, bounds and outlier counts."""
    fences = fit_fences(df, column_names, reach=reach)
    metrics = {}
    for name in column_names:
        value = finite(column(name))
        fence_stats = {
            stat: lit(getattr(fences[name], stat) if name in fences else None).cast(
                "double"
            )
            for stat in ("q1", "q3", "iqr", "lower_bound", "upper_bound")
        }
        metrics[name] = {
            "n_values": count(value),
            **fence_stats,
            "n_below": count_if(value < fence_stats["lower_bound"]),
            "n_above": count_if(value > fence_stats["upper_bound"]),
        }
    return compute_column_metrics(df, metrics)
