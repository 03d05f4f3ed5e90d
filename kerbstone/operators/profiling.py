"""Column profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from kerbstone.functions.columns import any_of, column, columns, quoted, text_columns
from kerbstone.functions.text import fold, is_blank
from kerbstone.operators.reshaping import compute_column_metrics, melt, union_tables
from kerbstone.operators.summaries import value_counts
from kerbstone.runtime.snapshots import create_local_table

ALL_COLUMNS = "(all)"

# HyperLogLog sketches with 2**13 registers have a standard error of about 1.2%.
_SKETCH_BITS = 13


def with_total_row(counts_df: DataFrame) -> DataFrame:
    """Sum the counts by `column_name` and add an `ALL_COLUMNS` row with the grand totals."""
    metric_cols = [name for name in counts_df.columns if name != "column_name"]
    return (
        counts_df.withColumn(
            "column_name", explode(array("column_name", lit(ALL_COLUMNS)))
        )
        .groupBy("column_name")
        .agg(*[zeroifnull(F.sum(column(name))).alias(name) for name in metric_cols])
    )


def build_null_count_exprs(df: DataFrame) -> dict[str, Column]:
    """Return a null-count aggregate expression for each column."""
    return {name: expr(f"count_if({quoted(name)} IS NULL)") for name in df.columns}


def null_profile(df: DataFrame) -> DataFrame:
    """Return cell, null and blank-string counts and the null rate, per column and for the whole table."""
    string_cols = text_columns(df)
    n_cells = count("*")
    zero = lit(0).cast("bigint")
    count_exprs = {
        name: {
            "n_cells": n_cells,
            "n_null": n_null,
            "n_blank": (
                count_if(is_blank(column(name))) if name in string_cols else zero
            ),
        }
        for name, n_null in build_null_count_exprs(df).items()
    }
    return with_total_row(compute_column_metrics(df, count_exprs)).withColumn(
        "null_share", try_divide("n_null", "n_cells")
    )


def compute_value_histograms(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the row count, share and number of raw spellings per column and normalised value, including null."""
    return (
        value_counts(df, col_names)
        .withColumnRenamed("value", "spelling")
        .groupBy("column_name", fold(col("spelling")).alias("value"))
        .agg(F.sum("n_rows").alias("n_rows"), count("spelling").alias("n_spellings"))
        .withColumn("share", col("n_rows") / df.agg(count("*")).scalar())
        .select("column_name", "value", "n_rows", "share", "n_spellings")
    )


def compare_histograms(
    before_df: DataFrame, after_df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Compare row counts and shares per column and normalised value, marking each as new, gone or shared."""
    histograms_df = union_tables(
        {
            "before": compute_value_histograms(before_df, col_names),
            "after": compute_value_histograms(after_df, col_names),
        }
    )
    agg_exprs = [
        F.sum(when(col("source") == source, col(metric)).otherwise(0)).alias(
            f"{prefix}_{source}"
        )
        for metric, prefix in (("n_rows", "rows"), ("share", "share"))
        for source in ("before", "after")
    ]
    status = (
        when(col("rows_before") == 0, "new")
        .when(col("rows_after") == 0, "gone")
        .otherwise("shared")
    )
    return (
        histograms_df.groupBy("column_name", "value")
        .agg(*agg_exprs)
        .withColumns(
            {"share_change": col("share_after") - col("share_before"), "status": status}
        )
    )


def compute_cardinalities(
    df: DataFrame, combinations: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Return exact non-null and distinct counts for each column.

    Each column group in `combinations` also gets a row, with its names joined by "+" and null counted as a value.
    """
    cols_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        cols_by_type[data_type].append(name)
    # Each branch of the union scans only its own columns, and numbers are compared without casting to string.
    count_dfs = [
        value_counts(df, col_names).filter("value IS NOT NULL")
        for col_names in cols_by_type.values()
    ]
    count_dfs += [
        df.groupBy(*columns(col_names)).agg(
            lit("+".join(col_names)).alias("column_name"), count("*").alias("n_rows")
        )
        for col_names in combinations
    ]
    counts_df = reduce(
        DataFrame.union,
        [branch_df.select("column_name", "n_rows") for branch_df in count_dfs],
    )
    return (
        _with_zero_counts(counts_df, [*df.columns, *map("+".join, combinations)])
        .groupBy("column_name")
        .agg(
            expr("sum(n_rows) AS n_values"), expr("count_if(n_rows > 0) AS n_distinct")
        )
    )


def estimate_cardinalities(
    df: DataFrame, group_col: str, cols_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return exact row counts and approximate distinct counts, per group and overall.

    `cols_by_alias` maps each output name to its input column. The overall row, marked by `is_total`,
    merges the groups' sketches, so a value that occurs in several groups counts once.
    """

    def build_sketch(value: Column) -> Column:
        # Hash the value first because HLL sketches ignore empty strings.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)

    groups_df = df.groupBy(column(group_col)).agg(
        count("*").alias("n_rows"),
        *[
            build_sketch(column(name)).alias(alias)
            for alias, name in cols_by_alias.items()
        ],
    )
    total_df = groups_df.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *[hll_union_agg(column(alias), True).alias(alias) for alias in cols_by_alias],
    )
    return (
        groups_df.withColumn("is_total", lit(False))
        .unionByName(
            total_df.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {alias: hll_sketch_estimate(column(alias)) for alias in cols_by_alias}
        )
    )


def profile_parse_failures(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count null, parsed and unparseable values per string column, and report the most frequent failure."""
    parse_results = {}
    for name, parse in parsers.items():
        text = column(name)
        parse_results[name] = struct(
            text.isNull().alias("is_null"),
            when(parse(text).isNull(), trim(text)).alias("failure"),
        )
    counts_df = (
        melt(df, parse_results)
        .groupBy("column_name", "value.is_null", "value.failure")
        .agg(count("*").alias("n_rows"))
    )

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("n_rows")).otherwise(0)

    is_null = col("is_null")
    is_failure = col("failure").isNotNull()
    failure_sort_key = when(is_failure, struct(-col("n_rows"), "failure"))
    return (
        _with_zero_counts(counts_df, list(parsers))
        .groupBy("column_name")
        .agg(
            F.sum(row_count_if(is_null)).alias("n_null"),
            F.sum(row_count_if(~is_null & ~is_failure)).alias("n_converted"),
            F.sum(row_count_if(is_failure)).alias("n_failed"),
            min_by("failure", failure_sort_key).alias("top_failure"),
            F.max(row_count_if(is_failure)).alias("top_failure_count"),
        )
    )


def count_violations(
    df: DataFrame, group_cols: Sequence[str], violations: Mapping[str, Column]
) -> DataFrame:
    """Return each group's row count, count per violation and share of rows with no violations."""
    flagged_df = df.select(
        *columns(group_cols),
        *[
            condition.eqNullSafe(True).alias(name)
            for name, condition in violations.items()
        ],
    )
    n_valid = count_if(~any_of(columns(violations)))
    return flagged_df.groupBy(*columns(group_cols)).agg(
        count("*").alias("n_rows"),
        *[count_if(column(name)).alias(name) for name in violations],
        try_divide(n_valid, count("*")).alias("faultless_share"),
    )


def _with_zero_counts(counts_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Append a zero-count row for each column, so that columns without values are still reported."""
    zero_counts = create_local_table(
        counts_df.sparkSession,
        [(name, 0) for name in col_names],
        "column_name string, n_rows bigint",
    )
    return counts_df.unionByName(zero_counts.rows, allowMissingColumns=True)
