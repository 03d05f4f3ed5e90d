"""Cleaning with audit reporting: rows removed per step, null counts per column and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    ifnull,
    isnull,
    lit,
    named_struct,
)

from kerbstone.functions.columns import column, require_columns
from kerbstone.operators.dedup import get_duplicate_rows, with_first_record_id
from kerbstone.operators.profiling import build_null_count_exprs, with_total_row
from kerbstone.operators.reshaping import compute_column_metrics
from kerbstone.plans.cleaning import (
    CleaningRules,
    clean,
    build_dedup_keys,
    get_filled_columns,
    get_uncapped_rows,
)
from kerbstone.plans.outcome import JobResult
from kerbstone.runtime.session import run_concurrently
from kerbstone.runtime.snapshots import snapshot
from kerbstone.runtime.writing import WriteResult, write_table


def run_cleaning(raw_df: DataFrame, rules: CleaningRules, output_dir: str) -> JobResult:
    """Write the cleaned table to `<output_dir>/cleaned` and report the rows removed and nulls handled."""
    return write_cleaned(raw_df, rules, f"{output_dir}/cleaned")


def write_cleaned(raw_df: DataFrame, rules: CleaningRules, path: str) -> JobResult:
    """Write the cleaned table directly to `path`, with the same report as `run_cleaning`."""

    def clean_and_write() -> WriteResult:
        cleaned_df = clean(raw_df, rules)
        return write_table(cleaned_df, path, build_null_count_exprs(cleaned_df))

    input_metrics, write_result = run_concurrently(
        raw_df.sparkSession,
        lambda: collect_input_metrics(raw_df, rules),
        clean_and_write,
    )
    return JobResult(
        write_result.rows,
        build_cleaning_report(input_metrics, write_result.n_rows, write_result.figures),
    )


def audit_row_counts(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return input, removed and output row counts for each of the three filtering steps and overall."""
    n_kept = get_uncapped_rows(raw_df, rules, wanted=[]).agg(count("*")).scalar()
    return (
        raw_df.agg(*rules.checks.tallies(raw_df))
        .withColumn("n_kept", n_kept)
        .selectExpr("""stack(4,
                1, 'missing_label',  n_rows,                   n_rows - n_missing_label,
                2, 'invalid_values', n_rows - n_missing_label, n_valid,
                3, 'duplicates',     n_valid,                  n_kept,
                4, 'overall',        n_rows,                   n_kept
            ) AS (step_no, step, rows_in, rows_out)""")
        .selectExpr(
            "step_no",
            "step",
            "rows_in",
            "rows_in - rows_out AS rows_removed",
            "rows_out",
        )
    )


def audit_null_counts(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return null counts before and after cleaning, their difference and the number filled, per column and overall."""
    fill_count_exprs = _build_fill_count_exprs(raw_df, rules)
    zero = lit(0).cast("bigint")
    before_df = compute_column_metrics(
        raw_df,
        {
            name: {
                "nulls_before": n_null,
                "nulls_filled": fill_count_exprs.get(name, zero),
            }
            for name, n_null in build_null_count_exprs(raw_df).items()
        },
    )
    retained_df = get_uncapped_rows(raw_df, rules)
    after_df = compute_column_metrics(
        retained_df,
        {
            name: {"nulls_after": n_null}
            for name, n_null in build_null_count_exprs(retained_df).items()
        },
    )
    counts_df = with_total_row(
        before_df.unionByName(after_df, allowMissingColumns=True)
    )
    return counts_df.withColumn("nulls_handled", F.expr("nulls_before - nulls_after"))


def get_rejected_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw rows that cleaning removes, with all columns and the first failed rule in `reason`.

    For duplicates, `kept_record_id` identifies the record retained by deduplication.
    """
    require_columns(raw_df, [rules.key, rules.record_id])
    record_id = column(rules.record_id)
    kept_record_id = col("kept_record_id")
    is_valid = isnull("reason")
    validated_df = raw_df.withColumn("reason", rules.checks.first_failure(raw_df))
    dedup_keys = build_dedup_keys(rules, record_id)
    annotated_df = with_first_record_id(
        validated_df, dedup_keys, rules.record_id, among=is_valid, name="kept_record_id"
    )
    # Most rows are valid and have a unique key; materialising the rest avoids running the full join twice.
    candidates_df = snapshot(
        annotated_df.filter(~is_valid | kept_record_id.isNotNull())
    ).rows
    return (
        candidates_df.filter(~record_id.eqNullSafe(kept_record_id))
        .unionByName(
            get_duplicate_rows(candidates_df.filter(record_id == kept_record_id))
        )
        .withColumn("reason", ifnull("reason", lit("duplicate")))
    )


def collect_input_metrics(raw_df: DataFrame, rules: CleaningRules) -> Row:
    """Collect the raw data's validation, null and fill counts for `build_cleaning_report`."""
    # Use a separate pass: metrics observed before a shuffle are double-counted when a stage is retried.
    return raw_df.agg(
        *rules.checks.tallies(raw_df),
        _as_struct(build_null_count_exprs(raw_df)).alias("nulls"),
        _as_struct(_build_fill_count_exprs(raw_df, rules)).alias("filled"),
    ).first()


def build_cleaning_report(
    input_metrics: Row, n_kept: int, nulls_after: Mapping[str, int]
) -> dict[str, Any]:
    """Build a dict of the rows removed per step and the null counts (before, filled and after)."""
    null_counts = {
        "before": input_metrics.nulls.asDict(),
        "filled": input_metrics.filled.asDict(),
        "after": dict(nulls_after),
    }
    totals = {phase: sum(counts.values()) for phase, counts in null_counts.items()}
    return {
        "rows_before": input_metrics.n_rows,
        "rows_removed": {
            "missing_label": input_metrics.n_missing_label,
            "invalid_values": input_metrics.n_invalid,
            "duplicates": input_metrics.n_valid - n_kept,
            "overall": input_metrics.n_rows - n_kept,
        },
        "rows_after": n_kept,
        "total_nulls": {**totals, "handled": totals["before"] - totals["after"]},
        "nulls_per_column": null_counts,
    }


def _build_fill_count_exprs(
    raw_df: DataFrame, rules: CleaningRules
) -> dict[str, Column]:
    has_label = ~rules.checks.lacks_label(raw_df)
    return {
        name: count_if(has_label & isnull(column(name)))
        for name in get_filled_columns(raw_df, rules)
    }


def _as_struct(metrics: Mapping[str, Column]) -> Column:
    return named_struct(
        *[arg for name, expr in metrics.items() for arg in (lit(name), expr)]
    )
