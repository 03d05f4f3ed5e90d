"""Reduction stage: drop unneeded columns and write an aggregated summary as a side output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbstone.functions.columns import existing_columns, require_columns
from kerbstone.operators.summaries import GroupSummary, rank_by_size
from kerbstone.plans.outcome import JobResult, preview
from kerbstone.runtime.snapshots import snapshot_small_table
from kerbstone.runtime.writing import write_table

_BYTES_PER_FILE = 64 * 2**20


@dataclass(frozen=True)
class ReductionRules:
    """The `summary` to write and the columns to drop, if present."""

    summary: GroupSummary
    dropped: tuple[str, ...]


def reduce_columns(df: DataFrame, rules: ReductionRules) -> JobResult:
    """Drop the configured columns, and report the dropped and remaining ones."""
    reduced_df = df.drop(*rules.dropped)
    return JobResult(
        reduced_df,
        {
            "dropped_columns": existing_columns(df, rules.dropped),
            "remaining_columns": reduced_df.columns,
        },
    )


def write_summary(df: DataFrame, rules: ReductionRules, output: str) -> JobResult:
    """Write the summary, ranked by group size, to `<output>/summary` and report the largest groups."""
    summary = rules.summary
    require_columns(df, summary.inputs)
    groups = snapshot_small_table(summary.of(df))
    ranked_df = rank_by_size(groups.rows, summary.count, "size_rank")
    written = write_table(
        ranked_df.coalesce(groups.n_bytes // _BYTES_PER_FILE + 1), f"{output}/summary"
    )
    largest_groups = preview(groups.rows.orderBy(*summary.largest_first))
    return JobResult(
        written.rows, {"n_groups": groups.n_rows, "largest_groups": largest_groups}
    )


def run_reduction(df: DataFrame, rules: ReductionRules, output: str) -> JobResult:
    """Write the reduced rows to `<output>/reduced`, then write and return their summary."""
    reduced = reduce_columns(df, rules)
    written = write_table(reduced.rows, f"{output}/reduced")
    summary = write_summary(written.rows, rules, output)
    return JobResult(
        summary.rows, {"n_rows": written.n_rows, **reduced.report, **summary.report}
    )
