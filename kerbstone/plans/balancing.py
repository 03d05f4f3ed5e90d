"""Class balancing: deterministic undersampling to equal size, by load order or seeded random sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide, when

from kerbstone.functions.columns import (
    column,
    columns,
    existing_columns,
    require_columns,
)
from kerbstone.functions.features import ordinal_score
from kerbstone.operators.dedup import first_per_key
from kerbstone.operators.sampling import BalancePlan, plan_balance, random_sort_key
from kerbstone.operators.summaries import compute_histogram
from kerbstone.plans.cleaning import (
    CleaningRules,
    capped,
    fit_cleaning_fences,
    standardise_rows,
    get_uncapped_rows,
)
from kerbstone.plans.outcome import JobResult
from kerbstone.runtime.session import run_concurrently
from kerbstone.runtime.snapshots import Snapshot, snapshot_small_table, snapshot


@dataclass(frozen=True)
class BalancingRules:
    """Configuration for class balancing.

    Attributes:
        label: The class label column.
        classes: The labels to keep, as they appear after cleaning.
        record_id: The column that holds the load order, unique among cleaned rows.
        other_labels_limit: Whether a rare label outside `classes` can still lower the sample size.
        seed: If set, records are sampled at random instead of in load order.
    """

    label: str
    classes: tuple[str, ...]
    record_id: str
    other_labels_limit: bool = True
    seed: int | None = None


def balance(cleaned_df: DataFrame, rules: BalancingRules) -> JobResult:
    """Balance a cleaned DataFrame. The input is scanned several times, so it should be materialised."""
    plan = _build_balance_plan(cleaned_df, rules)
    return JobResult(cleaned_df.filter(plan.keeps), _build_balance_report(plan))


def clean_and_balance_raw(
    raw_df: DataFrame, cleaning_rules: CleaningRules, rules: BalancingRules
) -> JobResult:
    """Return the same rows as `balance(clean(raw_df))`, without cleaning the rows that balancing discards."""
    return balance_from_record_index(
        raw_df,
        write_record_index(raw_df, cleaning_rules, rules).rows,
        cleaning_rules,
        rules,
    )


def write_record_index(
    raw_df: DataFrame,
    cleaning_rules: CleaningRules,
    rules: BalancingRules,
    null_count_cols: Sequence[str] = (),
) -> Snapshot:
    """Snapshot each retained record's ID, label and uncapped measures, with null-count metrics for `null_count_cols`."""
    require_columns(raw_df, [rules.record_id, rules.label])
    index_cols = existing_columns(
        raw_df, [rules.record_id, rules.label, *cleaning_rules.capped]
    )
    null_flags = {name: f"_lacks_{i}" for i, name in enumerate(null_count_cols)}
    retained_df = get_uncapped_rows(
        raw_df, cleaning_rules, [*index_cols, *null_count_cols]
    )
    index_df = retained_df.select(
        *columns(index_cols),
        *[isnull(column(name)).alias(flag) for name, flag in null_flags.items()],
    )
    return snapshot(
        index_df, {name: count_if(flag) for name, flag in null_flags.items()}
    )


def balance_from_record_index(
    raw_df: DataFrame,
    index_df: DataFrame,
    cleaning_rules: CleaningRules,
    rules: BalancingRules,
) -> JobResult:
    """Clean and balance the raw data using its record index.

    Retained records, outlier fences and sampling cutoffs are all determined from the narrow index. Full rows
    are shuffled only if they are in the sample, which is usually a small fraction of the table.
    """
    fences, plan, candidates_df = run_concurrently(
        raw_df.sparkSession,
        lambda: fit_cleaning_fences(index_df, cleaning_rules),
        lambda: _build_balance_plan(index_df, rules),
        lambda: standardise_rows(raw_df, cleaning_rules),
    )
    record_id = column(rules.record_id)
    # Deduplicate before the join, so the join key is unique on both sides and cannot cause skew.
    sample_df = first_per_key(
        candidates_df.filter(plan.keeps), [record_id], [record_id]
    ).join(index_df.filter(plan.keeps).select(record_id), rules.record_id)
    return JobResult(
        capped(
            sample_df.select(*columns(candidates_df.columns)), fences, cleaning_rules
        ),
        _build_balance_report(plan),
    )


def describe_balance(cleaned_df: DataFrame, rules: BalancingRules) -> DataFrame:
    """Return each label's row count before and after balancing, original share and whether it sets the sample size."""
    label_counts_df = snapshot_small_table(
        compute_histogram(cleaned_df, rules.label, "rows_before")
    ).rows
    label_count = col("rows_before")
    is_target_class = column(rules.label).isin(*rules.classes)
    can_limit_sample = lit(True) if rules.other_labels_limit else is_target_class
    n_rows, min_count = label_counts_df.agg(
        F.sum(label_count), F.min(when(can_limit_sample, label_count))
    ).first()
    sample_size = lit(min_count).cast("bigint")
    return label_counts_df.withColumns(
        {
            "share_before": label_count / n_rows,
            "min_class_count": sample_size,
            "sets_minimum": can_limit_sample & (label_count == sample_size),
            "rows_after": when(is_target_class, sample_size).otherwise(0),
        }
    )


def describe_coverage(
    cleaned_df: DataFrame, rules: BalancingRules, group_col: str
) -> DataFrame:
    """Return row counts and within-class shares per target class and `group_col` value, before and after balancing."""
    plan = _build_balance_plan(cleaned_df, rules)
    label = column(rules.label)
    return (
        cleaned_df.filter(label.isin(*rules.classes))
        .groupBy(label, column(group_col))
        .agg(count("*").alias("rows_before"), count_if(plan.keeps).alias("rows_after"))
        .withColumn(
            "share_before",
            try_divide("rows_before", ordinal_score(label, plan.class_rows)),
        )
        .withColumn("share_after", try_divide("rows_after", lit(plan.sample_rows)))
    )


def _build_balance_plan(cleaned_df: DataFrame, rules: BalancingRules) -> BalancePlan:
    record_id = column(rules.record_id)
    sort_key = (
        record_id if rules.seed is None else random_sort_key(record_id, rules.seed)
    )
    return plan_balance(
        cleaned_df,
        rules.label,
        rules.classes,
        sort_key,
        other_labels_limit=rules.other_labels_limit,
    )


def _build_balance_report(plan: BalancePlan) -> dict[str, Any]:
    return {
        "min_class_count": plan.sample_rows,
        "rows_before": plan.n_rows,
        "rows_after": plan.sample_rows * len(plan.class_rows),
        "class_rows_before": dict(plan.class_rows),
        "class_rows_after": dict.fromkeys(plan.class_rows, plan.sample_rows),
    }
