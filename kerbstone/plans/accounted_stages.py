"""Runners for the four pipeline stages. Each writes its output table and returns a metrics table.

Each metric is a row (measure, item, subitem, value). Per-label and per-group metrics are not collected
to the driver because their cardinality is unbounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import sub

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbstone.functions.columns import column, columns
from kerbstone.operators.encoding import fit_dictionary
from kerbstone.operators.reshaping import melt
from kerbstone.plans.audit import write_cleaned
from kerbstone.plans.balancing import balance, describe_balance
from kerbstone.plans.outcome import JobResult
from kerbstone.plans.preparation import PipelineConfig
from kerbstone.plans.reduction import write_summary, reduce_columns
from kerbstone.plans.transformation import run_transformation
from kerbstone.runtime.snapshots import create_local_table
from kerbstone.runtime.writing import write_table

METRICS_SCHEMA = "measure string, item string, subitem string, value double"


def build_metrics_table(
    spark: SparkSession, metrics: Mapping[str, Mapping[str | None, int]]
) -> DataFrame:
    """Build a metrics DataFrame from counts keyed by measure and item."""
    rows = [
        (measure, item, None, float(count))
        for measure, counts in metrics.items()
        for item, count in counts.items()
    ]
    return create_local_table(spark, rows, METRICS_SCHEMA).rows


def _run_clean_stage(
    raw: DataFrame, recipe: PipelineConfig, path: str, output: str
) -> tuple[JobResult, DataFrame]:
    result = write_cleaned(raw, recipe.cleaning, path)
    n_loaded = result.report["rows_before"]
    rows_removed = result.report["rows_removed"]
    rows_in = dict(
        zip(rows_removed, accumulate(rows_removed.values(), sub, initial=n_loaded))
    )
    metrics = {"rows_in": rows_in | {"overall": n_loaded}, "rows_removed": rows_removed}
    for phase, counts in result.report["nulls_per_column"].items():
        nulls_by_col = {name: counts.get(name, 0) for name in result.rows.columns}
        metrics[f"nulls_{phase}"] = nulls_by_col | {
            "(all)": result.report["total_nulls"][phase]
        }
    return result, build_metrics_table(raw.sparkSession, metrics)


def _run_balance_stage(
    cleaned: DataFrame, recipe: PipelineConfig, path: str, output: str
) -> tuple[JobResult, DataFrame]:
    rules = recipe.balancing
    result = balance(cleaned, rules)
    metrics_df = _unpivot_metrics(
        describe_balance(cleaned, rules), [rules.label], ["rows_before", "rows_after"]
    )
    return JobResult(write_table(result.rows, path).rows, result.report), metrics_df


def _run_reduce_stage(
    balanced: DataFrame, recipe: PipelineConfig, path: str, output: str
) -> tuple[JobResult, DataFrame]:
    result = reduce_columns(balanced, recipe.reduction)
    summary_spec = recipe.reduction.summary
    reduced_df = write_table(result.rows, path).rows
    summary = write_summary(reduced_df, recipe.reduction, output)
    metrics_df = _unpivot_metrics(
        summary.rows, summary_spec.keys, [summary_spec.count, *summary_spec.means]
    )
    return JobResult(reduced_df, result.report | summary.report), metrics_df


def _run_transform_stage(
    reduced: DataFrame, recipe: PipelineConfig, path: str, output: str
) -> tuple[JobResult, DataFrame]:
    rules = recipe.transformation
    hour_col = recipe.transformation.hour.name
    result = run_transformation(
        reduced, rules, fit_dictionary(reduced, rules.categories), path
    )
    coordinate_cols = [
        name for name, data_type in rules.types.items() if data_type == "double"
    ]
    metrics = {
        "nulls": {
            name: result.report["nulls"][name] for name in [*coordinate_cols, hour_col]
        },
        "categories": result.report["n_categories"],
        "hour_rows": {
            str(row[hour_col]): row["n_rows"]
            for row in result.report["rows_per_hour"]
            if row[hour_col] is not None
        },
    }
    return result, build_metrics_table(reduced.sparkSession, metrics)


def _unpivot_metrics(
    groups_df: DataFrame, key_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a DataFrame with one or two `key_cols` and a column per measure into metric rows."""
    item, subitem = [*columns(key_cols), lit(None).cast("string")][:2]
    melted_df = melt(
        groups_df,
        {name: column(name).cast("double") for name in measure_cols},
        keep=key_cols,
    )
    return melted_df.select(
        col("column_name").alias("measure"),
        item.alias("item"),
        subitem.alias("subitem"),
        "value",
    )


# Each runner takes the previous stage's DataFrame, the pipeline config, its table path and the run's output directory.
STAGE_RUNNERS = {
    "clean": _run_clean_stage,
    "balance": _run_balance_stage,
    "reduce": _run_reduce_stage,
    "transform": _run_transform_stage,
}
