"""End-to-end preparation pipelines, and their downstream stages as standalone jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.accidents import (
    BALANCING_RULES,
    CATEGORICAL_COLUMNS,
    ROW_CHECKS,
    CLEANING_RULES,
    LAYOUT,
    MEASURE_COLUMNS,
    PIPELINE_CONFIG,
    REDUCTION_RULES,
)
from kerbstone.operators import reshaping
from kerbstone.operators.validation import keep_valid
from kerbstone.plans.balancing import clean_and_balance_raw
from kerbstone.plans.fitting import FittedParams, fit, prepare_unbalanced
from kerbstone.plans.outcome import JobResult
from kerbstone.plans.preparation import (
    prepare,
    prepare_folder,
    prepare_lines,
    build_empty_prepared_table,
)
from kerbstone.plans.reduction import run_reduction
from kerbstone.plans.resuming import (
    prepare_in_stages,
    build_stage_table,
    write_run_metrics,
)
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.sources.tables import read_table, table_path


def prepare_accidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, balance and reduce the accidents, and add the hour of day.

    Writes the `prepared` and `summary` tables, and reports the size of each stage, plus the rows removed and
    nulls filled during cleaning. Raises `MissingColumnsError` if a required column is missing.
    """
    output = output or new_scratch_path(spark, "prepare_accidents")
    return prepare(
        read_table(spark, data_dir, "accidents"), PIPELINE_CONFIG.basic(), output
    ).reported(output)


def prepare_accident_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, balance and reduce the accidents, and add category indexes and all features.

    Writes the same tables and report as `prepare_accidents`. Indexes are fitted on the balanced rows, so they
    are not comparable between runs; use `prepare_new_reports` for stable indexes.
    """
    output = output or new_scratch_path(spark, "prepare_accident_features")
    return prepare(
        read_table(spark, data_dir, "accidents"), PIPELINE_CONFIG, output
    ).reported(output)


def prepare_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the CSV exports in `accident_lines`, and write the result as plain text.

    Records from all files are combined into one table in line order. The result is written to `prepared` and
    read back, so in the returned rows commas are replaced with semicolons and empty strings with null.
    """
    output = output or new_scratch_path(spark, "prepare_csv_files")
    lines_df = read_table(spark, data_dir, "accident_lines")
    return prepare_lines(lines_df, LAYOUT, PIPELINE_CONFIG.basic(), output).reported(
        output
    )


def prepare_csv_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like `prepare_csv_files`, but keep the exports' extra columns and add indexes and all features."""
    output = output or new_scratch_path(spark, "prepare_csv_features")
    lines_df = read_table(spark, data_dir, "accident_lines")
    return prepare_lines(
        lines_df, LAYOUT, PIPELINE_CONFIG, output, extras=True
    ).reported(output)


def prepare_wide_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like `prepare_csv_features`, but for the exports in `accident_wide_lines`, which have many extra columns.

    Files with a missing header are listed in the report, and their lines are counted as unlabelled.
    """
    output = output or new_scratch_path(spark, "prepare_wide_exports")
    lines_df = read_table(spark, data_dir, "accident_wide_lines")
    return prepare_lines(
        lines_df, LAYOUT, PIPELINE_CONFIG, output, extras=True
    ).reported(output)


def prepare_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    features: bool = False,
    extras: bool = False,
) -> DataFrame:
    """Prepare the CSV files directly under `data_dir`, and write the result as plain text.

    `features` adds category indexes and all features; `extras` keeps columns that are not in the layout. If a required
    column is missing from every file's header, `MissingColumnsError` is raised and existing output is left unchanged.
    """
    output = output or new_scratch_path(spark, "prepare_csv_folder")
    config = PIPELINE_CONFIG if features else PIPELINE_CONFIG.basic()
    return prepare_folder(
        spark, data_dir, LAYOUT, config, output, extras=extras
    ).reported(output)


def prepare_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table in checkpointed stages, reusing those already completed in `output`.

    Returns one row per stage, and writes the `summary` and `account` tables alongside the checkpoints. A stage is
    recomputed if it was partially written or built from different input or rules.
    """
    output = output or new_scratch_path(spark, "prepare_stages")
    result = prepare_in_stages(
        spark, table_path(data_dir, "accidents"), PIPELINE_CONFIG, output
    )
    result.reported(output)
    write_run_metrics(spark, output)
    return build_stage_table(result)


def prepare_run_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pause_after: str = "reduce",
) -> DataFrame:
    """Run `prepare_stages` and return all run metrics: rows removed, nulls, classes, groups, hours and categories.

    The run stops after the `pause_after` stage and then resumes from its checkpoints, demonstrating that a
    restart loses no metrics. Pass an empty string to run without pausing.
    """
    output = output or new_scratch_path(spark, "prepare_run_report")
    if pause_after:
        prepare_in_stages(
            spark,
            table_path(data_dir, "accidents"),
            PIPELINE_CONFIG,
            output,
            last_stage=pause_after,
        )
    prepare_stages(spark, data_dir, output)
    return spark.read.parquet(f"{output}/account")


def reduce_accidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the balanced accidents by road type and weather, and save their selected columns.

    Writes the `reduced` and `summary` tables, and returns `summary`. Groups of equal size share a rank.
    """
    output = output or new_scratch_path(spark, "reduce_accidents")
    balanced = clean_and_balance_raw(
        read_table(spark, data_dir, "accidents"), CLEANING_RULES, BALANCING_RULES
    )
    return run_reduction(balanced.rows, REDUCTION_RULES, output).reported(output)


def transform_accidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add category indexes and all features to every cleaned accident, without sampling.

    Writes the `features` table. Accidents labelled outside the three severity classes are kept with a score of 0.
    """
    output = output or new_scratch_path(spark, "transform_accidents")
    return prepare_unbalanced(
        read_table(spark, data_dir, "accidents"), PIPELINE_CONFIG, output
    ).reported(output)


def prepare_new_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, *, refit: bool = True
) -> DataFrame:
    """Cap and encode valid feed reports using saved parameters fitted on the accidents extract.

    Nothing is fitted on the feed, so indexes are consistent with the extract; unseen categories get a
    null index. With `refit=False`, the parameters saved in `<output>/fitted` by a previous run are reused.
    """
    path = f"{output or new_scratch_path(spark, 'prepare_new_reports')}/fitted"
    if refit:
        fit(read_table(spark, data_dir, "accidents"), PIPELINE_CONFIG).save(path)
    valid_df = keep_valid(read_table(spark, data_dir, "accident_feed"), ROW_CHECKS)
    reports_df = valid_df.select(
        "report_id", *MEASURE_COLUMNS, *CATEGORICAL_COLUMNS
    ).distinct()
    params = FittedParams.load(spark, path)
    return JobResult(
        params.apply(reports_df, CLEANING_RULES),
        {"n_categories": params.dictionary.n_values},
    ).delivered(output)


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that are added, dropped, retyped or unchanged when building the feature table.

    Only schemas are compared, so this is a quick check before a long run.
    """
    raw_df = read_table(spark, data_dir, "accidents")
    return reshaping.compare_schemas(
        raw_df, build_empty_prepared_table(raw_df, PIPELINE_CONFIG)
    )
