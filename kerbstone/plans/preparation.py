"""End-to-end preparation pipeline: clean, balance, reduce and transform a table or CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.columns import require_columns
from kerbstone.operators.encoding import CategoryDictionary, fit_dictionary
from kerbstone.plans.audit import build_cleaning_report, collect_input_metrics
from kerbstone.plans.balancing import (
    BalancingRules,
    balance_from_record_index,
    write_record_index,
)
from kerbstone.plans.cleaning import (
    CleaningRules,
    capped,
    standardise_rows,
    get_nullable_columns,
)
from kerbstone.plans.outcome import JobResult, preview
from kerbstone.plans.reduction import ReductionRules, write_summary, reduce_columns
from kerbstone.plans.transformation import (
    TransformationRules,
    run_transformation,
    transform,
)
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.session import run_concurrently
from kerbstone.runtime.snapshots import Snapshot, snapshot
from kerbstone.sources import csv_exports
from kerbstone.sources.csv_exports import ExportField
from kerbstone.sources.delimited import read_plain_text, write_plain_text
from kerbstone.sources.text_lines import first_lines, add_line_numbers, scan_lines


@dataclass(frozen=True)
class PipelineConfig:
    """The rules for the four pipeline stages, and the required input columns."""

    needed: tuple[str, ...]
    cleaning: CleaningRules
    balancing: BalancingRules
    reduction: ReductionRules
    transformation: TransformationRules

    def basic(self) -> PipelineConfig:
        """Return a copy of the config without category indexes or engineered features."""
        return replace(self, transformation=self.transformation.basic())


def prepare(raw_df: DataFrame, config: PipelineConfig, output: str) -> JobResult:
    """Write the prepared rows to `<output>/prepared` and their summary to `<output>/summary`."""
    return _run_stages(raw_df, config, output, f"{output}/prepared")


def prepare_lines(
    lines_df: DataFrame,
    layout: Sequence[ExportField],
    config: PipelineConfig,
    output: str,
    *,
    extras: bool = False,
) -> JobResult:
    """Parse and prepare CSV export lines, and write plain text to `<output>/prepared`.

    `line_id` defines the load order, and `extras` keeps columns that are not in the layout.
    The returned rows are read back from the text output.
    """
    headers = snapshot(csv_exports.extract_headers(lines_df))
    fields = (
        [*layout, *csv_exports.infer_extra_fields(lines_df, headers.rows, layout)]
        if extras
        else layout
    )
    records_df = csv_exports.parse_records(
        lines_df.select("line_id", "file_id", "raw_line"), headers, fields
    )
    raw_df, headerless_files = run_concurrently(
        lines_df.sparkSession,
        lambda: snapshot(records_df.drop("file_id")).rows,
        lambda: csv_exports.headerless_files(headers.rows, layout),
    )
    return _prepare_as_text(raw_df, config, output, headerless_files)


def prepare_folder(
    spark: SparkSession,
    folder: str,
    layout: Sequence[ExportField],
    config: PipelineConfig,
    output: str,
    *,
    extras: bool,
) -> JobResult:
    """Like `prepare_lines`, for the CSV files in `folder`; load order is by file path, then line position.

    Raises:
        MissingColumnsError: If a required column is in none of the headers. Raised before writing to `output`.
    """
    lines_df = scan_lines(spark.read, folder)
    headers = snapshot(first_lines(lines_df))
    csv_exports.require_headers(
        headers.rows, [field.header for field in layout if field.name in config.needed]
    )
    fields = (
        [
            *layout,
            *csv_exports.infer_extra_fields(
                lines_df, headers.rows, layout, "file_path"
            ),
        ]
        if extras
        else layout
    )
    parsed_df = add_line_numbers(
        lines_df, lambda df: csv_exports.parse_lines(df, headers, fields, "file_path")
    )
    raw_df = parsed_df.filter("is_record").drop(
        "is_record", "file_id", "line_no", "file_path"
    )
    return _prepare_as_text(
        raw_df,
        config,
        output,
        csv_exports.headerless_files(headers.rows, layout, "file_path"),
    )


def build_empty_prepared_table(raw_df: DataFrame, config: PipelineConfig) -> DataFrame:
    """Return an empty DataFrame with the output schema of `prepare`. No data is read."""
    cleaned_df = capped(
        standardise_rows(raw_df.limit(0), config.cleaning), {}, config.cleaning
    )
    empty_dictionary = CategoryDictionary.of(
        raw_df.sparkSession, dict.fromkeys(config.transformation.categories, ())
    )
    return transform(
        reduce_columns(cleaned_df, config.reduction).rows,
        config.transformation,
        empty_dictionary,
    )


def _prepare_as_text(
    df: DataFrame, config: PipelineConfig, output: str, headerless_files: dict[str, Any]
) -> JobResult:
    spark = df.sparkSession
    text_path = f"{output}/prepared"
    raw_df = df.withColumnRenamed("line_id", config.cleaning.record_id)
    prepared = _run_stages(raw_df, config, output, new_scratch_path(spark, "prepared"))
    write_plain_text(prepared.rows, text_path)
    written_df = read_plain_text(spark, text_path, prepared.rows.schema)
    return JobResult(
        written_df,
        {
            "headerless_files": headerless_files,
            **prepared.report,
            "preview": preview(written_df),
        },
    )


def _run_stages(
    raw_df: DataFrame, config: PipelineConfig, output: str, table_path: str
) -> JobResult:
    require_columns(raw_df, config.needed)
    cleaning = config.cleaning

    def build_balanced_sample() -> tuple[Snapshot, JobResult]:
        record_index = write_record_index(
            raw_df, cleaning, config.balancing, get_nullable_columns(raw_df, cleaning)
        )
        return record_index, balance_from_record_index(
            raw_df, record_index.rows, cleaning, config.balancing
        )

    input_metrics, (record_index, balanced) = run_concurrently(
        raw_df.sparkSession,
        lambda: collect_input_metrics(raw_df, cleaning),
        build_balanced_sample,
    )
    nulls_after = {
        name: record_index.figures.get(name, 0) for name in balanced.rows.columns
    }
    reduced = reduce_columns(balanced.rows, config.reduction)
    sample = snapshot(reduced.rows)

    def write_transformed() -> JobResult:
        dictionary = fit_dictionary(sample.rows, config.transformation.categories)
        return run_transformation(
            sample.rows, config.transformation, dictionary, table_path
        )

    summary, transformed = run_concurrently(
        raw_df.sparkSession,
        lambda: write_summary(sample.rows, config.reduction, output),
        write_transformed,
    )
    stage_sizes = [
        ("read", input_metrics.n_rows, raw_df),
        ("clean", balanced.report["rows_before"], balanced.rows),
        ("balance", sample.n_rows, balanced.rows),
        ("reduce", sample.n_rows, reduced.rows),
        ("transform", transformed.report["n_rows"], transformed.rows),
    ]
    return JobResult(
        transformed.rows,
        {
            "stages": {
                stage: {"rows": n_rows, "columns": len(df.columns)}
                for stage, n_rows, df in stage_sizes
            },
            "cleaning": build_cleaning_report(
                input_metrics, record_index.n_rows, nulls_after
            ),
            "balancing": balanced.report,
            "reduction": {**reduced.report, **summary.report},
            "transformation": transformed.report,
        },
    )
