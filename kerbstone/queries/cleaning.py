"""The accident cleaning job, and its individual steps as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from kerbstone.accidents import (
    ROW_CHECKS,
    CLEANING_RULES,
    DISTRICT,
    GRID_COORDINATES,
    KEY_COLUMN,
    LENIENT_CLEANING_RULES,
    MEASURE_COLUMNS,
    PLACEHOLDER,
)
from kerbstone.functions.text import empty_to_null, fold
from kerbstone.operators import conversion
from kerbstone.operators.dedup import (
    deduplicate_with_counts,
    first_per_key,
    build_keys_with_fallback,
)
from kerbstone.operators.outliers import cap_outliers, cap_outliers_by_group, fit_fences
from kerbstone.operators.validation import keep_valid
from kerbstone.plans.audit import run_cleaning
from kerbstone.plans.outcome import JobResult
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.sources.tables import read_table


def clean_accidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the first valid record per accident, standardise text, parse dates and cap outliers.

    Writes the `cleaned` table, and reports the rows removed by each step and the null count per column.
    """
    output = output or new_scratch_path(spark, "clean_accidents")
    return run_cleaning(
        read_table(spark, data_dir, "accidents"), CLEANING_RULES, output
    ).reported(output)


def clean_accidents_lenient(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the accidents without deduplicating records that have no key or capping zero-IQR columns.

    Blank values are filled and keys are compared case-insensitively. Placeholder keys, and keys that a
    spreadsheet has converted to scientific notation (e.g. 2.01E+13), are treated as missing.
    """
    output = output or new_scratch_path(spark, "clean_accidents_lenient")
    return run_cleaning(
        read_table(spark, data_dir, "accidents"), LENIENT_CLEANING_RULES, output
    ).reported(output)


def clean_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the standard cleaning rules to the archive, whose columns are all strings.

    The archive has no key, so it is deduplicated on all columns. This happens before lower-casing and capping,
    so the output may still contain identical rows.
    """
    output = output or new_scratch_path(spark, "clean_archive")
    return run_cleaning(
        read_table(spark, data_dir, "accident_archive"), CLEANING_RULES, output
    ).reported(output)


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in, trim and lower-case every string column of the accidents table.

    Nulls become 'unknown' and blank values become empty strings. Only spaces are trimmed, not tabs.
    """
    return conversion.standardize_text(
        read_table(spark, data_dir, "accidents"), PLACEHOLDER
    )


def filter_valid_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the labelled accidents whose coordinates, speed limit and counts are in range.

    Values are not modified. Null or unparseable numbers pass the range checks, and blank labels are accepted.
    """
    raw_df = read_table(spark, data_dir, "accidents")
    metrics = raw_df.agg(*ROW_CHECKS.tallies(raw_df)).first().asDict()
    return JobResult(keep_valid(raw_df, ROW_CHECKS), metrics).delivered(output)


def cast_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the archive's numeric strings to numbers, and count the cast failures per row.

    Only finite decimals are accepted. Integers are truncated toward zero and must fit in 32 bits.
    """
    target_types = {
        "accident_year": "int",
        **dict.fromkeys(GRID_COORDINATES, "double"),
        **dict.fromkeys(MEASURE_COLUMNS, "int"),
    }
    archive_df = read_table(spark, data_dir, "accident_archive").select(
        "police_force", "accident_date", *target_types
    )
    return conversion.cast_numbers(archive_df, target_types, failures="n_failed")


def parse_dates_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accident's date and time, returning null for unparseable values.

    Values must be zero-padded and fully match one of the accepted formats.
    """
    raw_df = read_table(spark, data_dir, "accidents").select(
        "record_id", *CLEANING_RULES.dates, *CLEANING_RULES.times
    )
    with_dates_df = conversion.add_dates(
        raw_df, CLEANING_RULES.dates, CLEANING_RULES.date_formats
    )
    return conversion.add_times(
        with_dates_df, CLEANING_RULES.times, CLEANING_RULES.time_formats
    )


def dedup_by_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate raw records by case-insensitive key, keeping the first loaded and all records without a key."""
    raw_df = read_table(spark, data_dir, "accidents")
    record_id = col("record_id")
    dedup_keys = build_keys_with_fallback(
        empty_to_null(fold(col(KEY_COLUMN))), record_id
    )
    n_before, n_after = (
        raw_df.groupBy(*dedup_keys)
        .count()
        .agg(zeroifnull(F.sum("count")), count("*"))
        .first()
    )
    metrics = {
        "rows_before": n_before,
        "rows_removed": n_before - n_after,
        "rows_after": n_after,
    }
    return JobResult(first_per_key(raw_df, dedup_keys, [record_id]), metrics).delivered(
        output
    )


def dedup_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accidents on all columns except `record_id`, and count the rows in each group.

    The lowest id is kept. String comparison is sensitive to case and whitespace.
    """
    return deduplicate_with_counts(
        read_table(spark, data_dir, "accidents"), "record_id", "n_copies"
    )


def cap_outliers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap event values at Tukey fences computed from exact quartiles.

    The fences are Q1 - 1.5 * IQR and Q3 + 1.5 * IQR. Nulls are preserved; NaN is capped to the upper fence.
    """
    events_df = read_table(spark, data_dir, "events").selectExpr(
        "event_id", "value", "value AS capped_value"
    )
    return cap_outliers(events_df, fit_fences(events_df, ["capped_value"]))


def cap_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap grid coordinates using approximate quartiles (1% rank error), and include the quartiles in the output."""
    column_by_axis = dict(zip(("easting", "northing"), GRID_COORDINATES))
    raw_df = read_table(spark, data_dir, "accidents").select(
        "record_id", *GRID_COORDINATES
    )
    fences = fit_fences(raw_df, GRID_COORDINATES, rank_error=0.01)
    quartile_columns = {
        f"{axis}_{quartile}": lit(getattr(fences.get(source), quartile, None)).cast(
            "double"
        )
        for axis, source in column_by_axis.items()
        for quartile in ("q1", "q3")
    }
    source_by_target = {
        f"{axis}_capped": source for axis, source in column_by_axis.items()
    }
    return cap_outliers(
        raw_df.withColumns(
            quartile_columns
            | {target: col(source) for target, source in source_by_target.items()}
        ),
        {
            target: fences[source]
            for target, source in source_by_target.items()
            if source in fences
        },
    )


def cap_outliers_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap grid coordinates and casualty counts at per-district Tukey fences, unless the IQR is zero.

    A value that is typical nationally may be an outlier within its district, and vice versa.
    """
    measures = [*GRID_COORDINATES, "number_of_casualties"]
    raw_df = read_table(spark, data_dir, "accidents").select(
        "record_id", DISTRICT, *measures
    )
    return cap_outliers_by_group(
        conversion.standardize_text(raw_df, PLACEHOLDER), measures, [DISTRICT]
    )
