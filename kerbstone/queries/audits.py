"""Data quality audits: what cleaning removes and changes, and where the bad data comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    try_divide,
    weekday,
    year,
)

from kerbstone.accidents import (
    ROW_CHECKS,
    CLEANING_RULES,
    DATE_FORMATS,
    DAY_NAMES,
    DISTRICT,
    KEY_COLUMN,
    PLACEHOLDER,
    SEVERITY,
    TIME_FORMATS,
)
from kerbstone.functions.datetimes import parse_date, parse_time
from kerbstone.functions.numbers import parse_decimal
from kerbstone.functions.text import empty_to_null, fold, is_blank
from kerbstone.operators.conversion import add_dates, standardize_text
from kerbstone.operators.dedup import find_key_conflicts
from kerbstone.operators.profiling import count_violations, profile_parse_failures
from kerbstone.plans.audit import audit_null_counts, get_rejected_rows, audit_row_counts
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.writing import write_table
from kerbstone.sources.tables import read_table


def clean_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, removed and output rows of each cleaning step."""
    return audit_row_counts(read_table(spark, data_dir, "accidents"), CLEANING_RULES)


def clean_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls before and after cleaning, and how many were filled.

    A column's null count can increase, since unparseable values become null.
    """
    return audit_null_counts(read_table(spark, data_dir, "accidents"), CLEANING_RULES)


def clean_rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every row that cleaning removes, and list each with its rejection reason.

    Writes the full rows to the `quarantine` table. These and the retained rows make up the raw table, duplicates included.
    """
    output = output or new_scratch_path(spark, "clean_rejected_rows")
    rejected_df = get_rejected_rows(
        read_table(spark, data_dir, "accidents"), CLEANING_RULES
    )
    return write_table(rejected_df, f"{output}/quarantine").rows.select(
        "record_id", KEY_COLUMN, "reason", "kept_record_id"
    )


def force_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per police force, records with out-of-range values or a missing label, key, date or time.

    A record counts towards every check it fails; `faultless_share` is the fraction that pass all checks.
    """
    raw_df = read_table(spark, data_dir, "accidents")
    violations = {
        "n_missing_label": ROW_CHECKS.lacks_label(raw_df),
        "n_missing_index": isnull(KEY_COLUMN) | is_blank(col(KEY_COLUMN)),
        "n_invalid": ROW_CHECKS.out_of_range(raw_df),
        "n_no_date": parse_date(col("accident_date"), DATE_FORMATS).isNull(),
        "n_no_time": parse_time(col("accident_time"), TIME_FORMATS).isNull(),
    }
    return count_violations(
        standardize_text(raw_df, PLACEHOLDER, ["police_force"]),
        ["police_force"],
        violations,
    )


def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per police force, records whose year or weekday does not match their parsed date.

    Only records with a parseable date are checked; their count, `n_checked`, is the denominator of `faultless_share`.
    """
    raw_df = standardize_text(
        read_table(spark, data_dir, "accidents"), PLACEHOLDER, ["police_force"]
    )
    year_mismatch = col("accident_year") != year("date_std")
    weekday_mismatch = empty_to_null(fold(col("day_of_week"))) != get(
        lit(DAY_NAMES), weekday("date_std")
    )
    n_checked = count("date_std")
    return (
        add_dates(raw_df, CLEANING_RULES.dates, DATE_FORMATS)
        .groupBy("police_force")
        .agg(
            count("*").alias("n_rows"),
            n_checked.alias("n_checked"),
            count_if(year_mismatch).alias("n_wrong_year"),
            count_if(weekday_mismatch).alias("n_wrong_weekday"),
            try_divide(
                n_checked - count_if(year_mismatch | weekday_mismatch), n_checked
            ).alias("faultless_share"),
        )
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and flag those whose records differ in severity or district.

    Review this before deduplicating: a conflict indicates an amendment, or a placeholder used as a key.
    """
    raw_df = read_table(spark, data_dir, "accidents").select(
        "record_id", KEY_COLUMN, SEVERITY, DISTRICT
    )
    compare_cols = {"n_severities": SEVERITY, "n_districts": DISTRICT}
    return find_key_conflicts(
        standardize_text(raw_df, PLACEHOLDER), KEY_COLUMN, "record_id", compare_cols
    )


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable coordinates, dates and times, and show the most frequent failing value per column."""
    parsers = {
        "latitude": parse_decimal,
        "longitude": parse_decimal,
        "accident_date": lambda text: parse_date(text, DATE_FORMATS),
        "accident_time": lambda text: parse_time(text, TIME_FORMATS),
    }
    return profile_parse_failures(read_table(spark, data_dir, "accidents"), parsers)
