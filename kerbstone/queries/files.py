"""Jobs that load, validate, export, publish and merge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year

from kerbstone.accidents import (
    CLEANING_RULES,
    HEADER_BY_COLUMN,
    KEY_COLUMN,
    LAYOUT,
    REQUIRED_FIELDS,
    SEVERITY,
)
from kerbstone.operators.conversion import add_dates, cast_numbers, normalize_text
from kerbstone.operators.reshaping import union_tables
from kerbstone.plans.cleaning import clean
from kerbstone.plans.current_accidents import CurrentAccidents, split_by_report_time
from kerbstone.plans.outcome import JobResult
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.writing import write_table
from kerbstone.sources.csv_exports import (
    check_headers,
    find_malformed_lines,
    infer_types,
    read_records,
)
from kerbstone.sources.delimited import (
    read_csv,
    read_plain_text,
    write_csv,
    write_plain_text,
)
from kerbstone.sources.partitioned import PartitionedTable
from kerbstone.sources.tables import read_table, table_path


def csv_read_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all CSV exports into one typed table, using each file's header and tolerating malformed lines.

    Writes the `records` table. Blank lines and repeated headers are skipped; missing fields are null.
    """
    output = output or new_scratch_path(spark, "csv_read_by_header")
    records_df = read_records(read_table(spark, data_dir, "accident_lines"), LAYOUT)
    return write_table(records_df, f"{output}/records").rows


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from all of its values.

    A single placeholder such as 'n/a' makes a column a string, which shows where a typed read would lose values.
    """
    return infer_types(read_table(spark, data_dir, "accident_lines"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export's missing and unexpected columns, and whether all required columns are present."""
    required = [HEADER_BY_COLUMN[name] for name in REQUIRED_FIELDS]
    return check_headers(
        read_table(spark, data_dir, "accident_lines"),
        list(HEADER_BY_COLUMN.values()),
        required,
    )


def csv_quarantine_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from the CSV exports.

    Writes the `quarantine` table with the lines that `csv_read_by_header` silently skips, pads or truncates.
    """
    output = output or new_scratch_path(spark, "csv_quarantine_lines")
    return write_table(
        find_malformed_lines(read_table(spark, data_dir, "accident_lines")),
        f"{output}/quarantine",
    ).rows


def csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the accidents as quoted CSV with the export header names, and read them back.

    Files are written to `<output>/csv`. The round trip is lossless except that empty strings become null.
    """
    path = f"{output or new_scratch_path(spark, 'csv_roundtrip')}/csv"
    raw_df = read_table(spark, data_dir, "accidents")
    export_df = raw_df.toDF(
        *[HEADER_BY_COLUMN.get(name, name) for name in raw_df.columns]
    )
    write_csv(export_df, path)
    return read_csv(spark, path, export_df.schema).toDF(*raw_df.columns)


def export_plain_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the accidents as unquoted text for tools that split on commas, and return the written rows.

    Files are written to `<output>/text`. Within values, commas become semicolons and line breaks become spaces.
    """
    output = output or new_scratch_path(spark, "export_plain_text")
    raw_df = read_table(spark, data_dir, "accidents")
    path = f"{output}/text"
    metrics = {
        "n_rows": write_plain_text(raw_df, path),
        "n_columns": len(raw_df.columns),
    }
    return JobResult(read_plain_text(spark, path, raw_df.schema), metrics).reported(
        output
    )


def publish_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned accidents by year, overwrite the latest partition, and return per-year statistics.

    The `by_year` table has one partition per year of `date_std`, plus one for null dates.
    """
    path = f"{output or new_scratch_path(spark, 'publish_by_year')}/by_year"
    cleaned_df = clean(
        read_table(spark, data_dir, "accidents"), CLEANING_RULES
    ).withColumn("date_year", year("date_std"))
    table = PartitionedTable(path, cleaned_df.schema, "date_year")
    table.publish(cleaned_df)

    published_df = table.read(spark)
    (latest_year,) = published_df.agg(F.max("date_year")).first()
    table.replace_divisions(published_df.filter(col("date_year") == latest_year))
    return (
        table.read(spark)
        .groupBy("date_year")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(SEVERITY) == "fatal").alias("n_fatal"),
            F.min("date_std").alias("first_date"),
            F.max("date_std").alias("last_date"),
        )
    )


def union_severe_accidents(
    spark: SparkSession,
    data_dir: str,
    condition: str = "accident_severity IN ('serious', 'fatal')",
) -> DataFrame:
    """Union the accidents and archive tables, normalise their text and filter by an SQL condition.

    Columns are matched by name, and those missing from the archive are null. Duplicates are kept. Numeric
    strings are cast first so that the condition can compare them; unparseable values become null.
    """
    target_types = dict.fromkeys(CLEANING_RULES.numbers, "double")
    tables = ("accidents", "accident_archive")
    union_df = union_tables(
        {
            name: cast_numbers(read_table(spark, data_dir, name), target_types)
            for name in tables
        }
    )
    return (
        add_dates(
            normalize_text(union_df), CLEANING_RULES.dates, CLEANING_RULES.date_formats
        )
        .filter(condition)
        .select(
            "source",
            "record_id",
            KEY_COLUMN,
            SEVERITY,
            "date_std",
            "police_force",
            "road_type",
            "weather_conditions",
            "light_conditions",
        )
    )


def upsert_feed(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 4
) -> DataFrame:
    """Load the accidents extract into the `current` table, then upsert the feed in batches by report time.

    An accident's latest valid report takes precedence over earlier reports and over its record in the extract.
    Rerunning with additional feed records updates the table, and skips the extract unless its files
    have changed.
    """
    current_table = CurrentAccidents(
        spark, f"{output or new_scratch_path(spark, 'upsert_feed')}/current"
    )
    current_table.merge_extract(table_path(data_dir, "accidents"))
    for batch_df in split_by_report_time(
        read_table(spark, data_dir, "accident_feed"), n_batches
    ):
        current_table.merge_reports(batch_df)
    return current_table.read()
