"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same `output` processes only the files added since the previous run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.sources.tables import table_path
from kerbstone.streaming import feed
from kerbstone.streaming.csv_files import summarize_ingested_files, load_arriving_files
from kerbstone.streaming.jobs import StreamJob


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the row-level cleaning steps to incoming reports and append the valid ones to a table.

    Outlier capping and deduplication are skipped because they depend on other rows.
    """
    return _run_streaming_job(feed.clean_reports, spark, data_dir, output)


def stream_dedup_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming reports, appending each to a table exactly once even if it is redelivered."""
    return _run_streaming_job(feed.deduplicate_reports, spark, data_dir, output)


def stream_latest_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest report for each accident and flag severity changes.

    Reports are ordered by event time, not arrival time, so a late-arriving report never overwrites a newer one.
    """
    return _run_streaming_job(feed.track_latest_reports, spark, data_dir, output)


def stream_road_weather_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the summary by road type and weather as reports arrive.

    Each valid report counts once; different versions of an accident count separately.
    """
    return _run_streaming_job(feed.summarise_road_weather, spark, data_dir, output)


def stream_daily_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily data quality metrics for the feed, attributing late reports to the day they were issued."""
    return _run_streaming_job(feed.audit_days, spark, data_dir, output)


def stream_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV files directly under `data_dir` and return a per-file summary."""
    output = output or new_scratch_path(spark, "stream_csv_folder")
    ingested_df = (
        load_arriving_files(spark, data_dir, output).catch_up().reported(output)
    )
    return summarize_ingested_files(ingested_df, col("file_path"))


def _run_streaming_job(
    job: Callable[[DataFrame, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    output = output or new_scratch_path(spark, job.__name__)
    reports_df = feed.read_feed(spark, table_path(data_dir, "accident_feed"))
    return job(reports_df, output).catch_up().reported(output)
