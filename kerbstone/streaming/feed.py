"""Streaming jobs for accident reports. Results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, try_divide

from kerbstone.accidents import (
    ROW_CHECKS,
    CLEANING_RULES,
    FEED_SCHEMA,
    KEY_COLUMN,
    ROAD_WEATHER_SUMMARY,
    SEVERITY,
)
from kerbstone.operators.conversion import normalize_text
from kerbstone.operators.validation import keep_valid
from kerbstone.plans.cleaning import capped, standardise_rows
from kerbstone.streaming.jobs import (
    StreamJob,
    build_append_job,
    build_append_job_with_counts,
    deduplicate_stream,
    build_merge_job,
    read_parquet_stream,
)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream reports from the Parquet files at `path` using the feed schema."""
    return read_parquet_stream(spark, path, FEED_SCHEMA, files_per_batch)


def clean_reports(feed: DataFrame, output: str) -> StreamJob:
    """Append valid reports, standardised but not capped, and keep cumulative counts of rejected rows."""
    return build_append_job_with_counts(
        feed, _clean_feed, ROW_CHECKS.tallies(feed), output
    )


def deduplicate_reports(feed: DataFrame, output: str) -> StreamJob:
    """Append reports deduplicated by `report_id`, regardless of how often or how late duplicates arrive."""
    return build_append_job(deduplicate_stream(feed, "report_id"), output)


def track_latest_reports(feed: DataFrame, output: str) -> StreamJob:
    """Track each accident's first and latest labelled report, and whether their severities differ."""
    first_cols = ("first_reported_at", "first_report_id", "first_severity")
    latest_cols = (
        "reported_at",
        "report_id",
        SEVERITY,
        "number_of_vehicles",
        "number_of_casualties",
    )
    reports = (
        normalize_text(feed, [KEY_COLUMN, SEVERITY])
        .filter(isnotnull(SEVERITY) & (col(KEY_COLUMN) != ""))
        .select(
            KEY_COLUMN,
            *[col(name).alias(alias) for name, alias in zip(latest_cols, first_cols)],
            *latest_cols,
        )
    )

    def combine(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(KEY_COLUMN).agg(
            F.min(struct(*first_cols)).alias("first"),
            F.max(struct(*latest_cols)).alias("latest"),
        )
        return aggregated_df.select(KEY_COLUMN, "first.*", "latest.*")

    def select_output(df: DataFrame) -> DataFrame:
        severity_changed = (col("first_severity") != col(SEVERITY)).alias(
            "severity_changed"
        )
        return df.select(
            KEY_COLUMN,
            "first_reported_at",
            "first_severity",
            "report_id",
            "reported_at",
            *latest_cols[2:],
            severity_changed,
        )

    return build_merge_job(reports, [KEY_COLUMN], combine, output, select_output)


def summarise_road_weather(feed: DataFrame, output: str) -> StreamJob:
    """Maintain the count and means of valid, deduplicated reports per road type and weather."""
    keys = ROAD_WEATHER_SUMMARY.keys
    means = ROAD_WEATHER_SUMMARY.means
    reports = deduplicate_stream(
        _clean_feed(feed).select("report_id", *ROAD_WEATHER_SUMMARY.inputs), "report_id"
    )
    metric_exprs = {"total_reports": lit(1)}
    for name in means.values():
        metric_exprs |= {f"sum_{name}": col(name), f"n_{name}": isnotnull(name)}

    def compute_averages(totals_df: DataFrame) -> DataFrame:
        averages = [
            F.round(
                try_divide(f"sum_{name}", f"n_{name}"), ROAD_WEATHER_SUMMARY.digits
            ).alias(alias)
            for alias, name in means.items()
        ]
        return totals_df.select(*keys, "total_reports", *averages)

    metrics_df = reports.select(
        *keys, *[expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()]
    )
    return build_merge_job(
        metrics_df, keys, _make_sum_combiner(*keys), output, compute_averages
    )


def audit_days(feed: DataFrame, output: str) -> StreamJob:
    """Maintain total, unlabelled, invalid and valid row counts per report date."""
    is_unlabelled = ROW_CHECKS.lacks_label(feed)
    metric_exprs = {
        "n_rows": lit(1),
        "n_missing_label": is_unlabelled,
        "n_invalid": ~is_unlabelled & ROW_CHECKS.out_of_range(feed),
        "n_valid": ROW_CHECKS.passes(feed),
    }
    report_day = col("reported_at").cast("date").alias("report_day")
    metrics_df = feed.select(
        report_day,
        *[expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()],
    )
    return build_merge_job(
        metrics_df, ["report_day"], _make_sum_combiner("report_day"), output
    )


def _clean_feed(feed: DataFrame) -> DataFrame:
    return capped(
        standardise_rows(keep_valid(feed, ROW_CHECKS), CLEANING_RULES),
        {},
        CLEANING_RULES,
    )


def _make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.columns if name not in keys]
        )

    return combine
