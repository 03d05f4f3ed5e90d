"""Test every query expressible in SQL against its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from kerbstone.queries import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    files,
    files_sql,
    places,
    places_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    samples,
    samples_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

EXPECTED_SQL = {
    preparation.prepare_csv_files: preparation_sql.PREPARED_EXPORTS,
    preparation.prepare_accidents: preparation_sql.PREPARED_ACCIDENTS,
    preparation.prepare_accident_features: preparation_sql.BALANCED_FEATURES,
    preparation.reduce_accidents: preparation_sql.RANKED_ROAD_WEATHER_SUMMARY,
    preparation.transform_accidents: preparation_sql.ALL_FEATURES,
    preparation.prepare_new_reports: preparation_sql.PREPARED_REPORTS,
    preparation.prepare_run_report: preparation_sql.RUN_METRICS,
    preparation.schema_diff: preparation_sql.SCHEMA_CHANGES,
    cleaning.clean_accidents: cleaning_sql.CLEANED_ACCIDENTS,
    cleaning.clean_accidents_lenient: cleaning_sql.LENIENTLY_CLEANED_ACCIDENTS,
    cleaning.clean_archive: cleaning_sql.CLEANED_ARCHIVE,
    cleaning.standardize_text: cleaning_sql.STANDARDIZED_TEXT,
    cleaning.filter_valid_rows: cleaning_sql.VALID_ROWS,
    cleaning.cast_numeric_text: cleaning_sql.ARCHIVE_NUMBERS,
    cleaning.parse_dates_times: cleaning_sql.DATES_AND_TIMES,
    cleaning.dedup_by_index: cleaning_sql.FIRST_RECORD_PER_KEY,
    cleaning.dedup_full_rows: cleaning_sql.DEDUPLICATED_WITH_COUNTS,
    cleaning.cap_outliers_exact: cleaning_sql.CAPPED_EVENTS,
    cleaning.cap_outliers_by_district: cleaning_sql.CAPPED_BY_DISTRICT,
    audits.clean_step_audit: audits_sql.ROWS_PER_STEP,
    audits.clean_null_audit: audits_sql.NULLS_PER_COLUMN,
    audits.clean_rejected_rows: audits_sql.REJECTED_ROWS,
    audits.force_quality_report: audits_sql.VIOLATIONS_PER_FORCE,
    audits.calendar_conflicts: audits_sql.CALENDAR_CONFLICTS,
    audits.duplicate_conflicts: audits_sql.DUPLICATE_KEYS,
    audits.parse_failure_report: audits_sql.PARSE_FAILURES,
    files.csv_read_by_header: files_sql.LOADED_RECORDS,
    files.csv_infer_types: files_sql.INFERRED_TYPES,
    files.csv_header_check: files_sql.HEADER_FINDINGS,
    files.csv_quarantine_lines: files_sql.MALFORMED_LINES,
    files.csv_roundtrip: files_sql.ACCIDENTS_AFTER_CSV,
    files.export_plain_text: files_sql.ACCIDENTS_AFTER_PLAIN_TEXT,
    files.publish_by_year: files_sql.PUBLISHED_YEARS,
    files.union_severe_accidents: files_sql.SEVERE_FROM_BOTH_EXTRACTS,
    files.upsert_feed: files_sql.CURRENT_ACCIDENTS,
    profiles.null_profile: profiles_sql.MISSING_VALUES,
    profiles.value_histograms: profiles_sql.VALUE_HISTOGRAMS,
    profiles.category_drift: profiles_sql.HISTOGRAM_CHANGES,
    profiles.column_cardinality: profiles_sql.CARDINALITIES,
    profiles.quantiles_exact: profiles_sql.LINEITEM_QUARTILES,
    profiles.iqr_bounds: profiles_sql.OUTLIER_BOUNDS,
    profiles.hour_distribution: profiles_sql.ROWS_PER_HOUR,
    samples.balance_severity: samples_sql.BALANCED_ACCIDENTS,
    samples.balance_report: samples_sql.CLASS_SIZES,
    samples.balance_year_coverage: samples_sql.SAMPLE_PER_YEAR,
    samples.balance_within_district: samples_sql.BALANCED_PER_DISTRICT,
    features.category_dictionary: features_sql.CATEGORY_ENTRIES,
    features.index_encode: features_sql.ENCODED_CATEGORIES,
    features.index_encode_large: features_sql.ENCODED_CODES,
    features.time_features: features_sql.TIME_FEATURES,
    features.risk_features: features_sql.RISK_FEATURES,
    features.feature_correlations: features_sql.CORRELATIONS,
    reports.top_road_weather_groups: reports_sql.TOP_CONDITIONS,
    reports.district_top_conditions: reports_sql.TOP_CONDITIONS_PER_DISTRICT,
    reports.severity_by_category: reports_sql.SEVERITY_PER_CATEGORY,
    reports.risk_conditions_summary: reports_sql.OUTCOMES_PER_RISK,
    reports.weekday_period_profile: reports_sql.ACCIDENTS_PER_TIME_SLOT,
    reports.district_monthly_trend: reports_sql.MONTHLY_TREND,
    places.fatal_site_neighbours: places_sql.FATAL_NEIGHBOURHOODS,
    places.hotspot_regions: places_sql.HOTSPOT_REGIONS,
    streams.stream_clean_feed: streams_sql.CLEANED_REPORTS,
    streams.stream_dedup_feed: streams_sql.DISTINCT_REPORTS,
    streams.stream_latest_reports: streams_sql.LATEST_REPORTS,
    streams.stream_road_weather_summary: streams_sql.REPORTS_PER_ROAD_WEATHER,
    streams.stream_daily_audit: streams_sql.QUALITY_PER_DAY,
}

# Queries that collect or broadcast an intermediate DataFrame when it is small enough.
SIZE_DEPENDENT_QUERIES = [
    preparation.prepare_accident_features,
    preparation.reduce_accidents,
    preparation.prepare_new_reports,
    cleaning.cap_outliers_by_district,
    audits.clean_rejected_rows,
    audits.duplicate_conflicts,
    files.csv_read_by_header,
    files.csv_quarantine_lines,
    profiles.quantiles_exact,
    samples.balance_report,
    samples.balance_within_district,
    features.index_encode_large,
    reports.top_road_weather_groups,
    reports.district_top_conditions,
    reports.weekday_period_profile,
    places.fatal_site_neighbours,
    places.hotspot_regions,
]


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_path_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), EXPECTED_SQL[query], awkward_dir)
