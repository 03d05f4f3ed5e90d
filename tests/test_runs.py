"""End-to-end pipeline tests: outputs, run reports, and resuming after an interruption."""

from __future__ import annotations

import shutil
from dataclasses import replace
from unittest.mock import Mock

import pytest

from kerbstone.accidents import CLEANING_RULES, PIPELINE_CONFIG, REDUCTION_RULES
from kerbstone.functions.columns import MissingColumnsError
from kerbstone.operators import dedup
from kerbstone.plans.fitting import prepare_unbalanced
from kerbstone.plans.preparation import prepare
from kerbstone.plans.resuming import prepare_in_stages
from kerbstone.queries import audits_sql, cleaning, preparation, preparation_sql
from kerbstone.runtime import snapshots
from kerbstone.sources.tables import read_table, table_path
from tests import awkward_tables
from tests.comparing import (
    assert_matches_sql,
    get_file_mtimes,
    load_report,
    fetch_sql_rows,
    to_sorted_tuples,
    values,
)

# Synthetic CSV exports with different column orders. One has an extra column that is not in the layout.
EXPORTS = {
    "1.csv": [
        "Accident_Index,Accident_Severity,Time,Road_Type,Junction.Layout",
        'A1,Slight,08:15,"Ramp, north",T',
        "A1,Fatal,09:00,Ramp,X",
        "A2,,10:00,Ramp,X",
    ],
    "2.csv": [
        "Time,Speed_limit,Accident_Severity,Accident_Index,Latitude,Longitude,Number_of_Casualties,Weather_Conditions",
        "23:59:59,30.0,FATAL,B1",
        "12:00,999,Serious,B2",
        "",
        "late,30,Slight,B3",
    ],
}


def get_reused_stages(run):
    return [stage["stage"] for stage in run.report["stages"] if stage["reused"]]


def write_input_files(input_dir, files):
    input_dir.mkdir()
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines))
    return str(input_dir)


def assert_report_matches_audits(report, data_dir):
    removed_counts = fetch_sql_rows(
        f"SELECT step, rows_removed FROM ({audits_sql.ROWS_PER_STEP})", data_dir
    )
    assert report["rows_removed"] == dict(removed_counts)
    for name, *expected in fetch_sql_rows(audits_sql.NULLS_PER_COLUMN, data_dir):
        if name == "(all)":
            assert list(report["total_nulls"].values()) == expected
        else:
            assert [
                counts.get(name, 0) for counts in report["nulls_per_column"].values()
            ] == expected[:3]


def test_cleaning_report_matches_audits(spark, awkward_dir, tmp_path):
    n_rows = cleaning.clean_accidents(spark, awkward_dir, str(tmp_path)).count()
    report = load_report(tmp_path)
    assert (
        report["rows_after"]
        == n_rows
        == spark.read.parquet(str(tmp_path / "cleaned")).count()
    )
    assert_report_matches_audits(report, awkward_dir)


@pytest.mark.parametrize("job", [cleaning.filter_valid_rows, cleaning.dedup_by_index])
def test_single_step_jobs_write_output_and_report_removed_rows(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path))
    n_written = spark.read.parquet(str(tmp_path / "result")).count()
    assert (
        load_report(tmp_path)["rows_removed"]
        == read_table(spark, awkward_dir, "accidents").count() - n_written
        > 0
    )


def test_report_metrics_match_saved_output(spark, awkward_dir, tmp_path):
    preparation.prepare_accident_features(spark, awkward_dir, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "prepared"))
    report = load_report(tmp_path)
    summary_df = spark.read.parquet(str(tmp_path / "summary"))
    assert_matches_sql(saved_df, preparation_sql.BALANCED_FEATURES, awkward_dir)
    assert_matches_sql(
        summary_df, preparation_sql.RANKED_ROAD_WEATHER_SUMMARY, awkward_dir
    )

    assert_report_matches_audits(report["cleaning"], awkward_dir)
    assert [stage["columns"] for stage in report["stages"].values()] == [
        24,
        26,
        26,
        18,
        31,
    ]
    assert (
        report["stages"]["transform"]["rows"]
        == report["balancing"]["rows_after"]
        == saved_df.count()
    )
    assert report["balancing"]["class_rows_after"] == dict(
        to_sorted_tuples(saved_df.groupBy("accident_severity").count())
    )
    assert report["reduction"]["dropped_columns"] == list(REDUCTION_RULES.dropped)
    assert report["reduction"]["n_groups"] == summary_df.count()
    metrics = report["transformation"]
    assert [
        tuple(hour.values()) for hour in metrics["rows_per_hour"]
    ] == to_sorted_tuples(saved_df.groupBy("hour_of_day").count())
    assert metrics["nulls"]["latitude"] == saved_df.filter("latitude IS NULL").count()
    assert (
        metrics["n_categories"]["road_type"]
        == saved_df.select("road_type").distinct().count()
    )


def test_run_reports_missing_columns_before_writing_output(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingColumnsError, match="latitude, road_type"):
        prepare(
            read_table(spark, awkward_dir, "accidents").drop("road_type", "latitude"),
            PIPELINE_CONFIG,
            str(tmp_path),
        )
    assert not get_file_mtimes(tmp_path)


def test_skips_features_with_missing_source_columns(table, tmp_path):
    raw_df = table(
        "accident_severity string, road_type string",
        [("Fatal", "Ramp"), ("Slight", None)],
    )
    run = prepare_unbalanced(raw_df, PIPELINE_CONFIG, str(tmp_path))
    assert run.report["added_columns"] == ["road_type_idx", "severity_score"]
    assert to_sorted_tuples(run.rows) == [
        ("fatal", "ramp", 0, 3),
        ("slight", "unknown", 1, 1),
    ]


def test_prepares_new_reports_from_saved_fit_without_training_data(
    spark, awkward_dir, tmp_path
):
    feed_only_dir = tmp_path / "feed_only"
    output_dir = str(tmp_path / "output")
    shutil.copytree(
        table_path(awkward_dir, "accident_feed"),
        table_path(feed_only_dir, "accident_feed"),
    )
    with pytest.raises(FileNotFoundError):
        preparation.prepare_new_reports(
            spark, str(feed_only_dir), output_dir, refit=False
        )
    preparation.prepare_new_reports(spark, awkward_dir, output_dir)
    prepared_df = preparation.prepare_new_reports(
        spark, str(feed_only_dir), output_dir, refit=False
    )
    assert_matches_sql(prepared_df, preparation_sql.PREPARED_REPORTS, awkward_dir)


def test_missing_required_column_leaves_existing_output_unchanged(spark, tmp_path):
    output_dir = tmp_path / "output"
    preparation.prepare_csv_folder(
        spark, write_input_files(tmp_path / "good", EXPORTS), str(output_dir)
    )
    mtimes_before = get_file_mtimes(output_dir)
    bad_header_files = {
        name: [line.replace("Accident_Sev", "Sev") for line in lines]
        for name, lines in EXPORTS.items()
    }
    with pytest.raises(MissingColumnsError, match="columns Accident_Severity$"):
        preparation.prepare_csv_folder(
            spark,
            write_input_files(tmp_path / "misnamed", bad_header_files),
            str(output_dir),
        )
    with pytest.raises(MissingColumnsError, match="Accident_Severity, Time, Latitude"):
        preparation.prepare_csv_folder(
            spark, write_input_files(tmp_path / "empty", {}), str(output_dir)
        )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_csv_pipeline_deduplicates_and_materializes_input_once(
    spark, tmp_path, monkeypatch
):
    dedup_spy = Mock(wraps=dedup.first_values)
    write_spy = Mock(wraps=snapshots.write_table)
    monkeypatch.setattr("kerbstone.plans.cleaning.first_values", dedup_spy)
    monkeypatch.delattr("kerbstone.plans.cleaning.first_per_key")
    monkeypatch.setattr(snapshots, "write_table", write_spy)
    preparation.prepare_csv_folder(
        spark, write_input_files(tmp_path / "exports", EXPORTS)
    )
    written_columns = [call.args[0].columns for call in write_spy.call_args_list]
    assert dedup_spy.call_count == 1
    assert (
        sum("raw_line" in names or "police_force" in names for names in written_columns)
        == 1
    )


def test_extra_integer_columns_preserve_precision(spark, tmp_path):
    numbers = [-(2**63), 2**53 + 1, 2**53 + 3, 2**63 - 1]
    header = f"Case_No,{EXPORTS['2.csv'][0]},Road_Type"
    files = {
        "a.csv": [header, *[f" {number:+},,,Fatal,{number}" for number in numbers]],
        "b.csv": ["1,2", "3,4"],
    }
    df = preparation.prepare_csv_folder(
        spark,
        write_input_files(tmp_path / "in", files),
        str(tmp_path / "out"),
        extras=True,
    )
    assert sorted(values(df, "extra_case_no")) == numbers
    assert load_report(tmp_path / "out")["headerless_files"]["first"] == [
        f"file:{tmp_path}/in/b.csv"
    ]


def test_wide_exports_preserve_extra_columns(spark, sample_dir, tmp_path):
    df = preparation.prepare_wide_exports(spark, sample_dir, str(tmp_path))
    extra_dtypes = {
        name: dtype for name, dtype in df.dtypes if name.startswith("extra_")
    }
    assert {"int", "bigint", "double", "string"} == set(extra_dtypes.values()) and len(
        extra_dtypes
    ) < 20
    expected_sql = preparation_sql.EXPORTED_FEATURES.replace(
        "accident_lines", "accident_wide_lines"
    )
    assert_matches_sql(df.drop(*extra_dtypes), expected_sql, sample_dir)


def test_csv_pipeline_writes_text_output_and_report(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "exports", EXPORTS)
    output_dir = tmp_path / "output"
    df = preparation.prepare_csv_folder(
        spark, input_dir, str(output_dir), features=True, extras=True
    )
    actual_df = df.select(
        "accident_index",
        "road_type",
        "extra_junction_layout",
        "hour_of_day",
        "time_period",
    )
    assert to_sorted_tuples(actual_df) == [
        ("a1", "ramp; north", "t", 8, "morning"),
        ("b1", "unknown", "unknown", 23, "night"),
    ]
    lines = [
        line
        for part in (output_dir / "prepared").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert {line.count(",") for line in lines} == {len(df.columns) - 1}
    report = load_report(output_dir)
    removed_counts = report["cleaning"]["rows_removed"]
    assert removed_counts == {
        "missing_label": 1,
        "invalid_values": 1,
        "duplicates": 1,
        "overall": 3,
    }
    assert len(report["preview"]) == 2


def test_extra_columns_do_not_affect_standard_columns(spark, data_dir):
    df = preparation.prepare_csv_features(spark, data_dir)
    standard_columns = [name for name in df.columns if not name.startswith("extra_")]
    assert_matches_sql(
        df.select(*standard_columns), preparation_sql.EXPORTED_FEATURES, data_dir
    )
    assert ("extra_junction_layout" in df.columns) == (not df.isEmpty())


def test_restart_reuses_completed_stages_and_reruns_the_rest(
    spark, awkward_dir, tmp_path
):
    source_path = table_path(awkward_dir, "accidents")
    assert (
        get_reused_stages(
            prepare_in_stages(
                spark, source_path, PIPELINE_CONFIG, str(tmp_path), last_stage="reduce"
            )
        )
        == []
    )
    completed_mtimes = get_file_mtimes(tmp_path / "1-clean") | get_file_mtimes(
        tmp_path / "2-balance"
    )
    truncated_file = next((tmp_path / "3-reduce").glob("part-*"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])

    resumed_run = prepare_in_stages(spark, source_path, PIPELINE_CONFIG, str(tmp_path))
    assert get_reused_stages(resumed_run) == ["clean", "balance"]
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_matches_sql(resumed_run.rows, preparation_sql.BALANCED_FEATURES, awkward_dir)
    assert all(
        row.reused
        for row in preparation.prepare_stages(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    )
    assert_report_matches_audits(load_report(tmp_path)["clean"], awkward_dir)
    expected_outputs = {
        "summary": preparation_sql.RANKED_ROAD_WEATHER_SUMMARY,
        "account": preparation_sql.RUN_METRICS,
    }
    for name, sql in expected_outputs.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, awkward_dir)


def test_stages_are_not_reused_after_config_or_input_changes(spark, tmp_path):
    source_path = table_path(awkward_tables.write(tmp_path, n_rows=30), "accidents")
    output_dir = str(tmp_path / "stages")
    new_config = replace(
        PIPELINE_CONFIG, cleaning=replace(CLEANING_RULES, fold_keys=True)
    )

    def reuses_stage(config):
        return bool(
            get_reused_stages(
                prepare_in_stages(
                    spark, source_path, config, output_dir, last_stage="clean"
                )
            )
        )

    assert [
        reuses_stage(PIPELINE_CONFIG),
        reuses_stage(PIPELINE_CONFIG),
        reuses_stage(new_config),
        reuses_stage(new_config),
    ] == [False, True, False, True]
    spark.read.parquet(source_path).limit(1).write.mode("append").parquet(source_path)
    assert not reuses_stage(new_config)
