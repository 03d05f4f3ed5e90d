"""Check that streaming and merge results are independent of input order, batching and restarts."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbstone.plans.current_accidents import CurrentAccidents, split_by_report_time
from kerbstone.queries import files_sql, streams_sql
from kerbstone.queries.streams import stream_csv_folder
from kerbstone.sources import merged_table
from kerbstone.sources.appended_table import AppendOnlyTable
from kerbstone.sources.merged_table import MergedTable
from kerbstone.sources.tables import read_table, table_path
from kerbstone.streaming import feed
from kerbstone.streaming.jobs import (
    CheckpointMismatchError,
    build_append_job,
    deduplicate_stream,
    read_parquet_stream,
)
from tests.comparing import assert_matches_sql, fetch_sql_rows, to_sorted_tuples

FEED_JOBS = {
    feed.clean_reports: streams_sql.CLEANED_REPORTS,
    feed.deduplicate_reports: streams_sql.DISTINCT_REPORTS,
    feed.track_latest_reports: streams_sql.LATEST_REPORTS,
    feed.summarise_road_weather: streams_sql.REPORTS_PER_ROAD_WEATHER,
    feed.audit_days: streams_sql.QUALITY_PER_DAY,
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def add_files_and_run_job(spark, job, work_dir: Path, files):
    input_dir = work_dir / "inbox"
    input_dir.mkdir(parents=True, exist_ok=True)
    for file in files:
        shutil.copy(file, input_dir)
    return job(
        feed.read_feed(spark, str(input_dir), files_per_batch=1),
        str(work_dir / "output"),
    ).catch_up()


def summed(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def merges_write_deltas(monkeypatch):
    """Force merges to write deltas, deferring compaction until the table has two of them."""
    monkeypatch.setattr(merged_table, "SMALL_BASE_BYTES", 0)
    monkeypatch.setattr(merged_table, "MAX_DELTA_SHARE", 100)
    monkeypatch.setattr(merged_table, "MAX_DELTAS", 2)


@pytest.mark.usefixtures("merges_write_deltas")
@pytest.mark.parametrize("job", FEED_JOBS)
def test_batch_replay_after_crash_is_idempotent(spark, awkward_dir, tmp_path, job):
    *remaining_files, initial_file = sorted(
        Path(awkward_dir, "accident_feed.parquet").iterdir()
    )
    add_files_and_run_job(spark, job, tmp_path, [initial_file])
    delete_last_commit(tmp_path / "output")
    assert_matches_sql(
        add_files_and_run_job(spark, job, tmp_path, remaining_files).rows,
        FEED_JOBS[job],
        awkward_dir,
    )


@pytest.mark.parametrize("job", [feed.clean_reports, feed.audit_days])
def test_job_starts_with_empty_input_dir(spark, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    assert (
        job(feed.read_feed(spark, str(tmp_path / "inbox")), str(tmp_path / "output"))
        .catch_up()
        .rows.isEmpty()
    )


def test_feed_reads_single_file_with_glob_characters_in_name(
    spark, awkward_dir, tmp_path
):
    feed_file = shutil.copy(
        Path(awkward_dir, "accident_feed.parquet", "0.parquet"),
        tmp_path / "feed [a,b].parquet",
    )
    daily_audit_df = (
        feed.audit_days(feed.read_feed(spark, str(feed_file)), str(tmp_path / "output"))
        .catch_up()
        .rows
    )
    assert not daily_audit_df.isEmpty()


def test_cleaning_stream_reports_cumulative_metrics_after_replay_and_idle_run(
    spark, awkward_dir, tmp_path
):
    initial_file, *remaining_files = sorted(
        Path(awkward_dir, "accident_feed.parquet").iterdir()
    )
    add_files_and_run_job(spark, feed.clean_reports, tmp_path, [initial_file])
    delete_last_commit(tmp_path / "output")
    resumed_report, idle_report = (
        add_files_and_run_job(spark, feed.clean_reports, tmp_path, files).report
        for files in (remaining_files, [])
    )
    metric_exprs = {
        name: name for name in ("n_rows", "n_missing_label", "n_invalid", "n_valid")
    }
    metric_exprs["rows_removed"] = "n_rows - n_valid"
    sums_sql = ", ".join(f"sum({expr})" for expr in metric_exprs.values())
    (expected,) = fetch_sql_rows(
        f"SELECT {sums_sql} FROM ({streams_sql.QUALITY_PER_DAY})", awkward_dir
    )
    assert idle_report == {
        "n_new_batches": 0,
        "n_batches": 1 + len(remaining_files),
        **dict(zip(metric_exprs, expected)),
    }
    assert resumed_report | {"n_new_batches": 0} == idle_report


def test_append_only_table_ignores_uncommitted_batches(spark, table, tmp_path):
    batch_df = table("n bigint", [1, 2])
    AppendOnlyTable(spark, str(tmp_path), batch_df.schema).append(
        batch_df, 0, lambda: {"n_rows": 2}
    )
    batch_df.limit(1).write.parquet(str(tmp_path / "batch=1"))
    reopened_table = AppendOnlyTable(spark, str(tmp_path), batch_df.schema)
    assert (reopened_table.read().count(), reopened_table.counts()) == (
        2,
        {"n_batches": 1, "n_rows": 2},
    )
    reopened_table.append(batch_df, 1, lambda: {"n_rows": 2})
    assert (reopened_table.read().count(), reopened_table.counts()) == (
        4,
        {"n_batches": 2, "n_rows": 4},
    )


@pytest.mark.parametrize("job", [feed.audit_days, feed.deduplicate_reports])
def test_rejects_mismatched_table_and_checkpoint(spark, awkward_dir, tmp_path, job):
    files = [Path(awkward_dir, "accident_feed.parquet", "0.parquet")]
    for run in ("one", "other"):
        add_files_and_run_job(spark, job, tmp_path / run, files)
    mismatch_cases = [
        {"table": "one"},
        {"checkpoint": "one"},
        {"table": "one", "checkpoint": "other"},
    ]
    for case_id, source_runs in enumerate(mismatch_cases):
        for subdir, run in source_runs.items():
            shutil.copytree(
                tmp_path / run / "output" / subdir,
                tmp_path / str(case_id) / "output" / subdir,
            )
        with pytest.raises(CheckpointMismatchError):
            add_files_and_run_job(spark, job, tmp_path / str(case_id), files)


def test_hot_key_is_partially_deduplicated_before_single_state_store(spark, tmp_path):
    spark.range(30_000, numPartitions=4).selectExpr(
        "IF(id % 100 = 0, id, 7) AS id"
    ).write.parquet(f"{tmp_path}/in")
    job = build_append_job(
        deduplicate_stream(
            read_parquet_stream(spark, f"{tmp_path}/in", "id bigint"), "id"
        ),
        f"{tmp_path}/out",
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsTotal == job.read().count() == 301
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_csv_stream_loads_each_file_once_using_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def load_files():
        log_df = stream_csv_folder(spark, str(input_dir), str(output_dir))
        return [
            (Path(path).name, *counts) for path, *counts in to_sorted_tuples(log_df)
        ]

    assert load_files() == []
    (input_dir / "a.csv").write_text(
        "Accident_Severity,Number_of_Casualties\nFatal,2\n,3\n\nFatal,2\n"
    )
    assert load_files() == [("a.csv", 3, 2, 7)]
    delete_last_commit(output_dir)
    (input_dir / "b.csv").write_bytes(
        b"Year,Accident_Severity\r\n2020,Slight\r\nYear,Accident_Severity\r\n2020,\r\n"
    )
    (input_dir / "c.csv").write_text("Accident_Severity\n")
    assert load_files() == load_files() == [("a.csv", 3, 2, 7), ("b.csv", 2, 1, None)]


@pytest.mark.usefixtures("merges_write_deltas")
def test_report_merges_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    reports_df = read_table(spark, awkward_dir, "accident_feed")
    newer_df = reports_df.filter("month(reported_at) > 6")
    older_df = reports_df.filter("month(reported_at) <= 6")
    CurrentAccidents(spark, str(tmp_path)).merge_reports(newer_df)
    current_table = CurrentAccidents(spark, str(tmp_path))
    current_table.merge_records(read_table(spark, awkward_dir, "accidents"))
    for batch_df in (older_df, newer_df, older_df):
        current_table.merge_reports(batch_df)
    assert_matches_sql(current_table.read(), files_sql.CURRENT_ACCIDENTS, awkward_dir)


@pytest.mark.usefixtures("merges_write_deltas")
def test_merge_applies_each_batch_once_and_ignores_uncommitted_deltas(
    spark, table, tmp_path
):
    batch_df = table("key string, n bigint", [("a", 1), ("a", 1), ("b", 1)])
    MergedTable(spark, str(tmp_path), batch_df.schema, ["key"], summed).merge(
        batch_df, 0
    )
    batch_df.write.parquet(str(tmp_path / "000000000001-delta"))

    totals_table = MergedTable(spark, str(tmp_path), batch_df.schema, ["key"], summed)
    before_df = totals_table.read()
    for batch_id in (0, 1, 1, 2, 3):
        totals_table.merge(batch_df, batch_id)
    assert to_sorted_tuples(before_df) == [("a", 2), ("b", 1)]
    assert to_sorted_tuples(totals_table.read()) == [("a", 8), ("b", 4)]
    assert [Path(directory).name[-7:] for directory in totals_table.superseded()] == [
        "00-base",
        "1-delta",
        "2-delta",
    ]


@pytest.mark.usefixtures("merges_write_deltas")
def test_unchanged_base_rows_are_not_shuffled(spark, table, tmp_path, capsys, request):
    base_df = spark.range(1000).selectExpr("string(id) AS key", "1L AS n")
    totals_table = MergedTable(spark, str(tmp_path), base_df.schema, ["key"], summed)
    totals_table.merge(base_df)
    totals_table.merge(table("key string, n bigint", [("5", 1), (None, 1)]))
    totals_table.read().explain()
    unchanged_rows_plan = "".join(re.findall(r"(?m)^   :.*", capsys.readouterr().out))
    assert (
        "00-base" in "".join(totals_table.read().inputFiles())
        and "BroadcastHashJoin" in unchanged_rows_plan
    )
    assert not re.search(r"\bExchange|Aggregate", unchanged_rows_plan)

    expected = {None: 1, **{str(key): 1 + (key == 5) for key in range(1000)}}
    assert dict(totals_table.read().collect()) == expected
    request.getfixturevalue("nothing_is_small")
    assert dict(totals_table.read().collect()) == expected


def test_extract_is_merged_again_only_if_its_files_change(spark, awkward_dir, tmp_path):
    source_path = str(
        shutil.copytree(table_path(awkward_dir, "accidents"), tmp_path / "extract")
    )
    current_table = CurrentAccidents(spark, str(tmp_path / "current"))
    assert [
        current_table.merge_extract(source_path),
        current_table.merge_extract(source_path),
    ] == [True, False]
    spark.read.parquet(source_path).limit(1).write.mode("append").parquet(source_path)
    assert current_table.merge_extract(source_path)


def test_feed_batch_filters_are_pushed_down_to_scan(spark, awkward_dir, capsys):
    reports_df = read_table(spark, awkward_dir, "accident_feed")
    batches = split_by_report_time(reports_df, 3)
    assert sum(batch_df.count() for batch_df in batches) == reports_df.count()
    batches[1].explain("formatted")
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(reported_at.*LessThan\(reported_at",
        capsys.readouterr().out,
    )
