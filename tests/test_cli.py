"""Tests for CLI job discovery, option forwarding and writing results to the output directory."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from kerbstone import cli
from tests.comparing import load_report


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Prevent the CLI from reconfiguring the SparkSession shared by all tests."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_every_job_accepts_data_dir_and_is_documented(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    for name, job in cli.discover_jobs().items():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        assert name in help_text
        assert f"`{name}`" in readme


def test_report_is_saved_and_printed(spark, small_dir, tmp_path, capsys):
    assert (
        cli.main(["top_road_weather_groups", small_dir, str(tmp_path), "--k", "3"]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert "total_accidents" in capsys.readouterr().out


def test_job_writes_its_own_tables_and_report(spark, small_dir, tmp_path, capsys):
    assert cli.main(["clean_archive", small_dir, str(tmp_path), "--show", "0"]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "cleaned")).count()
        == load_report(tmp_path)["rows_after"]
    )
    assert capsys.readouterr().out == ""


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["null_profile", str(tmp_path), str(tmp_path)]) == 1
    assert "accidents.parquet" in capsys.readouterr().err
