"""Tests for scratch storage, JSON I/O, session configuration and concurrent actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from kerbstone.runtime.files import read_json, write_json
from kerbstone.runtime.scratch import CHECKPOINT_DIR_KEY, new_scratch_path
from kerbstone.runtime.session import run_concurrently, configured
from kerbstone.runtime.snapshots import snapshot


def test_snapshots_use_configured_checkpoint_dir(spark):
    files = snapshot(spark.range(5)).rows.inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    write_json(spark, str(tmp_path / "whole.json"), {"name": "Åby"})
    (tmp_path / "cut.json").write_text('{"name": "')
    assert read_json(spark, str(tmp_path / "whole.json")) == {"name": "Åby"}
    assert read_json(spark, str(tmp_path / "cut.json")) is None
    assert read_json(spark, str(tmp_path / "absent.json")) is None


def test_session_config_is_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "kerbstone.unset": "1"}
    with pytest.raises(ZeroDivisionError), configured(spark, settings):
        assert {name: spark.conf.get(name) for name in settings} == settings
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
