"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import threading
import uuid
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from kerbstone.runtime.files import make_temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: dict[str, str] = {}
_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors and deleted when the application exits."""
    with _lock:
        checkpoint_dir = _get_checkpoint_folder(spark)
        if checkpoint_dir not in _scratch_folders:
            _scratch_folders[checkpoint_dir] = make_temporary_folder(
                spark, checkpoint_dir, "kerbstone-"
            )
        return f"{_scratch_folders[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex[:12]}"


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the SparkFiles root directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(SparkFiles.getRootDirectory()).as_uri()
