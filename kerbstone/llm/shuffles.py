"""Eager shuffle file cleanup to free disk space."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from kerbstone.runtime.session import configured


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup for steps that materialize their output and no longer need the files."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
