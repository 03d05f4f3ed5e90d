"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_HEAVY_ROWS_PER_TASK = 1_000_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a Spark session for the CLI. Master, memory and shuffle partitions are left to spark-submit.

    These settings do not affect results, so the library can be used with any other session.
    """
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression triples the time to build plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # HotSpot does not JIT-compile larger methods, which codegen would otherwise produce for very wide tables.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    return (
        SparkSession.builder.appName("kerbstone")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_compute_partition_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the partition count for compute-intensive rows, with at least one partition per core.

    Adaptive query execution would otherwise coalesce them into a single task based on data size.
    """
    return max(spark.sparkContext.defaultParallelism, n_rows // _HEAVY_ROWS_PER_TASK)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
