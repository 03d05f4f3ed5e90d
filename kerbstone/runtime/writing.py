"""Idempotent table writes, with metrics collected during the write."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count, struct

from kerbstone.runtime.files import list_names

# Output of a complete or partial write: data files, partition and staging directories, markers and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-.+|\w+=.*|_.+|\..+\.crc|\.spark-staging-.+"
)


class WriteResult(NamedTuple):
    """The written table, its row count, and the metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    figures: dict[str, Any]


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `path` holds only complete or partial Spark output.

    Raises:
        FileExistsError: If `path` contains other files, which an overwrite would delete.
    """
    unexpected_names = [
        name
        for name in list_names(rows.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which is not earlier output; choose another folder"
        )
    return rows.write.mode("overwrite")


def write_table(
    rows: DataFrame, path: str, figures: Mapping[str, Column] | None = None
) -> WriteResult:
    """Write Parquet, overwriting previous output, and return the written table with its metrics.

    `figures` maps metric names to aggregate expressions. They are observed in the job's final stage,
    where Spark counts each partition once even if tasks are retried.
    """
    figures = figures or {}
    observation = Observation()
    observed_df = rows.observe(
        observation, struct(count("*"), *figures.values()).alias("figures")
    )
    get_overwrite_writer(observed_df, path).parquet(path)
    n_rows, *metric_values = observation.get["figures"]
    return WriteResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        n_rows,
        dict(zip(figures, metric_values)),
    )
