"""Read a directory of text files as a DataFrame of lines. Large files are split across tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from kerbstone.functions.columns import quoted
from kerbstone.operators.encoding import INDEX_SUFFIX, fit_dictionary
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.snapshots import snapshot_small_table, snapshot


def scan_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read UTF-8 files with LF or CRLF line endings as (file_path, split_start, raw_line) rows.

    `split_start` is the byte offset of the input split that the line was read from.
    """
    return reader.text(input_dir, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        expr(
            "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS raw_line"
        ),
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as (file_path, header). `lines` must still be in scan order."""
    return (
        lines.filter("split_start = 0")
        .withColumn("serial", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by("raw_line", "serial").alias("header"))
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in a directory as (line_id, file_id, line_no, file_path, raw_line) rows."""
    return add_line_numbers(scan_lines(spark.read, input_dir))


def add_line_numbers(
    lines: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Apply `transform` to a raw scan, materialise the result, and add line_id, file_id and line_no.

    `transform` must preserve every row and its position. Files are numbered from 1 in path order, and lines
    from 1 within each file; line_id increases with both. Lines are numbered without being shuffled.
    """
    position_cols = {
        "task_no": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    scanned_df = snapshot(transform(lines.withColumns(position_cols))).rows
    splits = snapshot_small_table(
        scanned_df.groupBy("task_no", "file_path", "split_start").agg(
            F.min("serial").alias("first"), F.max("serial").alias("last")
        )
    ).rows
    last_line_no = F.sum(expr("last - first + 1")).over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    # Each task reads only a few splits, so match on task number and serial range to avoid broadcasting file paths.
    split_offsets = (
        fit_dictionary(splits, ["file_path"])
        .encode(splits, "bigint")
        .select(
            "task_no",
            "first",
            "last",
            (col("file_path" + INDEX_SUFFIX) + 1).alias("file_id"),
            (last_line_no - col("last")).alias("shift"),
        )
    )
    return (
        lookup_join(
            scanned_df, snapshot_small_table(split_offsets), ["task_no"], "inner"
        )
        .filter("serial BETWEEN first AND last")
        .selectExpr(
            "shiftleft(file_id, 32) + serial + shift AS line_id",
            "file_id",
            "CAST(serial + shift AS int) AS line_no",
            *map(quoted, scanned_df.drop("split_start", *position_cols).columns),
        )
    )
