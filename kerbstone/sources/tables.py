"""Access tables stored in a data directory as `<name>.parquet`, either a file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or below `path` is added, removed or rewritten.

    Only names, sizes and modification times are read, not contents.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"
