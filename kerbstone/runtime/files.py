"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file.

    Raises:
        FileNotFoundError: If the file does not exist.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file, returning None if it is missing or malformed (e.g. after a partial write)."""
    try:
        return json.loads(read_bytes(spark, path))
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if `folder` exists and is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; choose a new folder")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
