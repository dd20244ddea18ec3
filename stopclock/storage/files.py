"""Directory and small JSON file utilities built on the session's Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Matches the string representation of Hadoop's FileStatus for an empty file.
_EMPTY_FILE_PATTERN = re.compile(
    r"/([^/]+); isDirectory=false; length=0; [^/]*?modification_time=(\d+)"
)


class ScratchFolder:
    """A temporary directory with a unique name. It never holds pre-existing data, so it is always safe to delete."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir}/{self.name}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists, otherwise raise ``FileNotFoundError`` with the given description."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")
    return path


def list_empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """List the name and modification time (epoch seconds) of each zero-byte file. Spark's scans skip these files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    # Fetch the listing as a single string, because per-file JVM calls would take minutes in a large directory.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        fs.listStatus(hadoop_path)
    )
    return [
        (name, int(modified_ms) // 1000)
        for name, modified_ms in _EMPTY_FILE_PATTERN.findall(listing)
    ]


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as a feature list, to a single JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON commit marker, or return ``None`` if it is missing or was truncated by a crash."""
    try:
        return read_json(spark, path)
    except json.JSONDecodeError:
        return None


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
