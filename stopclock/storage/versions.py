"""Append-only storage: versioned directories and tables built from numbered batches.

Each write ends with its own commit marker, ``done/<number>.json``. Readers see the previous state until the marker
is fully written, so commits are atomic: a crash at any point leaves either the old state or the new one.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopclock.storage.files import read_marker, write_json
from stopclock.storage.tables import save_table


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in a directory, or ``None`` if there is none."""
    num_versions = _count_markers(spark, folder)
    return (
        f"{folder}/{read_marker(spark, _marker_path(folder, num_versions - 1))['name']}"
        if num_versions
        else None
    )


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique path to write to, and commit it as the latest version if the block exits without an error."""
    name = f"version-{uuid.uuid4().hex}"
    yield f"{folder}/{name}"
    write_json(
        spark, _marker_path(folder, _count_markers(spark, folder)), {"name": name}
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table to which a single writer adds batches 0, 1, 2, ... without modifying earlier files.

    Each batch is written as its own *run*, and every ``fan_in`` runs of equal length are compacted into a longer one,
    so the number of runs a reader opens is logarithmic in the number of batches. Runs are retained after compaction,
    which allows reading the table as of any batch.

    Attributes:
        compact: Transforms rows into a run, for example by aggregating or sorting them.
    """

    folder: str
    compact: Callable[[DataFrame], DataFrame] = lambda df: df
    partition_columns: Sequence[str] = ()
    fan_in: int = 16

    def size(self, spark: SparkSession) -> int:
        """Return the number of committed batches."""
        return _count_markers(spark, self.folder)

    def name_of(self, spark: SparkSession, batch_no: int) -> str | None:
        """Return the name that a committed batch was appended with, if any."""
        return (read_marker(spark, _marker_path(self.folder, batch_no)) or {}).get(
            "name"
        )

    def append(self, batch_no: int, df: DataFrame, name: str | None = None) -> None:
        """Write the next batch, or retry the last one after a failure."""
        spark = df.sparkSession
        stop = batch_no + 1
        run_df = self.compact(df)
        save_table(run_df, self._path(batch_no, stop), *self.partition_columns)
        length = 1
        while stop % (length * self.fan_in) == 0:
            start = stop - length * self.fan_in
            merged_df = self._scan(
                spark,
                run_df.schema,
                [(first, first + length) for first in range(start, stop, length)],
            )
            save_table(
                self.compact(merged_df),
                self._path(start, stop),
                *self.partition_columns,
            )
            length *= self.fan_in
        write_json(
            spark,
            _marker_path(self.folder, batch_no),
            {"name": name, "schema": run_df.schema.jsonValue()},
        )

    def read(self, spark: SparkSession, num_batches: int | None = None) -> DataFrame:
        """Read all committed batches, or the first ``num_batches``. Raises ``FileNotFoundError`` if there are none."""
        stop = self.size(spark) if num_batches is None else num_batches
        if (marker := read_marker(spark, _marker_path(self.folder, stop - 1))) is None:
            raise FileNotFoundError(f"No complete batch in {self.folder}")
        runs, length = [], 1
        while stop:
            while stop % (length * self.fan_in):
                runs.append((stop - length, stop))
                stop -= length
            length *= self.fan_in
        return self._scan(spark, StructType.fromJson(marker["schema"]), runs)

    def _scan(
        self, spark: SparkSession, schema: StructType, runs: Sequence[tuple[int, int]]
    ) -> DataFrame:
        reader = spark.read.schema(schema).option("basePath", f"{self.folder}/runs")
        return reader.parquet(*(self._path(*run) for run in runs)).select(*schema.names)

    def _path(self, start: int, stop: int) -> str:
        return f"{self.folder}/runs/batches={start}to{stop - 1}"


def _marker_path(folder: str, commit_no: int) -> str:
    return f"{folder}/done/{commit_no}.json"


def _count_markers(spark: SparkSession, folder: str) -> int:
    """Count commit markers. They are numbered consecutively, so a binary search avoids listing the directory."""

    def is_missing(commit_no: int) -> bool:
        return read_marker(spark, _marker_path(folder, commit_no)) is None

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_missing
    )
