"""Read a feed folder, which contains one transit network's timetable, pings, snapshots and requests."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from stopclock.frames import fill_cores
from stopclock.functions.clock import DEFAULT_TIMEZONE
from stopclock.operators.cleaning import clean_pings, prepare_timetable
from stopclock.operators.sampling import take_sample
from stopclock.schemas import GTFS_SCHEMAS, RAW_PING_SCHEMA, REQUEST_SCHEMA
from stopclock.sources import dumps
from stopclock.sources.csv_tables import read_csv
from stopclock.sources.realtime import read_snapshots
from stopclock.storage.files import exists, require_path
from stopclock.storage.tables import materialize

_ARCHIVE_NAMES = {"calendar": "service_calendar"}


@dataclass(frozen=True)
class Feed:
    """The input data of a job. Every job also accepts a plain folder path in place of a ``Feed``.

    Each input is read from the Parquet table ``<folder>/<name>.parquet`` if it exists, and otherwise from
    the raw files published by the agency: ``stop_times.txt`` and the other GTFS files,
    ``vehicle_positions*.csv``, ``*.json`` and ``arrival_requests.csv``.

    Attributes:
        folder: A path on any file system that Spark can access.
        timezone: The time zone of the timetable's local times.
        positions_file: Read only this dump instead of all pings.
        timetable_file: Read this CSV file instead of the folder's default timetable.
        sample_size: Use a deterministic sample of this many pings, for quick exploration. Delays and frequencies
            depend on which pings are present, so they differ from those of the full feed.
        multiline: Allow line breaks in quoted GTFS fields. Each file is then read by a single task.
    """

    folder: str
    timezone: str = DEFAULT_TIMEZONE
    positions_file: str | None = None
    timetable_file: str | None = None
    sample_size: int | None = None
    multiline: bool = False

    @classmethod
    def of(cls, feed: FeedLike) -> Feed:
        """Return a ``Feed`` unchanged, or create one with default settings from a folder path."""
        return feed if isinstance(feed, cls) else cls(os.fspath(feed))

    def pings(self, spark: SparkSession) -> DataFrame:
        """Return typed pings with their local wall-clock time."""
        return clean_pings(self.raw_pings(spark), self.timezone)

    def timetable(self, spark: SparkSession) -> DataFrame:
        """Return the scheduled stop visits with their times in seconds."""
        return prepare_timetable(self.raw_timetable(spark))

    def raw_pings(self, spark: SparkSession) -> DataFrame:
        """Read the raw pings. Raises ``FileNotFoundError`` if the folder has none."""
        pings = (
            None if self.positions_file else self._archived(spark, "vehicle_positions")
        )
        if pings is None:
            pings = dumps.select_accepted_records(self.dump_records(spark)).select(
                *RAW_PING_SCHEMA, "extra_columns"
            )
        return (
            take_sample(pings, self.sample_size).drop("sample_rank")
            if self.sample_size
            else pings
        )

    def raw_timetable(self, spark: SparkSession) -> DataFrame:
        """Read the raw ``stop_times`` table, with a ``line_no`` column that preserves file order."""
        stop_times = self.gtfs_table(spark, "stop_times")
        if "line_no" in stop_times.columns:
            return stop_times
        # Materialize so that every branch of a query plan sees the same generated ids.
        return materialize(
            stop_times.select(monotonically_increasing_id().alias("line_no"), "*"),
            "stop-times",
        )

    def dump_records(self, spark: SparkSession) -> DataFrame:
        """Read and parse the position dumps. Raises ``FileNotFoundError`` if there are none."""
        files = self._archived(spark, "position_files")
        if files is None:
            raw_df = dumps.scan_lines(
                spark.read,
                require_path(spark, self.folder, "Feed folder"),
                self.positions_file,
            )
        else:
            raw_df = dumps.select_dumps(files, self.positions_file)
        if raw_df.isEmpty() and (files is not None or not raw_df.inputFiles()):
            raise FileNotFoundError(
                f"No position dump {self.positions_file or dumps.DUMP_PATTERN} in {self.folder}"
            )
        return materialize(
            dumps.parse_dumps(raw_df if files is None else fill_cores(raw_df)),
            "dump-records",
        )

    def gtfs_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a static GTFS table, such as ``stops``. Raises ``FileNotFoundError`` if it is missing."""
        override_file = self.timetable_file if name == "stop_times" else None
        archived_df = (
            None
            if override_file
            else self._archived(spark, _ARCHIVE_NAMES.get(name, name))
        )
        if archived_df is not None:
            return archived_df
        path = require_path(
            spark,
            f"{self.folder}/{override_file or name + '.txt'}",
            f"GTFS table {name}",
        )
        return read_csv(spark, path, GTFS_SCHEMAS[name], self.multiline)

    def gtfs_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the folder's static GTFS tables, keyed by name. Missing tables are skipped."""
        tables = {}
        for name in GTFS_SCHEMAS:
            try:
                tables[name] = self.gtfs_table(spark, name)
            except FileNotFoundError:
                continue
        return tables

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """Read the saved realtime responses, one JSON document per row."""
        archived_df = self._archived(spark, "realtime_snapshots")
        if archived_df is not None:
            return archived_df
        return read_snapshots(spark, require_path(spark, self.folder, "Feed folder"))

    def requests(self, spark: SparkSession) -> DataFrame:
        """Read riders' arrival requests for routes and stops."""
        archived_df = self._archived(spark, "arrival_requests")
        if archived_df is not None:
            return archived_df
        return read_csv(
            spark,
            require_path(spark, f"{self.folder}/arrival_requests.csv", "Requests"),
            REQUEST_SCHEMA,
        )

    def _archived(self, spark: SparkSession, name: str) -> DataFrame | None:
        path = f"{self.folder}/{name}.parquet"
        return spark.read.parquet(path) if exists(spark, path) else None


FeedLike = Feed | str | os.PathLike
