"""Streaming file sources that watch a directory for new files. Any stream with the same schema can be used instead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stopclock.schemas import RAW_PING_SCHEMA, to_ddl
from stopclock.sources.dumps import scan_lines
from stopclock.sources.realtime import scan_snapshots


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream rows from incoming Parquet files using the given schema."""
    return (
        _create_stream_reader(spark, max_files_per_trigger)
        .schema(to_ddl(schema))
        .parquet(folder)
    )


def read_ping_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw pings from incoming Parquet files."""
    return read_table_stream(spark, folder, RAW_PING_SCHEMA, max_files_per_trigger)


def read_dump_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from incoming position dumps. A file is never split across batches."""
    return scan_lines(_create_stream_reader(spark, max_files_per_trigger), folder)


def read_snapshot_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one snapshot per incoming JSON file."""
    return scan_snapshots(_create_stream_reader(spark, max_files_per_trigger), folder)


def _create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )
