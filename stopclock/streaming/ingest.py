"""Streaming jobs that ingest raw files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from stopclock.functions.clock import DEFAULT_TIMEZONE, utc_date
from stopclock.functions.measures import all_not_null
from stopclock.operators.cleaning import clean_pings
from stopclock.sources import dumps, realtime
from stopclock.storage.merged_table import UpsertTable
from stopclock.storage.tables import materialize, save_table
from stopclock.streaming.sinks import for_each_batch

_REPORT_KEYS = ("vehicle_id", "timestamp")


def ingest_dumps(
    arriving: DataFrame, output_dir: str, timezone: str = DEFAULT_TIMEZONE
) -> DataStreamWriter:
    """Append each incoming position dump to ``pings`` exactly once, and its invalid lines to ``rejected_records``.

    ``arriving`` is a stream from ``read_dump_stream``, or a stream of whole files. Each batch is written to its
    own partition in both tables, which is overwritten on replay.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        records = materialize(
            dumps.parse_dumps(dumps.select_dumps(batch_df)), "dump-records"
        )
        save_table(
            clean_pings(dumps.select_accepted_records(records), timezone),
            f"{output_dir}/pings/batch_no={batch_no}",
        )
        save_table(
            dumps.select_rejected_records(records),
            f"{output_dir}/rejected_records/batch_no={batch_no}",
        )

    return for_each_batch(arriving, output_dir, write_batch)


def read_ingest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return accepted and rejected counts, speed statistics and the time range per file read by ``ingest_dumps``."""
    pings = spark.read.parquet(f"{output_dir}/pings")
    records = pings.unionByName(
        spark.read.parquet(f"{output_dir}/rejected_records"), allowMissingColumns=True
    )
    return records.groupBy("file_name").agg(
        count_if(col("rejection").isNull()).alias("accepted_rows"),
        count("rejection").alias("rejected_rows"),
        count("speed").alias("known_speeds"),
        F.max("speed").alias("max_speed"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def collect_reports(
    snapshots: DataFrame, output_dir: str, timezone: str = DEFAULT_TIMEZONE
) -> DataStreamWriter:
    """Deduplicate reports from overlapping realtime snapshots by vehicle and timestamp, and count their occurrences.

    The record with the lowest snapshot id and entity index is kept. Duplicates are checked against the stored
    table, so they are detected however late they arrive. Malformed documents produce no reports.
    """

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        reports = clean_pings(
            realtime.extract_vehicle_reports(realtime.parse_documents(batch_df)),
            timezone,
        )
        updates_df = reports.filter(all_not_null(["vehicle_id", "datetime"])).select(
            *realtime.REPORT_COLUMNS,
            lit(1).cast("bigint").alias("times_seen"),
            utc_date(col("timestamp")).alias("report_date"),
        )
        _reports_table(output_dir).merge(
            batch_no, materialize(updates_df, "reports"), _deduplicate_reports
        )

    return for_each_batch(snapshots, output_dir, upsert_batch)


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated reports written by ``collect_reports``."""
    return _reports_table(output_dir).read(spark).drop("report_date")


def _reports_table(output_dir: str) -> UpsertTable:
    return UpsertTable(f"{output_dir}/reports", _REPORT_KEYS, "report_date")


def _deduplicate_reports(sightings: DataFrame) -> DataFrame:
    payload = struct(
        *(name for name in realtime.REPORT_COLUMNS if name not in _REPORT_KEYS)
    )
    return (
        sightings.groupBy(*_REPORT_KEYS, "report_date")
        .agg(
            F.sum("times_seen").alias("times_seen"),
            min_by(payload, struct("snapshot_id", "entity_index")).alias("first_copy"),
        )
        .select(*_REPORT_KEYS, "times_seen", "first_copy.*", "report_date")
    )
