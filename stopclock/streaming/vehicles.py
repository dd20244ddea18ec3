"""Streaming queries that track each vehicle's latest position and its tracking sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from stopclock.frames import join_lookup
from stopclock.functions.measures import all_not_null, null_as_false
from stopclock.operators.ordered import preceding_rows_window
from stopclock.storage.merged_table import DEFAULT_BUCKETS, UpsertTable, hash_bucket
from stopclock.storage.tables import DENSE_CODEC, materialize
from stopclock.streaming.sinks import (
    deduplicate_across_batches,
    for_each_batch,
    upsert_into,
)

SESSION_GAP_SECONDS = 600

_LATEST_COLUMNS = (
    "id",
    "timestamp",
    "datetime",
    "trip_id",
    "route_id",
    "stop_id",
    "current_status",
    "latitude",
    "longitude",
    "speed",
)
_VEHICLE_DAY_KEYS = ("vehicle_id", "report_date")
_SESSION_BOUND_COLUMNS = ("start_timestamp", "end_timestamp")
_MAX_PIECES_IN_ORDER = 50_000


def track_latest_reports(
    pings: DataFrame, output_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Upsert each vehicle's latest cleaned ping, ordering by epoch time to avoid ambiguity when DST ends."""
    latest_df = (
        pings.filter(all_not_null(["vehicle_id", "datetime"]))
        .groupBy("vehicle_id")
        .agg(max_by(struct(*_LATEST_COLUMNS), struct("timestamp", "id")).alias("ping"))
        .select("vehicle_id", "ping.*", hash_bucket("vehicle_id", buckets))
    )
    return upsert_into(latest_df, output_dir, _get_vehicles_table(output_dir))


def read_latest_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest ping per vehicle, as stored by ``track_latest_reports``."""
    return _get_vehicles_table(output_dir).read(spark).drop("bucket")


def track_sessions(pings: DataFrame, output_dir: str) -> DataStreamWriter:
    """Sessionize each vehicle's cleaned pings, ending a session after more than ten minutes of inactivity.

    A late ping may merge two old sessions, but Spark's session windows evict their state once the watermark passes.
    Sessions are stored in a table instead, as one partial session ("piece") per UTC day and trip. A micro-batch
    then rewrites only the affected date partitions, and row size does not grow with session length.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pieces = (
            deduplicate_across_batches(batch_df, batch_id, output_dir)
            .groupBy(
                *_VEHICLE_DAY_KEYS,
                "trip_id",
                floor(col("timestamp") / SESSION_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min("timestamp").alias("start_timestamp"),
                F.max("timestamp").alias("end_timestamp"),
                count("*").alias("ping_count"),
            )
        )
        pieces = materialize(pieces.drop("slot"), "pieces", codec=DENSE_CODEC)
        _get_sessions_table(output_dir).rewrite(
            batch_id, pieces, _merge_sessions_within_days
        )

    valid_pings = pings.filter(all_not_null(["vehicle_id", "datetime"])).select(
        "id", "timestamp", "vehicle_id", "trip_id"
    )
    return for_each_batch(valid_pings, output_dir, process_batch)


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sessions stored by ``track_sessions``, merged across midnight and including open sessions."""
    return (
        _assign_session_bounds(
            _get_sessions_table(output_dir).read(spark), ["vehicle_id"]
        )
        .groupBy("vehicle_id", *_SESSION_BOUND_COLUMNS)
        .agg(
            F.sum("ping_count").alias("ping_count"),
            count_distinct("trip_id").alias("trip_count"),
        )
    )


def _merge_sessions_within_days(pieces: DataFrame) -> DataFrame:
    bounded_df = _assign_session_bounds(pieces, _VEHICLE_DAY_KEYS)
    merged_df = bounded_df.groupBy(
        *_VEHICLE_DAY_KEYS, "trip_id", *_SESSION_BOUND_COLUMNS
    ).agg(F.sum("ping_count").alias("ping_count"))
    return merged_df.hint("rebalance", "report_date")


def _assign_session_bounds(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set each partial session's start and end timestamps to those of its full session.

    A vehicle normally has few rows, which a single shuffle can sort. A skewed key, such as a placeholder id, may
    have too many for one task. In that case, rows are pre-aggregated into time slots as long as the session gap.
    Rows that start in the same slot share a session, so only the slots need sorting: at most 144 per day.
    """
    if (
        pieces.groupBy(*keys)
        .count()
        .filter(col("count") > _MAX_PIECES_IN_ORDER)
        .isEmpty()
    ):
        return _assign_bounds_with_window(pieces, keys)
    start, end = (col(name) for name in _SESSION_BOUND_COLUMNS)
    pieces = pieces.withColumn("slot", floor(start / SESSION_GAP_SECONDS))
    slots_df = pieces.groupBy(*keys, "slot").agg(
        F.min(start).alias("start_timestamp"), F.max(end).alias("end_timestamp")
    )
    return join_lookup(
        pieces.drop(*_SESSION_BOUND_COLUMNS),
        _assign_bounds_with_window(slots_df, keys),
        [*keys, "slot"],
    )


def _assign_bounds_with_window(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    start, end = (col(name) for name in _SESSION_BOUND_COLUMNS)
    is_same_session = null_as_false(
        start - F.max(end).over(preceding_rows_window(keys, "start_timestamp"))
        <= SESSION_GAP_SECONDS
    )
    return (
        spans.withColumn("opening", when(~is_same_session, start))
        .withColumn(
            "start_timestamp",
            F.max("opening").over(Window.partitionBy(*keys).orderBy(start)),
        )
        .withColumn("end_timestamp", F.max(end).over(Window.partitionBy(*keys, start)))
        .drop("opening")
    )


def _get_vehicles_table(output_dir: str) -> UpsertTable:
    return UpsertTable(f"{output_dir}/vehicles", ["vehicle_id"], "bucket")


def _get_sessions_table(output_dir: str) -> UpsertTable:
    return UpsertTable(f"{output_dir}/sessions", _VEHICLE_DAY_KEYS, "report_date")
