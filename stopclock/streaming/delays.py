"""Streaming jobs that incrementally update delay metrics. Late pings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from stopclock.functions.measures import is_on_time, percentage
from stopclock.operators.delays import TRIP_START_COLUMNS
from stopclock.operators.matching import TIME_ONLY_RULES, Schedule
from stopclock.operators.service_days import TripVisitIndex
from stopclock.schemas import MEASUREMENT_COLUMNS
from stopclock.storage.merged_table import UpsertTable
from stopclock.storage.tables import materialize
from stopclock.storage.versions import BatchLog
from stopclock.streaming.sinks import deduplicate_across_batches, for_each_batch

WINDOW_SECONDS = 900

_WINDOW_KEYS = ("route_id", "window_start")


def track_trip_delays(
    pings: DataFrame, timetable: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Incrementally update each trip's relative delay metrics from a stream of clean pings.

    A late ping can change its trip's start times, which shifts every earlier delay by the same amount. Each
    batch therefore appends only per-trip partial aggregates of actual minus scheduled time, and the start
    offset is subtracted at read time. Each micro-batch is matched as a regular batch job, which splits hot keys.
    """
    schedule = Schedule.of(timetable, TIME_ONLY_RULES).stored()

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df = materialize(batch_df, "batch")
        time_diff = col("actual_time_seconds") - col("arrival_time_seconds")
        matched_df = schedule.around(batch_df).match(batch_df)
        partial_aggregates = matched_df.select(
            "trip_id",
            lit(1).alias("observations"),
            time_diff.isNotNull().cast("int").alias("known_delays"),
            col("arrival_time_seconds").alias("trip_start_scheduled_seconds"),
            col("actual_time_seconds").alias("trip_start_actual_seconds"),
            *(time_diff.alias(f"difference_{name}") for name in ("sum", "min", "max")),
        )
        _trip_batch_log(output_dir).append(batch_no, partial_aggregates)

    pings_with_trip = pings.filter(col("trip_id").isNotNull())
    return for_each_batch(
        pings_with_trip.select("trip_id", "stop_id", "actual_time_seconds"),
        output_dir,
        process_batch,
    )


def read_trip_delays(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics written by ``track_trip_delays``, one row per trip."""
    start_offset = col("trip_start_actual_seconds") - col(
        "trip_start_scheduled_seconds"
    )
    time_diff_stats = {
        "avg": try_divide("difference_sum", "known_delays"),
        "min": col("difference_min"),
        "max": col("difference_max"),
    }
    return _merge_trip_aggregates(_trip_batch_log(output_dir).read(spark)).select(
        "trip_id",
        "observations",
        "known_delays",
        *TRIP_START_COLUMNS,
        *(
            ((value - start_offset) / 60).alias(f"{name}_delay_minutes")
            for name, value in time_diff_stats.items()
        ),
    )


def track_route_windows(
    pings: DataFrame, timetable: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Incrementally aggregate service-day delays by route and 15-minute event-time window, deduplicating by id."""
    visit_index = TripVisitIndex.of(timetable).stored()

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df = materialize(batch_df, "batch")
        delay = col("delay_seconds")
        delays_df = (
            visit_index.around(batch_df)
            .match(batch_df)
            .select("id", "timestamp", "route_id", delay)
        )
        updates_df = deduplicate_across_batches(delays_df, batch_no, output_dir).select(
            "route_id",
            (col("timestamp") - col("timestamp") % WINDOW_SECONDS).alias(
                "window_start"
            ),
            "report_date",
            lit(1).alias("observations"),
            delay.alias("delay_sum"),
            delay.alias("delay_max"),
            is_on_time(delay).cast("int").alias("on_time"),
        )
        _windows_table(output_dir).merge(
            batch_no,
            materialize(_merge_window_aggregates(updates_df), "windows"),
            _merge_window_aggregates,
        )

    pings_with_route = pings.filter(col("route_id").isNotNull())
    return for_each_batch(
        pings_with_route.drop(*MEASUREMENT_COLUMNS, "vehicle_label"),
        output_dir,
        process_batch,
    )


def read_route_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the window metrics written by ``track_route_windows``. ``window_start`` is in UTC epoch seconds."""
    observations = col("observations")
    return (
        _windows_table(output_dir)
        .read(spark)
        .select(
            *_WINDOW_KEYS,
            observations,
            (col("delay_sum") / observations / 60).alias("avg_delay_minutes"),
            (col("delay_max") / 60).alias("max_delay_minutes"),
            percentage(col("on_time"), observations).alias("on_time_percentage"),
        )
    )


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_WINDOW_KEYS, "report_date").agg(
        *(F.sum(name).alias(name) for name in ("observations", "delay_sum", "on_time")),
        F.max("delay_max").alias("delay_max"),
    )


def _merge_trip_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("trip_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("observations", "known_delays", "difference_sum")
        ),
        *(F.min(name).alias(name) for name in (*TRIP_START_COLUMNS, "difference_min")),
        F.max("difference_max").alias("difference_max"),
    )


def _trip_batch_log(output_dir: str) -> BatchLog:
    return BatchLog(f"{output_dir}/trips", _merge_trip_aggregates)


def _windows_table(output_dir: str) -> UpsertTable:
    return UpsertTable(f"{output_dir}/windows", _WINDOW_KEYS, "report_date")
