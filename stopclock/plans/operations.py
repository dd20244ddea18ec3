"""Jobs that report and forecast operational performance by service day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock.models.attribution import attribute_delays
from stopclock.models.forecasts import forecast_delays, forecast_travel_times
from stopclock.operators import coverage, events, service_reports
from stopclock.operators.routing import MORNING_START_SECONDS, find_earliest_arrivals
from stopclock.operators.service_days import (
    RUN_KEYS,
    TripVisitIndex,
    add_run_relative_delay,
    match_service_days,
    compute_relative_service_day_delays,
)
from stopclock.operators.transfers import summarize_transfers
from stopclock.plans.ingest import realtime_reports
from stopclock.plans.inputs import (
    DEFAULT_CUTOFF_DATE,
    load_pings_and_timetable,
    load_prepared_timetable,
    service_day_delays,
)
from stopclock.sources.feed import Feed, FeedLike
from stopclock.storage.tables import new_scratch_path, overwrite_partitions, save_table

_RUN_DELAY_COLUMNS = (*RUN_KEYS, "route_id", "delay_seconds")
_STOP_TIME_COLUMNS = ("stop_id", "observed_seconds", "arrival_time_seconds")


def service_day_delay(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Match each ping to one scheduled visit and compute its service-day delay, handling overnight and loop trips."""
    return compute_relative_service_day_delays(*load_pings_and_timetable(spark, feed))


def realtime_trip_delay(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute ``service_day_delay`` for the vehicle reports in realtime snapshots, without deduplicating them."""
    visit_index = TripVisitIndex.of(load_prepared_timetable(spark, feed))
    return add_run_relative_delay(
        visit_index.match(
            realtime_reports(spark, feed), ("snapshot_id", "entity_index")
        )
    )


def daily_route_punctuality(
    spark: SparkSession,
    feed: FeedLike,
    service_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write punctuality per route and service day to the date-partitioned ``punctuality`` table.

    If ``service_date`` is given, only that partition is computed and overwritten. Returns the full table.
    """
    path = f"{output_dir or new_scratch_path(spark, 'daily')}/punctuality"
    pings, timetable = load_pings_and_timetable(spark, feed)
    if service_date:
        pings = pings.filter(
            col("start_date").isin(
                f"{service_date:%Y%m%d}", f"{service_date - timedelta(1):%Y%m%d}"
            )
        )
    daily_df = service_reports.summarize_daily_punctuality(
        match_service_days(pings, timetable, *_RUN_DELAY_COLUMNS)
    )
    if service_date:
        partition_df = daily_df.filter(col("service_date") == service_date).drop(
            "service_date"
        )
        save_table(partition_df, f"{path}/service_date={service_date}")
    else:
        overwrite_partitions(daily_df, path, "service_date")
    return spark.read.schema(daily_df.schema).parquet(path).select(*daily_df.columns)


def stop_events(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Return one observed arrival and dwell time per stop visit and service day."""
    columns = (
        *_RUN_DELAY_COLUMNS,
        *_STOP_TIME_COLUMNS,
        "stop_sequence",
        "vehicle_id",
        "current_status",
    )
    return events.build_stop_events(service_day_delays(spark, feed, *columns))


def segment_travel_times(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compare observed and scheduled travel times between stops to show where delay accumulates."""
    return events.summarize_segments(events.build_segments(stop_events(spark, feed)))


def headway_regularity(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Summarize headways per route and stop, and the wait time caused by irregular headways."""
    return events.summarize_headways(
        stop_events(spark, feed), Feed.of(feed).gtfs_table(spark, "trips")
    )


def transfer_reliability(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Summarize transfers between routes that are missed due to delays, and the resulting wait times."""
    return summarize_transfers(
        stop_events(spark, feed), Feed.of(feed).gtfs_table(spark, "trips")
    )


def service_coverage(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute the fraction of scheduled trips observed in the position feed, per route and service day."""
    feed = Feed.of(feed)
    trips, calendar, routes = (
        feed.gtfs_table(spark, name) for name in ("trips", "calendar", "routes")
    )
    return coverage.compute_trip_coverage(
        feed.raw_pings(spark), trips, calendar, routes
    )


def downstream_arrivals(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Propagate each run's last known delay to the downstream stops that it has not yet reported."""
    delays = service_day_delays(
        spark, feed, *_RUN_DELAY_COLUMNS, "observed_seconds", "stop_sequence"
    )
    return service_reports.propagate_delays(delays, Feed.of(feed).timetable(spark))


def arrival_forecast_accuracy(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Backtest the delay propagation of ``downstream_arrivals`` against observed stops, by forecast horizon."""
    return events.compute_propagation_errors(
        stop_events(spark, feed), Feed.of(feed).timetable(spark)
    )


def knock_on_delay(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compare each vehicle's delay at the end of one trip and the start of the next to find insufficient layovers."""
    return events.compute_turnarounds(
        stop_events(spark, feed), Feed.of(feed).timetable(spark)
    )


def stop_delay_map(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Aggregate delay by stop across all routes, with stop names and coordinates for a network map."""
    delays = service_day_delays(spark, feed, "stop_id", "route_id", "delay_seconds")
    return service_reports.summarize_delay_by_stop(
        delays, Feed.of(feed).gtfs_table(spark, "stops")
    )


def delay_attribution(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Decompose delay into route, stop and hour effects, so that stop effects are not confounded by route or hour."""
    return attribute_delays(
        add_run_relative_delay(
            service_day_delays(spark, feed, *_RUN_DELAY_COLUMNS, *_STOP_TIME_COLUMNS)
        )
    )


def delay_model_next_day(
    spark: SparkSession, feed: FeedLike, first_day: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Forecast delays from ``first_day`` onward, using only earlier service days and the timetable."""
    delays = service_day_delays(
        spark, feed, *RUN_KEYS, "line_no", "arrival_time_seconds", "delay_seconds"
    )
    return forecast_delays(delays, Feed.of(feed).timetable(spark), first_day)


def segment_time_model(
    spark: SparkSession, feed: FeedLike, first_day: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Fit a model of travel times between stops and predict them for service days from ``first_day`` onward."""
    return forecast_travel_times(
        events.build_segments(stop_events(spark, feed)), first_day
    )


def earliest_arrival(
    spark: SparkSession,
    feed: FeedLike,
    stop_id: str | None = None,
    start_seconds: int = MORNING_START_SECONDS,
) -> DataFrame:
    """Compute the scheduled travel time from ``stop_id`` (the busiest stop by default) to every reachable stop."""
    return find_earliest_arrivals(
        load_prepared_timetable(spark, feed), stop_id, start_seconds
    )
