"""Stop events (a vehicle observed stopped at a stop) and the metrics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
)

from stopclock.frames import join_lookup
from stopclock.functions.counted import SecondsHistogram
from stopclock.functions.measures import all_not_null, is_on_time, percentage
from stopclock.operators.ordered import add_preceding_max
from stopclock.operators.service_days import RUN_KEYS

MAX_STOPS_AHEAD = 20


def build_stop_events(delays: DataFrame) -> DataFrame:
    """Aggregate ``STOPPED_AT`` pings into one event per run and stop sequence, with its first ping and dwell time."""
    passthrough_columns = ("route_id", "vehicle_id", "stop_id", "arrival_time_seconds")
    arrived_seconds = col("first_ping.observed_seconds")
    return (
        delays.filter(
            (col("current_status") == "STOPPED_AT")
            & all_not_null(["stop_id", "stop_sequence"])
        )
        .groupBy(*RUN_KEYS, "stop_sequence")
        .agg(
            F.min(
                struct("observed_seconds", "id", *passthrough_columns, "delay_seconds")
            ).alias("first_ping"),
            F.max("observed_seconds").alias("last_seen"),
            count("*").alias("ping_count"),
        )
        .select(
            *RUN_KEYS,
            "stop_sequence",
            *(f"first_ping.{name}" for name in passthrough_columns),
            arrived_seconds.alias("arrived_seconds"),
            "first_ping.delay_seconds",
            (col("last_seen") - arrived_seconds).alias("dwell_seconds"),
            "ping_count",
        )
    )


def build_segments(events: DataFrame) -> DataFrame:
    """Return one segment per pair of consecutive stop events in a run, with the earlier event's columns.

    A run has at most one event per stop of its trip regardless of ping count, which bounds the window size.
    """
    run_window = Window.partitionBy(*RUN_KEYS).orderBy("stop_sequence")
    segments = events.withColumns(
        {
            "to_stop_id": lead("stop_id").over(run_window),
            "scheduled_seconds": lead("arrival_time_seconds").over(run_window)
            - col("arrival_time_seconds"),
            "travel_seconds": lead("arrived_seconds").over(run_window)
            - col("arrived_seconds"),
        }
    )
    renames = {"stop_id": "from_stop_id", "stop_sequence": "from_sequence"}
    return segments.filter(col("travel_seconds") > 0).withColumnsRenamed(renames)


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Aggregate observed and scheduled travel times, and total seconds lost, per ordered pair of stops."""
    segment_keys = ["from_stop_id", "to_stop_id"]
    histogram = SecondsHistogram("travel_seconds")
    return (
        segments.groupBy(*segment_keys, "travel_seconds")
        .agg(
            count("*").alias("count"), F.sum("scheduled_seconds").alias("scheduled_sum")
        )
        .groupBy(*segment_keys)
        .agg(
            histogram.count().alias("hop_count"),
            histogram.mean().alias("avg_travel_seconds"),
            histogram.quantile(0.5).alias("median_travel_seconds"),
            F.max("travel_seconds").alias("max_travel_seconds"),
            (F.sum("scheduled_sum") / histogram.count()).alias("avg_scheduled_seconds"),
            (histogram.power_sum(1).cast("bigint") - F.sum("scheduled_sum")).alias(
                "lost_seconds"
            ),
        )
    )


def add_direction_id(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Add each trip's minimum ``direction_id`` and drop events without a route, direction or stop."""
    directions = trips.groupBy("trip_id").agg(
        F.min("direction_id").alias("direction_id")
    )
    return join_lookup(events, directions, ["trip_id"], "inner").filter(
        all_not_null(["route_id", "direction_id", "stop_id"])
    )


def summarize_headways(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute headway statistics and a randomly arriving rider's expected wait per route, direction and stop.

    Events are pre-aggregated by second, so a window partition holds at most one row per second of a service day.
    """
    group_keys = ["route_id", "direction_id", "stop_id"]
    histogram = SecondsHistogram("headway")
    arrival_counts = (
        add_direction_id(events, trips)
        .groupBy(*group_keys, "service_date", "arrived_seconds")
        .agg(count("*").alias("vehicles"))
    )
    day_window = Window.partitionBy(*group_keys, "service_date").orderBy(
        "arrived_seconds"
    )
    gap_headway = struct(col("gap").alias("headway"), lit(1).alias("count"))
    zero_headways = struct(
        lit(0).alias("headway"), (col("vehicles") - 1).alias("count")
    )
    expected_wait = try_divide(
        histogram.power_sum(2).cast("double"), histogram.power_sum(1).cast("double") * 2
    )
    return (
        arrival_counts.withColumn(
            "gap", col("arrived_seconds") - lag("arrived_seconds").over(day_window)
        )
        .select(*group_keys, inline(array(gap_headway, zero_headways)))
        .filter(col("headway").isNotNull() & (col("count") > 0))
        .groupBy(*group_keys)
        .agg(
            histogram.count().alias("headway_count"),
            histogram.mean().alias("avg_headway_seconds"),
            histogram.std().alias("std_headway_seconds"),
            F.min("headway").alias("min_headway_seconds"),
            F.max("headway").alias("max_headway_seconds"),
            expected_wait.alias("expected_wait_seconds"),
        )
    )


def compute_propagation_errors(
    events: DataFrame, timetable: DataFrame, max_ahead: int = MAX_STOPS_AHEAD
) -> DataFrame:
    """Compare the forecast error of delay propagation with the timetable baseline, per number of stops ahead.

    Stops are counted along the trip's timetable, including those at which the vehicle was not observed.
    """
    visit_keys = ["trip_id", "stop_sequence"]
    visit_number = row_number().over(
        Window.partitionBy("trip_id").orderBy("stop_sequence")
    )
    numbered_visits = (
        timetable.select(*visit_keys)
        .dropna()
        .distinct()
        .withColumn("visit_no", visit_number)
    )
    lookahead_window = (
        Window.partitionBy(*RUN_KEYS).orderBy("visit_no").rangeBetween(1, max_ahead)
    )
    error = col("later_delay") - col("delay_seconds")
    return (
        join_lookup(events, numbered_visits, visit_keys, "inner")
        .withColumn(
            "later",
            collect_list(struct("visit_no", "delay_seconds")).over(lookahead_window),
        )
        .select(
            "visit_no",
            "delay_seconds",
            inline("later").alias("later_no", "later_delay"),
        )
        .groupBy((col("later_no") - col("visit_no")).alias("stops_ahead"))
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("bias_seconds"),
            avg(F.abs(error)).alias("mae_seconds"),
            avg(F.abs("later_delay")).alias("timetable_mae_seconds"),
            percentage(count_if(is_on_time(error)), count("*")).alias(
                "within_minute_percentage"
            ),
        )
    )


def compute_turnarounds(events: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return the layover and delays for each run that follows another of the same vehicle and service date.

    The layover is the time from the previous trip's last scheduled arrival to this trip's first scheduled departure.
    Incoming and outgoing delays are the last and first observed; their stops are not necessarily the termini.
    A placeholder id shared by many vehicles can cause skew, so runs are ordered in blocks, not in a single window.
    """
    vehicle_day_keys = ["vehicle_id", "service_date"]
    event = struct(
        "arrived_seconds",
        "trip_id",
        "stop_sequence",
        "stop_id",
        "delay_seconds",
        "route_id",
    )
    endpoint_aggs = F.min(event).alias("start"), F.max(event).alias("end")
    runs = (
        events.filter(all_not_null(vehicle_day_keys))
        .groupBy(*vehicle_day_keys, "trip_id")
        .agg(*endpoint_aggs)
    )
    runs = add_preceding_max(
        runs, vehicle_day_keys, "start", struct("start", "end"), "previous"
    )
    start = col("start")
    previous_end = col("previous.end")
    runs = runs.filter(previous_end.isNotNull()).withColumn(
        "previous_trip_id", previous_end["trip_id"]
    )

    arrival_time = coalesce("arrival_time_seconds", "departure_time_seconds")
    departure_time = coalesce("departure_time_seconds", "arrival_time_seconds")
    by_trip = timetable.filter(
        col("stop_sequence").isNotNull() & arrival_time.isNotNull()
    ).groupBy("trip_id")
    departures = by_trip.agg(
        min_by(departure_time, struct("stop_sequence", "line_no")).alias(
            "first_departure"
        )
    )
    arrivals = by_trip.agg(
        max_by(arrival_time, struct("stop_sequence", -col("line_no")))
    )
    runs = join_lookup(runs, departures, ["trip_id"])
    return join_lookup(
        runs, arrivals.toDF("previous_trip_id", "last_arrival"), ["previous_trip_id"]
    ).select(
        *vehicle_day_keys,
        "trip_id",
        "start.route_id",
        "previous_trip_id",
        (col("first_departure") - col("last_arrival")).alias("layover_seconds"),
        previous_end["stop_id"].alias("incoming_stop_id"),
        previous_end["delay_seconds"].alias("incoming_delay_seconds"),
        start["stop_id"].alias("outgoing_stop_id"),
        start["delay_seconds"].alias("outgoing_delay_seconds"),
    )
