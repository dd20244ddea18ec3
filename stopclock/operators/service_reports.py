"""Reports on service-day delays: daily punctuality, delay by stop, and expected arrivals at downstream stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct, unix_date

from stopclock.frames import join_lookup
from stopclock.functions.clock import start_of_day, add_seconds
from stopclock.functions.counted import SecondsHistogram
from stopclock.functions.measures import ON_TIME_SECONDS, is_on_time, nulls_last_key
from stopclock.operators.service_days import RUN_KEYS

_DELAYS = SecondsHistogram("delay_seconds")


def summarize_daily_punctuality(delays: DataFrame) -> DataFrame:
    """Return delay and punctuality metrics per route and service date, with the previous day's on-time percentage."""
    delay = col("delay_seconds")
    group_keys = ["route_id", "service_date"]
    # Grouping sets count pings per delay and list distinct trips in one pass; each row has either a delay or a trip.
    facets = ("delay_seconds", "trip_id")
    counts = delays.groupingSets(
        [[*group_keys, facet] for facet in facets], *group_keys, *facets
    ).count()
    daily_metrics = (
        counts.filter(col("route_id").isNotNull())
        .groupBy(*group_keys)
        .agg(
            _DELAYS.count().alias("observations"),
            count("trip_id").alias("unique_trips"),
            (_DELAYS.mean() / 60).alias("avg_delay_minutes"),
            (_DELAYS.quantile(0.9) / 60).alias("p90_delay_minutes"),
            _DELAYS.percentage(delay < -ON_TIME_SECONDS).alias("early_percentage"),
            _DELAYS.percentage(is_on_time(delay)).alias("on_time_percentage"),
            _DELAYS.percentage(delay > ON_TIME_SECONDS).alias("late_percentage"),
        )
    )
    previous_day_window = (
        Window.partitionBy("route_id")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-1, -1)
    )
    return daily_metrics.withColumn(
        "previous_on_time_percentage",
        F.max("on_time_percentage").over(previous_day_window),
    )


def summarize_delay_by_stop(delays: DataFrame, stops: DataFrame) -> DataFrame:
    """Return delay metrics per stop across all routes, with the name and coordinates from one of its ``stops`` rows."""
    metrics = (
        delays.filter(col("stop_id").isNotNull())
        .groupBy("stop_id", "route_id", "delay_seconds")
        .count()
        .groupBy("stop_id")
        .agg(
            _DELAYS.count().alias("observations"),
            count_distinct("route_id").alias("route_count"),
            (_DELAYS.mean() / 60).alias("avg_delay_minutes"),
            (_DELAYS.quantile(0.5) / 60).alias("median_delay_minutes"),
            _DELAYS.percentage(is_on_time(col("delay_seconds"))).alias(
                "on_time_percentage"
            ),
        )
    )
    location = min_by(
        struct("stop_name", "stop_lat", "stop_lon"),
        nulls_last_key("stop_lat", "stop_lon", "stop_name"),
    )
    stop_locations = stops.groupBy("stop_id").agg(location.alias("place"))
    return metrics.join(stop_locations, "stop_id", "left").select(
        "stop_id", "place.*", *metrics.columns[1:]
    )


def propagate_delays(delays: DataFrame, timetable: DataFrame) -> DataFrame:
    """Estimate arrivals for each run's remaining timed visits by carrying forward the delay of its latest ping."""
    last_ping = F.max(
        struct("observed_seconds", "id", "route_id", "delay_seconds", "stop_sequence")
    )
    runs = (
        delays.filter(col("stop_sequence").isNotNull())
        .groupBy(*RUN_KEYS)
        .agg(last_ping.alias("last"))
    )
    scheduled = add_seconds(
        start_of_day(col("service_date")), col("arrival_time_seconds")
    )
    return (
        join_lookup(
            timetable.filter(col("arrival_time_seconds").isNotNull()),
            runs,
            ["trip_id"],
            "inner",
        )
        .filter(col("stop_sequence") > col("last.stop_sequence"))
        .select(
            "service_date",
            "line_no",
            "trip_id",
            "last.route_id",
            col("last.id").alias("last_ping_id"),
            "stop_id",
            "stop_sequence",
            "last.delay_seconds",
            scheduled.alias("scheduled_arrival"),
            add_seconds(scheduled, col("last.delay_seconds")).alias("expected_arrival"),
        )
    )
