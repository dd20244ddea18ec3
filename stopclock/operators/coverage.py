"""Coverage of planned trips by the vehicle position feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, weekday

from stopclock.frames import join_lookup
from stopclock.functions.measures import percentage
from stopclock.functions.parsing import service_date
from stopclock.operators.service_days import RUN_KEYS
from stopclock.schemas import WEEKDAYS
from stopclock.storage.tables import materialize


def compute_trip_coverage(
    pings: DataFrame, trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count planned and observed trips per route for each service date present in the pings."""
    observed_df = pings.select("trip_id", "start_date").distinct()
    observed_df = observed_df.withColumns(
        {"service_date": service_date(col("start_date")), "was_seen": lit(True)}
    )
    observed_df = materialize(observed_df, "seen-runs")

    # Use the weekday as the join key to avoid a cross join between the calendar and the dates.
    dates = (
        observed_df.select("service_date")
        .distinct()
        .withColumn("weekday", weekday("service_date"))
    )
    service_weekdays = calendar.select(
        "service_id",
        service_date(col("start_date")).alias("first_date"),
        service_date(col("end_date")).alias("last_date"),
        posexplode(array(*WEEKDAYS)).alias("weekday", "is_running"),
    )
    service_dates = (
        service_weekdays.join(dates, "weekday")
        .filter(
            (col("is_running") == 1)
            & col("service_date").between(col("first_date"), col("last_date"))
        )
        .select("service_id", "service_date")
        .distinct()
    )
    distinct_trips = (
        trips.select("trip_id", "route_id", "service_id").dropna().distinct()
    )
    planned_df = join_lookup(distinct_trips, service_dates, ["service_id"], "inner")
    coverage = (
        join_lookup(
            planned_df.select("route_id", *RUN_KEYS).distinct(), observed_df, RUN_KEYS
        )
        .groupBy("route_id", "service_date")
        .agg(
            count("*").alias("planned_trips"),
            count("was_seen").alias("observed_trips"),
            percentage(count("was_seen"), count("*")).alias("coverage_percentage"),
        )
    )
    route_names = routes.groupBy("route_id").agg(
        F.min("route_short_name").alias("route_short_name")
    )
    joined_df = coverage.join(route_names, "route_id", "left")
    return joined_df.select(
        "route_id", "service_date", "route_short_name", *coverage.columns[2:]
    )
