"""Interpolation of missing stop times in a timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    row_number,
    struct,
    try_divide,
    when,
)

from stopclock.operators.matching import deduplicate_by_sequence


def fill_untimed_visits(timetable: DataFrame) -> DataFrame:
    """Fill missing arrival and departure times, returning one row per trip and stop sequence.

    ``time_source`` is ``given`` if both times are present, ``copied`` if one is filled from the other, or
    ``interpolated`` if both are linearly interpolated between the surrounding timed visits and rounded down.
    Without a timed visit on each side it is ``unknown``. Rows are deduplicated first, so a window partition
    holds only a trip's distinct stop sequences.
    """
    raw_arrival = col("arrival_time_seconds")
    raw_departure = col("departure_time_seconds")
    arrival = coalesce(raw_arrival, raw_departure)
    departure = coalesce(raw_departure, raw_arrival)
    visit_no = col("visit_no")
    forward_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    backward_window = Window.partitionBy("trip_id").orderBy(desc("stop_sequence"))
    timed_visit = when(
        arrival.isNotNull(),
        struct(visit_no, arrival.alias("arrives"), departure.alias("departs")),
    )
    visits = deduplicate_by_sequence(timetable).withColumn(
        "visit_no", row_number().over(forward_window)
    )
    visits = visits.withColumns(
        {
            "before": F.max(timed_visit).over(forward_window),
            "after": F.min(timed_visit).over(backward_window),
        }
    )

    gap_steps = col("after.visit_no") - col("before.visit_no")
    scaled_duration = (col("after.arrives") - col("before.departs")) * (
        visit_no - col("before.visit_no")
    )
    interpolated = col("before.departs") + floor(try_divide(scaled_duration, gap_steps))
    time_source = when((raw_arrival + raw_departure).isNotNull(), "given").when(
        arrival.isNotNull(), "copied"
    )
    return visits.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        coalesce(arrival, interpolated).alias("arrival_time_seconds"),
        coalesce(departure, interpolated).alias("departure_time_seconds"),
        time_source.when(interpolated.isNotNull(), "interpolated")
        .otherwise("unknown")
        .alias("time_source"),
    )
