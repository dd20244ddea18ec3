"""Convert per-ping delays to expected arrival times, producing the *predictions* used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, when

from stopclock.functions.clock import DAY_SECONDS, start_of_day, add_seconds


def project_arrivals(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``scheduled_arrival``, ``expected_arrival`` and the predicted delay in minutes and seconds.

    If there is no ``predicted_delay_minutes`` column, falls back to the observed delay in whole seconds.
    Scheduled times are resolved against the ping's calendar date, so times of 24:00 or later give null arrivals.
    """
    if "predicted_delay_minutes" in df.columns:
        delay_minutes = col("predicted_delay_minutes")
        delay_seconds = delay_minutes * 60
    else:
        delay_minutes = col("arrival_delay_minutes")
        delay_seconds = col("arrival_delay_seconds")
    time_of_day = col("arrival_time_seconds")
    scheduled_arrival = add_seconds(
        start_of_day(col("datetime")), when(time_of_day < DAY_SECONDS, time_of_day)
    )
    return df.withColumns(
        {
            "hour": hour("datetime"),
            "predicted_delay_minutes": delay_minutes,
            "predicted_delay_seconds": delay_seconds,
            "scheduled_arrival": scheduled_arrival,
            "expected_arrival": add_seconds(scheduled_arrival, delay_seconds),
        }
    )
