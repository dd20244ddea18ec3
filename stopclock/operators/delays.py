"""Compute delays for matched pings.

The default delay is *relative*: the time elapsed since the trip was first observed, minus the scheduled
time elapsed since its first observed stop. It measures delay accumulated en route and excludes a late
start. The *absolute* delay is the observed time minus the scheduled time. Neither handles midnight
rollover; see ``service_days`` for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopclock.frames import join_lookup
from stopclock.functions.measures import ON_TIME_SECONDS, null_as_false, is_on_time
from stopclock.storage.tables import materialize

TRIP_START_COLUMNS = ("trip_start_scheduled_seconds", "trip_start_actual_seconds")
DELAY_INPUT_COLUMNS = ("trip_id", "arrival_time_seconds", "actual_time_seconds")


def trip_start_aggregates() -> list[Column]:
    """Return aggregates for scheduled and actual trip start. The minima are independent, so unmatched pings count."""
    return [
        F.min("arrival_time_seconds").alias("trip_start_scheduled_seconds"),
        F.min("actual_time_seconds").alias("trip_start_actual_seconds"),
    ]


def compute_trip_starts(
    matched_df: DataFrame, trip_keys: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return each trip's scheduled and actual start. Include ``start_date`` in ``trip_keys`` to group by day too."""
    return (
        matched_df.filter(col("trip_id").isNotNull())
        .groupBy(*trip_keys)
        .agg(*trip_start_aggregates())
    )


def add_relative_delays(
    matched_df: DataFrame, trip_keys: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Add trip start times and the delays relative to them. ``matched_df`` is scanned twice, so materialize it first.

    The start times are aggregated and joined back, because a window would shuffle an entire trip to one task.
    """
    trip_starts = materialize(compute_trip_starts(matched_df, trip_keys), "trip-starts")
    return add_delays_from_trip_starts(join_lookup(matched_df, trip_starts, trip_keys))


def add_delays_from_trip_starts(
    df: DataFrame, on_time_seconds: int = ON_TIME_SECONDS
) -> DataFrame:
    """Add elapsed times, delays and punctuality flags to matched pings that already have the trip start columns."""
    scheduled_start, actual_start = (col(name) for name in TRIP_START_COLUMNS)
    actual_elapsed = col("actual_time_seconds") - actual_start
    scheduled_elapsed = col("arrival_time_seconds") - scheduled_start
    columns = {
        "scheduled_elapsed_seconds": scheduled_elapsed,
        "actual_elapsed_seconds": actual_elapsed,
        **_arrival_delay_columns(actual_elapsed - scheduled_elapsed, on_time_seconds),
    }
    if "departure_time_seconds" in df.columns:
        departure_elapsed = col("departure_time_seconds") - scheduled_start
        columns["departure_scheduled_elapsed_seconds"] = departure_elapsed
        columns |= _duration_columns(
            "departure_delay", actual_elapsed - departure_elapsed
        )
    return df.withColumns(columns)


def add_absolute_delays(
    matched_df: DataFrame, on_time_seconds: int = ON_TIME_SECONDS
) -> DataFrame:
    """Add delays as observed minus scheduled time of day, for each scheduled time column present."""
    actual_time = col("actual_time_seconds")
    columns = {}
    if "arrival_time_seconds" in matched_df.columns:
        columns |= _arrival_delay_columns(
            actual_time - col("arrival_time_seconds"), on_time_seconds
        )
    if "departure_time_seconds" in matched_df.columns:
        columns |= _duration_columns(
            "departure_delay", actual_time - col("departure_time_seconds")
        )
    return matched_df.withColumns(columns)


def add_sequence_comparison(df: DataFrame) -> DataFrame:
    """Add ``sequence_match`` and ``sequence_diff``, comparing ``current_stop_sequence`` with ``stop_sequence``."""
    if not {"current_stop_sequence", "stop_sequence"} <= set(df.columns):
        return df
    difference = col("current_stop_sequence") - col("stop_sequence")
    return df.withColumns(
        {"sequence_match": null_as_false(difference == 0), "sequence_diff": difference}
    )


def _duration_columns(prefix: str, seconds: Column) -> dict[str, Column]:
    return {f"{prefix}_seconds": seconds, f"{prefix}_minutes": seconds / 60}


def _arrival_delay_columns(delay: Column, on_time_seconds: int) -> dict[str, Column]:
    """Return the arrival delay columns and flags. The flags overlap: 30 seconds late is both delayed and on time."""
    return {
        **_duration_columns("arrival_delay", delay),
        "is_delayed": null_as_false(delay > 0),
        "is_early": null_as_false(delay < 0),
        "is_on_time": is_on_time(delay, on_time_seconds),
    }
