"""Time, route, traffic and delay features. A feature is skipped when its input column is absent."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    grouping,
    lit,
    minute,
    month,
    when,
)

from stopclock.frames import get_broadcast_fraction, join_with_partial_broadcast
from stopclock.functions.clock import local_datetime, seconds_of_day
from stopclock.functions.measures import all_not_null, null_as_false
from stopclock.functions.parsing import id_part
from stopclock.operators import delays
from stopclock.storage.files import require_path
from stopclock.storage.tables import materialize, save_table

MORNING_RUSH_HOURS = (7, 8, 9)
EVENING_RUSH_HOURS = (17, 18, 19)

# Bands as (inclusive upper bound, label).
SPEED_BANDS = (
    (0, "stopped"),
    (5, "very_slow"),
    (15, "slow"),
    (30, "moderate"),
    (math.inf, "fast"),
)
COMPASS_BANDS = (
    (-1, None),
    (22.5, "N"),
    (67.5, "NE"),
    (112.5, "E"),
    (157.5, "SE"),
    (202.5, "S"),
    (247.5, "SW"),
    (292.5, "W"),
    (337.5, "NW"),
    (360, "N"),
)

# GTFS Realtime vehicle statuses, keyed by flag column name.
STATUS_FLAGS = {
    "status_stopped": "STOPPED_AT",
    "status_in_transit": "IN_TRANSIT_TO",
    "status_incoming": "INCOMING_AT",
}

_ID_PARTS = {
    "route_id": ("route_prefix", "route_suffix"),
    "trip_id": ("trip_id_numeric", "trip_date_suffix"),
}
_GROUP_STAT_COLUMNS = {
    "route_id": ("route_frequency",),
    "vehicle_id": ("vehicle_frequency",),
    "trip_id": delays.TRIP_START_COLUMNS,
}


@dataclass(frozen=True)
class GroupStats:
    """Aggregate features: route and vehicle frequencies, and trip start times.

    They are computed in one pass with partial aggregation and joined back, which avoids skew from a dominant
    route, vehicle or trip. Saving them with a model allows a stream to be scored row by row.

    Attributes:
        table: One row per group; ``grouped_by`` names the id column that defines it.
        within: Extra grouping columns for every group. With ``route_id``, each route is aggregated independently.
    """

    table: DataFrame
    within: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, within: Sequence[str] = ()) -> GroupStats:
        """Compute and materialize the statistics whose input columns are present in ``df``."""
        has_times = set(delays.DELAY_INPUT_COLUMNS) <= set(df.columns)
        keys = [
            key
            for key in _GROUP_STAT_COLUMNS
            if key in df.columns and (has_times or key != "trip_id")
        ]
        if not keys:
            return cls(df.select().limit(0))
        # A column in ``within`` is part of every grouping set, so it labels a group only if no other key does.
        keys_by_priority = sorted(keys, key=lambda key: key in within)
        grouped_by = coalesce(
            *(when(grouping(key) == 0, key) for key in keys_by_priority)
        )
        grouping_sets = [_deduplicate_names(*within, key) for key in keys]
        table = df.groupingSets(grouping_sets, *_deduplicate_names(*within, *keys)).agg(
            grouped_by.alias("grouped_by"),
            count("*").alias("row_count"),
            *(delays.trip_start_aggregates() if has_times else ()),
        )
        return cls(materialize(table, "group-figures"), tuple(within))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, within: Sequence[str] = ()
    ) -> GroupStats:
        """Load statistics written by ``save``."""
        path = require_path(
            spark, f"{folder}/group_figures", "Saved frequencies and trip starts"
        )
        return cls(spark.read.parquet(path), tuple(within))

    def save(self, folder: str) -> None:
        """Write the statistics to ``folder``, overwriting any previously saved there."""
        save_table(self.table, f"{folder}/group_figures")

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the statistics onto ``df``. They are null for null or unseen ids."""
        stat_columns = [
            name for key in self._lookups for name in _GROUP_STAT_COLUMNS[key]
        ]
        df = df.drop(*stat_columns)
        output_columns = [*df.columns, *stat_columns]
        for key, (lookup, broadcast_fraction) in self._lookups.items():
            df = join_with_partial_broadcast(
                df, lookup, _deduplicate_names(*self.within, key), broadcast_fraction
            )
        return df.select(*output_columns)

    @cached_property
    def _lookups(self) -> dict[str, tuple[DataFrame, float]]:
        """Map each id column to its lookup table and the fraction of that table to broadcast.

        Spark would otherwise estimate the small route lookup to be as large as the whole table.
        """
        lookups = {}
        for key, names in _GROUP_STAT_COLUMNS.items():
            if key in self.table.columns:
                join_keys = _deduplicate_names(*self.within, key)
                value_columns = (
                    names if key == "trip_id" else [col("row_count").alias(*names)]
                )
                lookup = self.table.filter(col("grouped_by") == key).select(
                    *join_keys, *value_columns
                )
                lookups[key] = lookup, get_broadcast_fraction(lookup, *join_keys)
        return lookups


def add_all_features(df: DataFrame, group_stats: GroupStats | None = None) -> DataFrame:
    """Add time, route and traffic features to pings, and delay features if they are matched.

    If ``group_stats`` is omitted, it is computed from ``df``, which is then read twice and should be materialized.
    """
    df = add_time_features(df)
    if "datetime" in df.columns and "actual_time_seconds" not in df.columns:
        df = df.withColumn("actual_time_seconds", seconds_of_day(col("datetime")))
    df = add_traffic_features(add_route_features(df, group_stats))
    if not {"arrival_time_seconds", "departure_time_seconds"} & set(df.columns):
        return df
    if set(delays.TRIP_START_COLUMNS) <= set(df.columns):
        df = delays.add_delays_from_trip_starts(df)
    elif "actual_time_seconds" in df.columns:
        df = delays.add_absolute_delays(df)
    return delays.add_sequence_comparison(df)


def add_time_features(
    df: DataFrame,
    time_column: str = "datetime",
    timezone: str = "UTC",
    morning_rush: Sequence[int] = MORNING_RUSH_HOURS,
    evening_rush: Sequence[int] = EVENING_RUSH_HOURS,
) -> DataFrame:
    """Add calendar fields and rush-hour flags. Monday is day 0, and rush hours also apply on weekends.

    If ``time_column`` is missing, it is derived from the epoch ``timestamp`` as local time in ``timezone``.
    """
    if time_column in df.columns:
        df = df.withColumn(time_column, col(time_column).try_cast("timestamp_ntz"))
    elif "timestamp" in df.columns:
        df = df.withColumn(time_column, local_datetime(col("timestamp"), timezone))
    else:
        return df
    hour = F.hour(time_column)
    weekday = F.weekday(time_column)
    return df.withColumns(
        {
            "hour": hour,
            "day_of_week": weekday,
            "day_of_month": dayofmonth(time_column),
            "month": month(time_column),
            "is_weekend": null_as_false(weekday >= 5),
            "is_rush_hour": null_as_false(hour.isin(*morning_rush, *evening_rush)),
            "is_morning_rush": null_as_false(hour.isin(*morning_rush)),
            "is_evening_rush": null_as_false(hour.isin(*evening_rush)),
            "time_of_day": hour + minute(time_column) / 60,
        }
    )


def add_route_features(
    df: DataFrame, group_stats: GroupStats | None = None
) -> DataFrame:
    """Add route and trip id components and the ``GroupStats`` columns. A frequency is a row count, not a headway."""
    id_parts = {
        name: id_part(col(key), position)
        for key, names in _ID_PARTS.items()
        if key in df.columns
        for position, name in enumerate(names)
    }
    return (group_stats or GroupStats.of(df)).attach(df).withColumns(id_parts)


def add_traffic_features(
    df: DataFrame, statuses: Sequence[str] = tuple(STATUS_FLAGS.values())
) -> DataFrame:
    """Add speed bands, compass directions, and location, status and stop flags.

    Null measurements are filled with 0 and marked by a false ``has_`` flag. Each of ``statuses`` gets a
    column whether or not it occurs, so every batch has the same schema. ``stop_sequence`` is replaced by the
    sequence that the vehicle reported; the timetable value moves to ``scheduled_stop_sequence``.
    """
    input_columns = set(df.columns)
    features: dict[str, Column] = {}
    if "speed" in input_columns:
        speed = _null_to_zero("speed")
        features |= {
            "has_speed": all_not_null(["speed"]),
            "speed": speed,
            "is_moving": speed > 0,
        }
        features["speed_category"] = _bucketize(speed, SPEED_BANDS)
    if "bearing" in input_columns:
        features |= {
            "has_bearing": all_not_null(["bearing"]),
            "bearing": _null_to_zero("bearing"),
        }
        features["bearing_direction"] = _bucketize(
            _null_to_zero("bearing"), COMPASS_BANDS
        )
    if {"latitude", "longitude"} <= input_columns:
        features["has_location"] = all_not_null(["latitude", "longitude"])
        features |= {name: _null_to_zero(name) for name in ("latitude", "longitude")}
    if "current_status" in input_columns:
        flags = STATUS_FLAGS | {
            f"status_{status}": status for status in sorted(statuses)
        }
        features |= {
            name: col("current_status").eqNullSafe(status)
            for name, status in flags.items()
        }
    if "current_stop_sequence" in input_columns:
        if "stop_sequence" in input_columns:
            features["scheduled_stop_sequence"] = col("stop_sequence")
        features["stop_sequence"] = _null_to_zero("current_stop_sequence")
        features["is_at_stop"] = all_not_null(["current_stop_sequence"])
    return df.withColumns(features)


def _null_to_zero(column_name: str) -> Column:
    return coalesce(column_name, lit(0))


def _bucketize(value: Column, bands: Sequence[tuple[float, str | None]]) -> Column:
    (upper_bound, label), *remaining_bands = bands
    bucket = when(value <= upper_bound, label)
    for upper_bound, label in remaining_bands:
        bucket = bucket.when(value <= upper_bound, label)
    return bucket


def _deduplicate_names(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
