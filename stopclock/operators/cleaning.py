"""Parse pings and timetable rows into typed columns. Malformed values become null; rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from stopclock.functions.clock import DEFAULT_TIMEZONE, local_datetime, seconds_of_day
from stopclock.functions.parsing import decimal_number, service_seconds, whole_number
from stopclock.schemas import MEASUREMENT_COLUMNS

NUMBER_PARSERS = {
    **dict.fromkeys(MEASUREMENT_COLUMNS, decimal_number),
    "current_stop_sequence": whole_number,
}

_TIME_COLUMNS = ("arrival_time", "departure_time")


def clean_pings(raw_df: DataFrame, timezone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Parse the measurements, and add local ``datetime`` and its ``actual_time_seconds`` since midnight.

    Ids, labels and statuses are never trimmed or case-folded. Absent columns are skipped.
    """
    pings = _cast_ids_to_string(raw_df).withColumns(
        {
            name: parse(col(name).cast("string"))
            for name, parse in NUMBER_PARSERS.items()
            if name in raw_df.columns
        }
    )
    if "timestamp" not in raw_df.columns:
        return pings
    pings = pings.withColumn("datetime", local_datetime(col("timestamp"), timezone))
    return pings.withColumn("actual_time_seconds", seconds_of_day(col("datetime")))


def add_service_seconds(stop_times: DataFrame) -> DataFrame:
    """Add ``arrival_time_seconds`` and ``departure_time_seconds``, counted from the start of the service day."""
    time_columns = [name for name in _TIME_COLUMNS if name in stop_times.columns]
    return stop_times.withColumns(
        {f"{name}_seconds": service_seconds(col(name)) for name in time_columns}
    )


def prepare_timetable(stop_times: DataFrame, strict: bool = False) -> DataFrame:
    """Add the service seconds and parse ``stop_sequence`` as an integer. Missing times are not interpolated.

    A missing ``departure_time`` column defaults to ``arrival_time``, and a missing ``line_no`` tiebreaker column
    defaults to a row hash. With ``strict``, times are validated eagerly and an unparseable one raises ``ValueError``.
    """
    defaults = {"departure_time": col("arrival_time"), "line_no": xxhash64("*")}
    for name, default in defaults.items():
        if name not in stop_times.columns:
            stop_times = stop_times.withColumn(name, default)
    stop_sequence = whole_number(col("stop_sequence").cast("string"))
    timetable = add_service_seconds(_cast_ids_to_string(stop_times)).withColumn(
        "stop_sequence", stop_sequence
    )
    if strict and (invalid_row := timetable.filter(has_unreadable_time()).first()):
        raise ValueError(f"The timetable has an unreadable time: {invalid_row}")
    return timetable


def has_unreadable_time() -> Column:
    """Return a predicate matching prepared timetable rows with a non-null time that failed to parse."""
    arrival, departure = (
        col(name).isNotNull() & col(f"{name}_seconds").isNull()
        for name in _TIME_COLUMNS
    )
    return arrival | departure


def _cast_ids_to_string(df: DataFrame) -> DataFrame:
    id_columns = ("trip_id", "route_id", "vehicle_id", "stop_id")
    non_string_ids = [
        name for name, dtype in df.dtypes if name in id_columns and dtype != "string"
    ]
    return (
        df.withColumns({name: col(name).cast("string") for name in non_string_ids})
        if non_string_ids
        else df
    )
