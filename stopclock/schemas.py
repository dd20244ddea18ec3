"""Schemas of the feed's tables, as mappings from column name to Spark type. GTFS ids are always strings."""

from __future__ import annotations

from collections.abc import Mapping

# Raw position reports ("pings"). Measurements are strings because the logger does not validate them.
RAW_PING_SCHEMA = {
    "id": "bigint",
    "trip_id": "string",
    "route_id": "string",
    "start_date": "string",
    "schedule_relationship": "string",
    "vehicle_id": "string",
    "vehicle_label": "string",
    "latitude": "string",
    "longitude": "string",
    "bearing": "string",
    "speed": "string",
    "current_stop_sequence": "string",
    "current_status": "string",
    "stop_id": "string",
    "timestamp": "bigint",
}
MEASUREMENT_COLUMNS = ("latitude", "longitude", "bearing", "speed")
PING_COLUMNS = (*RAW_PING_SCHEMA, "datetime")

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Schemas of the static GTFS files, keyed by file name without ".txt".
GTFS_SCHEMAS = {
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_desc": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "routes": {
        "route_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "bigint",
    },
    "trips": {
        "trip_id": "string",
        "route_id": "string",
        "service_id": "string",
        "trip_headsign": "string",
        "direction_id": "bigint",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "string",
        "stop_headsign": "string",
        "pickup_type": "bigint",
        "drop_off_type": "bigint",
        "route_code": "bigint",
        "timepoint": "bigint",
    },
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "bigint"),
        "start_date": "string",
        "end_date": "string",
    },
}

POSITION_FILE_SCHEMA = {
    "file_name": "string",
    "exported_at": "timestamp_ntz",
    "content": "string",
}
SNAPSHOT_SCHEMA = {
    "snapshot_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}
REQUEST_SCHEMA = {
    "request_id": "bigint",
    "route_id": "string",
    "stop_id": "string",
    "asked_at": "timestamp_ntz",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
