"""Pure-Python, row-by-row reference implementations of the parsing rules, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import json
import math
import re
from collections.abc import Iterator
from datetime import datetime
from fnmatch import fnmatchcase

from stopclock.schemas import MEASUREMENT_COLUMNS, RAW_PING_SCHEMA
from tests.feeds import LOCAL_TIMEZONE

INVALID_JSON = object()


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_finite_float(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def whole(text: str | None) -> int | None:
    value = parse_finite_float(text)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 1e15
        else None
    )


def parse_ping(fields: dict) -> dict:
    ping = {name: fields.get(name) for name in RAW_PING_SCHEMA}
    ping |= {name: parse_finite_float(ping[name]) for name in MEASUREMENT_COLUMNS}
    ping |= {
        name: whole(ping[name]) for name in ("id", "timestamp", "current_stop_sequence")
    }
    has_valid_timestamp = 0 < (ping["timestamp"] or 0) < 2**31
    local_datetime = (
        datetime.fromtimestamp(ping["timestamp"], LOCAL_TIMEZONE).replace(tzinfo=None)
        if has_valid_timestamp
        else None
    )
    return {**ping, "datetime": local_datetime}


def dump_records(files: list[dict]) -> Iterator[tuple[dict, dict | None]]:
    """Yield ``(file, ping)`` for each CSV record; ``ping`` is ``None`` if the record is rejected."""
    for file in files:
        if not fnmatchcase(file["file_name"], "vehicle_positions*.csv"):
            continue
        lines = [
            line
            for line in re.split("\r?\n", file["content"].removeprefix("\ufeff"))
            if line
        ]
        for line in lines[1:]:
            header = [
                "speed" if name == "spped" else name
                for name in _parse_csv_line(lines[0])
            ]
            fields = _parse_csv_line(line)
            if fields is None or len(fields) > len(header):
                yield file, None
            else:
                fields += [""] * (len(header) - len(fields))
                yield file, parse_ping(
                    {name: fields[header.index(name)] or None for name in header}
                )


def parse_json(body: str | None):
    """Return the parsed JSON body, or ``INVALID_JSON`` if parsing fails."""
    try:
        return json.loads(
            body, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def get_json_field(value, path: str, *allowed_types: type):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value if type(value) in allowed_types else None


def extract_vehicle_reports(snapshots: list[dict]) -> Iterator[dict]:
    string_paths = {
        name: f"trip.{name}" for name in ("trip_id", "route_id", "start_date")
    }
    string_paths |= {
        "vehicle_id": "vehicle.id",
        "current_status": "current_status",
        "stop_id": "stop_id",
    }
    numeric_paths = {name: f"position.{name}" for name in MEASUREMENT_COLUMNS}
    numeric_paths |= {
        "current_stop_sequence": "current_stop_sequence",
        "timestamp": "timestamp",
    }
    for snapshot in snapshots:
        for index, entity in enumerate(
            get_json_field(parse_json(snapshot["body"]), "entity", list) or []
        ):
            if (vehicle := get_json_field(entity, "vehicle", dict)) is not None:
                fields = {
                    name: get_json_field(vehicle, path, str)
                    for name, path in string_paths.items()
                }
                fields |= {
                    name: get_json_field(vehicle, path, str, JsonNumber)
                    for name, path in numeric_paths.items()
                }
                yield {
                    "snapshot_id": snapshot["snapshot_id"],
                    "entity_index": index,
                    **parse_ping(fields),
                }


def _parse_csv_line(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None
