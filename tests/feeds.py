"""Test feed builders. All rows are synthetic, and their data quality issues are intentional."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stopclock import schemas

LOCAL_TIMEZONE = ZoneInfo("America/New_York")

TABLE_SCHEMAS = {
    "vehicle_positions": schemas.RAW_PING_SCHEMA,
    "stop_times": {"line_no": "bigint", **schemas.GTFS_SCHEMAS["stop_times"]},
    "trips": schemas.GTFS_SCHEMAS["trips"],
    "stops": schemas.GTFS_SCHEMAS["stops"],
    "routes": schemas.GTFS_SCHEMAS["routes"],
    "service_calendar": schemas.GTFS_SCHEMAS["calendar"],
    "position_files": schemas.POSITION_FILE_SCHEMA,
    "realtime_snapshots": schemas.SNAPSHOT_SCHEMA,
    "arrival_requests": schemas.REQUEST_SCHEMA,
}
_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "double": "float64",
    "timestamp_ntz": "timestamp[us]",
}
_EDGE_CASE_NUMBERS = (
    "",
    " ",
    "n/a",
    "NaN",
    "-nan",
    "inf",
    " -Infinity",
    "12,5",
    "1e999",
    "1d",
    "0x10",
    "5\n",
    "１２",
    None,
)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.to_ddl(TABLE_SCHEMAS[table_name])
    )


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_feed(folder: Path, base: str | None = None, **tables: list[dict]) -> str:
    """Write every table as Parquet, appending the given rows to those of the optional ``base`` feed."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        rows = (read_rows(base, table_name) if base else []) + tables.get(
            table_name, []
        )
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def to_epoch_seconds(local_time: str, day: str = "2025-11-13") -> int:
    return int(
        datetime.fromisoformat(f"{day} {local_time}")
        .replace(tzinfo=LOCAL_TIMEZONE)
        .timestamp()
    )


def format_gtfs_time(seconds: int) -> str:
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def make_ping(ping_id, trip, stop, local_time, day="2025-11-13", **overrides) -> dict:
    timestamp = to_epoch_seconds(local_time, day) if local_time else None
    defaults = {
        "route_id": "R",
        "vehicle_id": "V",
        "start_date": "20251113",
        "timestamp": timestamp,
    }
    return {"id": ping_id, "trip_id": trip, "stop_id": stop, **defaults, **overrides}


def visits(*rows: tuple) -> list[dict]:
    """Build ``stop_times`` rows from (trip, stop, sequence, arrival[, departure]) tuples."""
    return [
        {
            "line_no": line_no,
            "trip_id": trip,
            "stop_id": stop,
            "stop_sequence": str(sequence),
            "arrival_time": times[0],
            "departure_time": times[-1],
        }
        for line_no, (trip, stop, sequence, *times) in enumerate(rows, 1)
    ]


def make_worked_example_tables() -> dict[str, list[dict]]:
    return {
        "stop_times": visits(
            ("A-J", "1", 1, "08:00:00"),
            ("A-J", "2", 2, "08:10:00"),
            ("A-J", "3", 3, "08:20:00"),
            ("A-J", "4", 4, "08:30:00"),
            ("B-J", "4", 7, "10:00:00"),
            ("N-J", "5", 1, "23:50:00"),
            ("N-J", "6", 2, "24:10:00"),
        ),
        "vehicle_positions": [
            make_ping(1, "A-J", "1", "08:02:00"),
            make_ping(2, "A-J", "2", "08:13:00"),
            make_ping(3, "A-J", "3", "08:20:00"),
            make_ping(4, "A-J", "4", "10:05:00"),
            make_ping(5, "A-J", "99", "08:12:00", current_stop_sequence="2"),
            make_ping(6, "N-J", "5", "23:51:00"),
            make_ping(7, "N-J", "6", "00:11:00", day="2025-11-14"),
            make_ping(8, "Z", "1", "09:00:00"),
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small network with times on a five-minute grid, so that ties and boundary values are common."""
    rng = random.Random(seed)
    stops = ["a", "A", "a ", "007", "7", "7.0", "", "é", "\uffee", "🚏"]
    routes = ["r-1", "r-1", "r-1", "R-1", " r-1", "a-b-c", "-", ""]
    trips = [f"t{index}-X" for index in range(24)]

    def maybe_corrupt(value, *replacements, probability=0.08):
        return (
            rng.choice(replacements or (None,)) if rng.random() < probability else value
        )

    def sample_numeric_field(*choices):
        return maybe_corrupt(rng.choice(choices), *_EDGE_CASE_NUMBERS, probability=0.2)

    scheduled_stops, stop_times = [], []
    for trip in trips:
        seconds = rng.choice([0, 6, 7, 8, 8, 9, 17, 23, 23]) * 3600
        for sequence in range(1, 10):
            seconds += rng.choice([0, 600, 600, 1200])
            stop = rng.choice(stops)
            scheduled_stops.append((trip, stop, sequence, seconds))
            for _ in range(maybe_corrupt(1, 2, 3)):
                edge_case_times = (
                    None,
                    "--:--",
                    "0830",
                    f" {format_gtfs_time(seconds)[:5]}",
                    format_gtfs_time(max(seconds - 1800, 0)),
                )
                stop_times.append(
                    {
                        "trip_id": maybe_corrupt(trip, probability=0.03),
                        "stop_id": maybe_corrupt(stop, probability=0.03),
                        "stop_sequence": maybe_corrupt(
                            str(sequence), None, f"{sequence}.0", f"{sequence}a", "1"
                        ),
                        "arrival_time": maybe_corrupt(
                            format_gtfs_time(seconds),
                            *edge_case_times,
                            probability=0.15,
                        ),
                        "departure_time": maybe_corrupt(
                            format_gtfs_time(seconds + rng.choice([0, 300])),
                            *edge_case_times,
                            probability=0.15,
                        ),
                        "route_code": maybe_corrupt(1),
                        "timepoint": maybe_corrupt(1),
                    }
                )
    for row, line_no in zip(
        stop_times, rng.sample(range(10**7, 10**8), len(stop_times))
    ):
        row["line_no"] = line_no

    pings = []
    for ping_id in rng.sample(range(-500, 10**6), 1500):
        trip, stop, sequence, seconds = rng.choice(
            scheduled_stops[:9] if ping_id % 3 == 0 else scheduled_stops
        )
        day = datetime(2025, 11, rng.choice([1, 2, 3, 4, 5]))
        is_delay_outlier = (trips.index(trip) + day.day) % 7 == 0
        delay = (
            9000
            if is_delay_outlier
            else maybe_corrupt(
                rng.choice([0, 0, 60, -60, 61, 300]), 3600, 3601, -7200, 7199, 5400
            )
        )
        timestamp = int(
            (day + timedelta(seconds=seconds + delay))
            .replace(tzinfo=LOCAL_TIMEZONE)
            .timestamp()
        )
        row = {
            "id": ping_id,
            "trip_id": maybe_corrupt(trip, None, f"{trip}?", "extra"),
            "route_id": maybe_corrupt(rng.choice(routes)),
            "start_date": maybe_corrupt(
                f"{day:%Y%m%d}",
                None,
                "20250231",
                "2025-11-03",
                "19691231",
                "20380101",
                "20371231",
            ),
            "vehicle_id": maybe_corrupt(rng.choice(["v1", "v1", "v2", "V2", ""])),
            "vehicle_label": maybe_corrupt(rng.choice(stops)),
            "latitude": sample_numeric_field("38.5", " 38.25 ", "+.5", "95"),
            "longitude": sample_numeric_field("-80.5", "-8.05e1"),
            "bearing": sample_numeric_field(
                "-1",
                "-0.5",
                "0",
                "22.5",
                "22.6",
                "67.5",
                "202.5",
                "337.5",
                "360",
                "361",
            ),
            "speed": sample_numeric_field(
                "-1", "0", "-0", "5", "5.", "15", "30", "30.1", "1.20e+01"
            ),
            "current_stop_sequence": sample_numeric_field(
                str(sequence), str(sequence), f"{sequence}.0", "2.5", "1e15"
            ),
            "current_status": maybe_corrupt(
                rng.choice(["STOPPED_AT", "IN_TRANSIT_TO"]),
                None,
                "stopped_at",
                "INCOMING_AT",
            ),
            "stop_id": maybe_corrupt(
                stop, None, "nowhere", rng.choice(stops), probability=0.15
            ),
            "timestamp": maybe_corrupt(
                timestamp, None, 0, timestamp * 1000, probability=0.04
            ),
        }
        pings += [row] * maybe_corrupt(1, 2, 4)

    request_times = [
        datetime(2025, 11, 1) + timedelta(minutes=5 * rng.randrange(-50, 1600))
        for _ in range(400)
    ]
    weekday_flags = dict.fromkeys(schemas.WEEKDAYS, 1)
    return {
        "vehicle_positions": pings,
        "stop_times": stop_times,
        "trips": [
            {
                "trip_id": maybe_corrupt(trip),
                "route_id": maybe_corrupt(rng.choice(routes)),
                "service_id": maybe_corrupt(
                    rng.choice(["daily", "short", "broken", "unlisted"])
                ),
                "direction_id": maybe_corrupt(rng.choice([0, 1])),
            }
            for trip in trips + trips[:8]
        ],
        "stops": [
            {
                "stop_id": maybe_corrupt(stop),
                "stop_name": maybe_corrupt(rng.choice(stops)),
                "stop_lat": maybe_corrupt(38.0, probability=0.4),
            }
            for stop in stops[2:] * 3
        ],
        "routes": [
            {
                "route_id": maybe_corrupt(route),
                "route_short_name": maybe_corrupt(rng.choice(stops)),
            }
            for route in routes[:6]
        ],
        "service_calendar": [
            {
                "service_id": "daily",
                **weekday_flags,
                "sunday": None,
                "start_date": "20250101",
                "end_date": "20371231",
            },
            {
                "service_id": "short",
                **weekday_flags,
                "start_date": "20251102",
                "end_date": "20251104",
            },
            {
                "service_id": "broken",
                **weekday_flags,
                "start_date": "20250231",
                "end_date": "20251231",
            },
        ],
        "arrival_requests": [
            {
                "request_id": -index,
                "route_id": maybe_corrupt(rng.choice(routes), None, "no such route"),
                "stop_id": maybe_corrupt(
                    rng.choice(stops), None, "no such stop", probability=0.15
                ),
                "asked_at": request_time,
            }
            for index, request_time in enumerate(request_times, 1)
        ],
        "position_files": [
            {
                "file_name": file_name,
                "exported_at": datetime(2025, 11, day),
                "content": content,
            }
            for file_name, day, content in EDGE_CASE_DUMPS
        ],
        "realtime_snapshots": [
            {"snapshot_id": -index, "fetched_at": datetime(2025, 11, 1), "body": body}
            for index, body in enumerate(EDGE_CASE_JSON_BODIES, 1)
        ],
    }


# Synthetic CSV dumps as (file name, export day of month, content).
EDGE_CASE_DUMPS = (
    (
        "vehicle_positions_08:45.csv",
        2,
        '\ufeff\r\n\r\nid,spped,"vehicle_label",speed,occupancy,timestamp\r\n'
        '1,5,"Spare ""B"", rear",9,FULL,1762061400\r\n\r\n'
        '2.0, 7 ,"",,,0\r\n'
        '3,1,"never closed,2,,1\r\n'
        "4,1,a,2,b,3,surplus\r\n"
        '5,NaN,5" screen\r\n'
        "oops,2\r\n"
        "1,6,corrected within the file\r\n"
        ",,,,,",
    ),
    (
        "vehicle_positions_b c+d%20.csv",
        2,
        "timestamp,stop_id,id\n1762065000, 007 ,2\n1.762065e9,é,1\ntimestamp,stop_id,id\n",
    ),
    ("vehicle_positions_z.csv", 1, "id,speed\n1,50\n5,51\n5000000100,52\n"),
    ("vehicle_positions.csv", 3, "id\n5\n \n6,\n"),
    ("vehicle_positions_header_only.csv", 1, "id,speed\n"),
    ("vehicle_positions_all_rejected.csv", 1, 'id\n"1\n'),
    ("vehicle_positions_empty.csv", 1, ""),
    ("vehicle_positions_partial.csv.tmp", 4, "id\n1\n"),
    ("Vehicle_positions_other_case.csv", 4, "id\n1\n"),
)

_VEHICLE = {
    "trip": {"trip_id": 'é "q" 🚌', "route_id": 47, "start_date": "20251101"},
    "position": {
        "latitude": " 38.5 ",
        "longitude": -80.125,
        "bearing": "NaN",
        "speed": 1e-7,
    },
    "current_stop_sequence": 3.0,
    "stop_id": "007",
    "timestamp": "1762061400",
    "vehicle": {"id": "v1"},
}
_MISTYPED_VEHICLE = {
    "trip": [],
    "position": {"speed": True, "latitude": [1]},
    "stop_id": {},
    "timestamp": 1.5,
}

# Synthetic realtime responses. Most are malformed or do not match the expected schema.
EDGE_CASE_JSON_BODIES = (
    *(
        None,
        "",
        "  ",
        "null",
        "[]",
        "{}",
        "12",
        '"text"',
        "NaN",
        "01",
        "1,2",
        '{"a":NaN}',
        "{'a':1}",
        '{"a":1,}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1}]',
        '1],["',
        '{"header":{"timestamp":1',
        "<html></html>",
        '"a\tb"',
    ),
    ' {"header":{"gtfs_realtime_version":2.0,"timestamp":"0012"},"entity":{}}\n',
    '{"header":{"timestamp":1.0},"Entity":[1],"a.b":{"":[[],[null]]}}',
    '{"header":{"timestamp":1e3},"entity":"[]"}',
    '{"header":{"timestamp":-5,"gtfs_realtime_version":""},"entity":[]}',
    '{"header":{"timestamp":1234567890123456789},"entity":null}',
    '{"header":{"timestamp":1},"header":{"timestamp":2,"timestamp":3},"entity":[{"vehicle":{},"vehicle":4}]}',
    json.dumps(
        {
            "entity": [
                1,
                None,
                *({"vehicle": value} for value in ("{}", [], {}, _MISTYPED_VEHICLE)),
            ]
        }
    ),
    json.dumps(
        {
            "entity": [
                {"vehicle": _VEHICLE},
                {"alert": {}},
                {"vehicle": {**_VEHICLE, "stop_id": "8"}},
            ]
        },
        indent=1,
    ),
    json.dumps(
        {
            "entity": [
                {"vehicle": {**_VEHICLE, "stop_id": None, "timestamp": 1762061400}}
            ]
        },
        ensure_ascii=False,
    ),
)
