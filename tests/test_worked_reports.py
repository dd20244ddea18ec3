"""Report tests on a synthetic morning feed, with all expected values calculated by hand.

On Thursday 13 November, bus V runs trip ``out`` (stops a, b, c, d) and then trip ``back``. It has no pings at b or
at the terminus d. Bus W follows on trip ``next``, and tram T stops at c twice, on trips ``x1`` and ``x2``.
"""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from stopclock import schemas
from stopclock.models.evaluation import historical_mean_errors
from stopclock.plans import (
    exploration,
    features,
    ingest,
    matching,
    operations,
    predictions,
    quality,
    training,
)
from tests import feeds
from tests.compare import assert_rows_equal

DAY = date(2025, 11, 13)


def make_datetime(time_str):
    return datetime.fromisoformat(f"{DAY} {time_str}")


def make_stopped_ping(ping_id, trip, stop, time_str, **overrides):
    return feeds.make_ping(
        ping_id, trip, stop, time_str, current_status="STOPPED_AT", **overrides
    )


@pytest.fixture(scope="module")
def morning(tmp_path_factory):
    tram_fields = {"route_id": "X", "vehicle_id": "T"}
    requests = [("R", "c"), ("R", None), ("R", "d"), ("Q", None), (None, "c")]
    trip_routes = {
        "out": ("R", 0),
        "back": ("R", 1),
        "next": ("R", 0),
        "x1": ("X", 0),
        "x2": ("X", 0),
        "idle": ("R", 0),
    }
    return feeds.write_feed(
        tmp_path_factory.mktemp("morning"),
        stop_times=feeds.visits(
            *(
                ("out", "a", 10, "8:00"),
                ("out", "b", 20, "8:10"),
                ("out", "c", 30, "8:20"),
                ("out", "d", 40, "8:30"),
            ),
            *(("back", "d", 1, "8:33", "8:35"), ("back", "c", 2, "8:45")),
            *(("next", "a", 1, "8:10"), ("next", "c", 2, "8:30")),
            *(("x1", "c", 1, "8:22"), ("x2", "c", 1, "8:46")),
        ),
        vehicle_positions=[
            make_stopped_ping(1, "out", "a", "08:01:00"),
            make_stopped_ping(2, "out", "a", "08:01:30", speed="NaN"),
            make_stopped_ping(3, "out", "c", "08:24:00"),
            make_stopped_ping(4, "back", "c", "08:47:00"),
            make_stopped_ping(5, "next", "c", "08:30:00", vehicle_id="W", speed="20"),
            make_stopped_ping(6, "next", "a", "08:10:00", vehicle_id="W"),
            make_stopped_ping(7, "x1", "c", "08:22:00", **tram_fields),
            make_stopped_ping(8, "x2", "c", "08:46:00", **tram_fields),
            feeds.make_ping(
                9, "ghost", "z", None, vehicle_id="W", current_status="IN_TRANSIT_TO"
            ),
        ],
        trips=[
            {
                "trip_id": trip,
                "route_id": route,
                "direction_id": direction,
                "service_id": "daily",
            }
            for trip, (route, direction) in trip_routes.items()
        ],
        service_calendar=[
            {
                "service_id": "daily",
                **dict.fromkeys(schemas.WEEKDAYS, 1),
                "start_date": "20250101",
                "end_date": "20251113",
            }
        ],
        routes=[{"route_id": "R", "route_short_name": "Red"}],
        stops=[
            {"stop_id": "c", "stop_name": "Cross", "stop_lat": 1.0, "stop_lon": 2.0}
        ],
        arrival_requests=[
            {
                "request_id": request_id,
                "route_id": route,
                "stop_id": stop,
                "asked_at": make_datetime("08:25"),
            }
            for request_id, (route, stop) in enumerate(requests, 1)
        ],
    )


# Test cases as (job, filter condition, expected rows).
EXPECTED_REPORTS = [
    (
        operations.stop_events,
        "trip_id = 'out'",
        [
            ("out", DAY, 10, "R", "V", "a", 28800, 28860, 60, 30, 2),
            ("out", DAY, 30, "R", "V", "c", 30000, 30240, 240, 0, 1),
        ],
    ),
    (
        operations.arrival_forecast_accuracy,
        "true",
        [(1, 1, 0.0, 0.0, 0.0, 100.0), (2, 1, 180.0, 180.0, 240.0, 0.0)],
    ),
    (
        operations.knock_on_delay,
        "true",
        [
            ("V", DAY, "back", "R", "out", 300, "c", 240, "c", 120),
            ("T", DAY, "x2", "X", "x1", 1440, "c", 0, "c", 0),
        ],
    ),
    (
        operations.segment_travel_times,
        "true",
        [("a", "c", 2, 1290.0, 1290.0, 1380, 1200.0, 180)],
    ),
    (
        operations.headway_regularity,
        "route_id = 'R'",
        [
            ("R", 0, "a", 1, 540.0, None, 540, 540, 270.0),
            ("R", 0, "c", 1, 360.0, None, 360, 360, 180.0),
        ],
    ),
    (
        operations.transfer_reliability,
        "true",
        [
            ("c", "R", "X", 0, 3, 2, 1, 380.0, 1140.0),
            # The rider plans on the 08:30, but catches the 08:20, which leaves four minutes late.
            ("c", "X", "R", 0, 1, 0, 0, 480.0, 120.0),
            ("c", "X", "R", 1, 1, 0, 0, 1380.0, 1500.0),
        ],
    ),
    (
        operations.service_coverage,
        "true",
        [("R", DAY, "Red", 4, 3, 75.0), ("X", DAY, None, 2, 2, 100.0)],
    ),
    (
        operations.downstream_arrivals,
        "true",
        [
            (
                DAY,
                4,
                "out",
                "R",
                3,
                "d",
                40,
                240,
                make_datetime("08:30"),
                make_datetime("08:34"),
            )
        ],
    ),
    (
        operations.stop_delay_map,
        "stop_id = 'c'",
        [("c", "Cross", 1.0, 2.0, 5, 2, 1.2, 0.0, 60.0)],
    ),
    (
        predictions.request_answers,
        "true",
        [
            (
                1,
                "stop",
                3,
                1.0,
                None,
                None,
                None,
                ["2025-11-13 08:45:00", "2025-11-13 08:30:00"],
            ),
            (2, "route", 7, 3.5 / 6, 0.0, 500 / 7, ["c", "a", "z"], None),
            (3, "unknown_stop", *[None] * 6),
            (4, "unknown_route", *[None] * 6),
            (5, "usage", *[None] * 6),
        ],
    ),
    (
        predictions.soonest_arrivals,
        "true",
        [
            (1, 1, "next", make_datetime("08:30"), make_datetime("08:30"), 5.0),
            (1, 2, "back", make_datetime("08:45"), make_datetime("08:45"), 20.0),
        ],
    ),
    (
        quality.vehicle_feed_health,
        "vehicle_id != 'T'",
        [("V", 4, 4, 0, 0, 0, 0), ("W", 3, 3, 1, 0, 1, 1200)],
    ),
    (training.training_audit, "column_name = 'speed'", [("speed", 8, 7, 1, 0)]),
    (
        exploration.rush_speed_delay,
        "day_type = 'weekday' AND day_period = 'morning_rush'",
        [
            ("weekday", "morning_rush", "stopped", 7, 0.5, 600 / 7, 200 / 7, 0.0),
            ("weekday", "morning_rush", "moderate", 1, 0.0, 100.0, 0.0, 0.0),
            ("weekday", "morning_rush", "all", 8, 3.5 / 8, 87.5, 25.0, 0.0),
        ],
    ),
    (exploration.hourly_delay, "true", [(8, 8, 8, 3.5 / 8)]),
    (
        exploration.status_breakdown,
        "true",
        [("STOPPED_AT", 1, 8), ("IN_TRANSIT_TO", 2, 1)],
    ),
    (
        matching.match_rate_by_route,
        "route_id = 'R'",
        [("R", 7, 7, 6, 0, 1, 1, 0, 600 / 7)],
    ),
    (matching.key_overlap, "true", [(6, 5, 5, 3, 4, 2, False)]),
]


@pytest.mark.parametrize(
    "job, condition, expected",
    EXPECTED_REPORTS,
    ids=[job.__name__ for job, _, _ in EXPECTED_REPORTS],
)
def test_report_matches_expected_rows(spark, morning, job, condition, expected):
    assert_rows_equal(job(spark, morning).filter(condition), expected)


def test_request_answers_records_delay_source_in_metadata_and_logs(
    spark, morning, caplog
):
    answers_df = predictions.request_answers(spark, morning)
    assert (
        answers_df.schema["outcome"].metadata == {"delay_source": "observed"}
        and "observed delays" in caplog.text
    )


def test_route_report_includes_hourly_and_per_stop_stats(spark, morning):
    stop_stats = [("c", 1.0, 3), ("a", 0.5 / 3, 3), ("z", None, 0)]
    report_df = predictions.route_report(spark, morning, "R")
    assert_rows_equal(
        report_df.select("unique_trips", *report_df.columns[-3:]),
        [(4, [(8, 3.5 / 6)], stop_stats, stop_stats)],
    )


def test_forecast_accuracy_covers_horizons_up_to_twenty_stops(spark, tmp_path):
    times = [feeds.format_gtfs_time(28800 + 60 * i) for i in range(23)]
    timetable = feeds.visits(
        *(("t", f"s{i}", i, time_str) for i, time_str in enumerate(times))
    )
    pings = [
        make_stopped_ping(i, "t", f"s{i}", time_str) for i, time_str in enumerate(times)
    ]
    feed = feeds.write_feed(tmp_path, stop_times=timetable, vehicle_positions=pings)
    actual_df = operations.arrival_forecast_accuracy(spark, feed).select(
        "stops_ahead", "forecasts"
    )
    assert_rows_equal(
        actual_df, [(stops_ahead, 23 - stops_ahead) for stops_ahead in range(1, 21)]
    )


def test_speed_and_bearing_bins_include_upper_bound(spark, tmp_path):
    cases = [
        (None, None, "stopped", "N"),
        ("0", "-1", "stopped", None),
        ("5", "22.5", "very_slow", "N"),
        ("5.01", "22.6", "slow", "NE"),
        ("15", "202.5", "slow", "S"),
        ("30", "337.5", "moderate", "NW"),
        ("30.01", "360", "fast", "N"),
        ("-3", "360.1", "stopped", None),
    ]
    pings = [
        {"id": ping_id, "speed": case[0], "bearing": case[1]}
        for ping_id, case in enumerate(cases)
    ]
    actual_df = features.traffic_features(
        spark, feeds.write_feed(tmp_path, vehicle_positions=pings)
    )
    expected = [(ping_id, *case[2:]) for ping_id, case in enumerate(cases)]
    assert_rows_equal(
        actual_df.select("id", "speed_category", "bearing_direction"), expected
    )


def test_missing_stop_times_are_linearly_interpolated(spark, tmp_path):
    times = [
        (None,),
        ("0:1:0", "0:1:40"),
        (None,),
        ("--:--",),
        (None, "0:3:20"),
        (None,),
        ("0:3:19", None),
        (None,),
    ]
    rows = [
        ("t", "s", i * i, *arrival_departure)
        for i, arrival_departure in enumerate(times)
    ]
    feed = feeds.write_feed(
        tmp_path, stop_times=feeds.visits(*rows, ("t", "other", 36, "9:00", "0:4:0"))
    )
    assert_rows_equal(
        ingest.timetable_gap_fill(spark, feed).drop("trip_id", "stop_id"),
        [
            (0, None, None, "unknown"),
            (1, 60, 100, "given"),
            (4, 133, 133, "interpolated"),
            (9, 166, 166, "interpolated"),
            (16, 200, 200, "copied"),
            (25, 199, 199, "interpolated"),
            (36, 199, 240, "given"),
            (49, None, None, "unknown"),
        ],
    )
    deduplicated_row = (
        matching.timetable_by_sequence(spark, feed).filter("line_count = 2").first()
    )
    assert deduplicated_row[:6] == ("t", 36, 2, "s", "0:3:19", "0:4:0")


def test_realtime_delay_is_computed_across_midnight(spark, tmp_path):
    def make_report(stop, timestamp):
        return {
            "vehicle": {
                "trip": {"trip_id": "owl", "start_date": "20251113"},
                "stop_id": stop,
                "timestamp": timestamp,
            }
        }

    next_day_report = make_report("b", feeds.to_epoch_seconds("00:10:00", "2025-11-14"))
    payloads = [
        json.dumps(
            {
                "entity": [
                    make_report("a", feeds.to_epoch_seconds("23:51:00")),
                    next_day_report,
                ]
            }
        ),
        "{",
        json.dumps({"entity": [next_day_report]}),
    ]
    snapshots = [
        {"snapshot_id": i, "fetched_at": make_datetime("12:00"), "body": payload}
        for i, payload in enumerate(payloads)
    ]
    timetable = feeds.visits(("owl", "a", 1, "23:50:00"), ("owl", "b", 2, "24:05:00"))
    feed = feeds.write_feed(
        tmp_path, stop_times=timetable, realtime_snapshots=snapshots
    )
    actual_df = operations.realtime_trip_delay(spark, feed)
    assert_rows_equal(
        actual_df.select(*actual_df.columns[:2], *actual_df.columns[-2:]),
        [(0, 0, 60, 0), (0, 1, 300, 240), (2, 0, 300, 240)],
    )


def test_nearest_stop_handles_antimeridian_and_breaks_ties_by_stop_id(spark, tmp_path):
    meters_per_degree = math.radians(6_371_000)
    stop_locations = [
        ("west", -179.5),
        ("b", 12.0),
        ("a", 10.0),
        ("a", 170.0),
        ("null island", 0.0),
        (None, 11.0),
    ]
    stop_locations += [(f"row {i:03}", 40.0 + i) for i in range(100)]
    stops = [
        {"stop_id": stop, "stop_lat": 0.0, "stop_lon": lon}
        for stop, lon in stop_locations
    ]
    ping_locations = [
        (179.5, "a"),
        (11, "b"),
        (1, "unknown"),
        (0, "a"),
        (181, "a"),
        *((40.25 + i, None) for i in range(100)),
    ]
    pings = [
        {"id": ping_id, "stop_id": stop, "latitude": "0", "longitude": str(lon)}
        for ping_id, (lon, stop) in enumerate(ping_locations)
    ]
    actual_df = quality.nearest_stop_locate(
        spark, feeds.write_feed(tmp_path, stops=stops, vehicle_positions=pings * 2)
    )
    expected = [
        (0, "west", meters_per_degree, 9.5 * meters_per_degree),
        (1, "a", meters_per_degree, meters_per_degree),
        (2, "a", 9 * meters_per_degree, None),
    ]
    expected += [
        (5 + i, f"row {i:03}", meters_per_degree / 4, None) for i in range(100)
    ]
    assert_rows_equal(actual_df.drop("trip_id", "stop_id"), expected)

    feed_without_stops = feeds.write_feed(
        tmp_path / "bare", vehicle_positions=pings[:1]
    )
    assert_rows_equal(
        quality.nearest_stop_locate(spark, feed_without_stops),
        [(0, None, "a", None, None, None)],
    )


def test_historical_means_fall_back_to_coarser_aggregation_levels(spark):
    train_rows = [
        ("R", 8, "a", 2.0),
        ("R", 8, "b", 4.0),
        ("R", 9, "a", 9.0),
        ("X", 8, "a", 1.0),
    ]
    test_rows = [
        ("R", 8, "a", 3.0),
        ("R", 8, "c", 5.0),
        ("R", 7, "a", 2.0),
        ("Q", 8, "a", 0.0),
    ]
    schema = "route_id string, hour int, stop_id string, arrival_delay_minutes double, is_test boolean"
    df = spark.createDataFrame(
        [(*row, row in test_rows) for row in train_rows + test_rows], schema
    )
    actual_df = historical_mean_errors(df, col("is_test")).select("level", "mae")
    assert_rows_equal(
        actual_df,
        [
            ("route_stop_hour", 1.0),
            ("route_hour", 2.0),
            ("route", 3.0),
            ("network", 4.0),
            ("all", 2.5),
        ],
    )
