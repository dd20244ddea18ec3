import pytest
from pyspark.sql.functions import lit

from stopclock.operators.cleaning import clean_pings, prepare_timetable
from stopclock.operators.matching import MatchRules, match_schedule, warn_if_unrelated
from stopclock.operators.service_days import match_service_days
from stopclock.plans import inputs
from tests import feeds
from tests.compare import assert_rows_equal
from tests.feeds import make_ping, visits, write_feed


def prepare_join_inputs(spark, pings, stop_times):
    return (
        clean_pings(feeds.make_dataframe(spark, "vehicle_positions", pings)),
        prepare_timetable(feeds.make_dataframe(spark, "stop_times", stop_times)),
    )


def test_nearest_time_match_thresholds_and_tie_breaking(spark):
    timetable = visits(
        ("own", "s", 1, "06:00:00"),
        ("x", "s", 2, "07:30:00"),
        ("y", "s", 3, "08:30:00"),
        ("b", "s", 4, "15:00:00"),
        ("a", "s", 5, "15:00:00"),
        (None, "s", 6, "15:00:00"),
        ("z", "s", 7, "03:00:00"),
    )
    cases = {
        "07:00:00": (
            1,
            "trip_stop",
        ),  # a gap of exactly one hour is not flagged as suspect
        "07:00:01": (2, "nearest_time"),
        "08:00:00": (
            2,
            "nearest_time",
        ),  # equidistant stop times resolve to the earlier one
        "08:00:01": (3, "nearest_time"),
        "10:29:59": (3, "nearest_time"),
        "10:30:00": (
            1,
            "trip_stop",
        ),  # exactly two hours from the nearest stop time is out of range
        "15:00:00": (
            5,
            "nearest_time",
        ),  # identical stop times resolve to the lowest trip_id
        "04:30:00": (
            1,
            "trip_stop",
        ),  # an equally distant candidate does not replace the original match
    }
    pings = [make_ping(ping_id, "own", "s", time) for ping_id, time in enumerate(cases)]
    matched_df = match_schedule(*prepare_join_inputs(spark, pings, timetable)).select(
        "id", "line_no", "stop_sequence", "match_method"
    )
    assert_rows_equal(
        matched_df,
        [(ping_id, 1, *expected) for ping_id, expected in enumerate(cases.values())],
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            MatchRules(),
            [
                (1, "08:00:00", "trip_stop"),
                (1, "08:40:00", "trip_stop"),
                (2, None, "none"),
            ],
        ),
        (
            MatchRules(one_match_per_ping=True),
            [(1, "08:40:00", "trip_stop"), (2, None, "none")],
        ),
        (
            MatchRules(by_sequence="fill", suspect_after_seconds=600),
            [
                (1, "08:40:00", "nearest_time"),
                (1, "08:40:00", "trip_stop"),
                (2, "08:20:00", "sequence"),
            ],
        ),
    ],
)
def test_match_rules_for_loop_trips_and_sequence_fallback(spark, rules, expected):
    loop_trip = visits(
        ("t", "hub", 1, "08:00:00"),
        ("t", "far", 2, "08:20:00"),
        ("t", "hub", 3, "08:40:00"),
    )
    pings = [
        make_ping(1, "t", "hub", "08:35:00"),
        make_ping(2, "t", None, "08:21:00", current_stop_sequence="2.0"),
    ]
    matched_df = match_schedule(*prepare_join_inputs(spark, pings, loop_trip), rules)
    assert_rows_equal(matched_df.select("id", "arrival_time", "match_method"), expected)


def test_match_handles_missing_columns_and_name_collisions(spark):
    timetable_df = prepare_timetable(
        spark.sql(
            "SELECT 7 AS trip_id, 41000 AS stop_id, 1 AS stop_sequence, '08:00:00' AS arrival_time"
        )
    )
    pings_df = clean_pings(
        spark.createDataFrame(
            [(7, 41000, "own")], "trip_id int, stop_id int, stop_headsign string"
        )
    )
    (row,) = match_schedule(
        pings_df, timetable_df.withColumn("stop_headsign", lit("listed"))
    ).collect()
    assert (row.departure_time, row.stop_headsign, row.stop_headsign_scheduled) == (
        "08:00:00",
        "own",
        "listed",
    )


def test_warns_when_trip_ids_do_not_overlap(spark):
    with pytest.warns(
        UserWarning, match="0 of the pings' 1 trips and 1 of their 1 stops"
    ):
        warn_if_unrelated(
            *prepare_join_inputs(
                spark,
                [make_ping(1, "summer", "s", "08:00:00")],
                visits(("winter", "s", 1, "08:00:00")),
            )
        )


def test_service_day_delays_are_correct_across_midnight(spark):
    tables = feeds.make_worked_example_tables()
    delays_df = match_service_days(
        *prepare_join_inputs(
            spark, tables["vehicle_positions"] * 2, tables["stop_times"]
        ),
        "delay_seconds"
    )
    assert dict(delays_df.collect()) == {
        1: 120,
        2: 180,
        3: 0,
        4: 5700,
        5: 120,
        6: 60,
        7: 60,
    }
    assert delays_df.count() == 7


def test_materialized_matches_check_key_overlap_only_when_nothing_matched(
    spark, worked_feed, tmp_path, monkeypatch
):
    pings = [make_ping(1, "summer", "s", "08:00:00")]
    timetable = visits(("winter", "s", 1, "08:00:00"))
    with pytest.warns(UserWarning, match="0 of the pings' 1 trips"):
        inputs.materialize_checked_matches(
            spark, write_feed(tmp_path, vehicle_positions=pings, stop_times=timetable)
        )

    monkeypatch.setattr(
        inputs,
        "warn_if_unrelated",
        lambda *args: pytest.fail("The feed was read again"),
    )
    assert not inputs.materialize_checked_matches(spark, worked_feed).isEmpty()
