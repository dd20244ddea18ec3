from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from stopclock.operators import route_reports, stop_reports
from stopclock.plans import predictions
from stopclock.plans.inputs import load_matched_pings
from stopclock.storage.tables import materialize
from tests.compare import assert_matches_records, assert_rows_equal, fetch_sql_records
from tests.feeds import LOCAL_TIMEZONE


@pytest.fixture(scope="module")
def worked(spark, worked_feed):
    return predictions.predict(
        materialize(load_matched_pings(spark, worked_feed), "matched")
    )


def make_datetime(hour, minute, day=13):
    return datetime(2025, 11, day, hour, minute)


def test_worked_example_delays_and_arrivals(worked):
    assert_rows_equal(
        worked.select("id", "predicted_delay_minutes", "expected_arrival"),
        [
            (1, 0.0, make_datetime(8, 0)),  # a late start does not count as a delay
            (2, 1.0, make_datetime(8, 11)),
            (3, -2.0, make_datetime(8, 18)),
            (4, 3.0, make_datetime(10, 3)),  # matched to another trip's scheduled times
            (5, None, None),
            (
                6,
                1420.0,
                make_datetime(23, 30, day=14),
            ),  # the observed time of day wraps at midnight
            (7, -20.0, None),
            (8, None, None),
        ],
    )


def test_worked_example_route_summary(worked):
    (route,) = route_reports.summarize_routes(worked).collect()
    assert (route.total_observations, route.unique_trips, route.unique_stops) == (
        8,
        3,
        7,
    )
    assert route[4:10] == pytest.approx(
        (233.6667, 0.5, 581.2423, -20, 1420, 25), abs=1e-4
    )
    assert route[10:] == (
        [],
        [23, 10, 8],
        ["5", "4", "2", "1", "3"],
        ["2", "1", "3", "6", "99"],
    )


def test_ranking_can_exclude_stops_without_known_delays(worked):
    ranking_df = route_reports.rank_stops(
        route_reports.aggregate_by_facet(worked, "stop_id"), count=1, min_known_delays=1
    )
    assert ranking_df.filter("is_best").first().stop_id == "6"


@pytest.mark.parametrize(
    ("order", "minutes"), [("latest_observed", (40, 10)), ("soonest", (10, 20))]
)
def test_next_arrivals_sort_order(spark, order, minutes):
    # This hour falls in a DST gap in the session time zone, which must not affect wall-clock times.
    predictions_df = spark.sql(
        """SELECT 'r' AS route_id, 's' AS stop_id, '02:00' AS arrival_time, 0L AS predicted_delay_seconds,
            make_timestamp_ntz(2025, 10, 5, 1, seen, 0) AS datetime,
            make_timestamp_ntz(2025, 10, 5, 2, due, 0.75) AS expected_arrival
        FROM VALUES (1, 20), (2, 10), (3, 40), (4, 1) AS pings(seen, due)"""
    )
    stop = stop_reports.summarize_stops(
        predictions_df, datetime(2025, 10, 5, 2, 5), order, next_arrivals=2
    ).first()
    assert stop.next_expected_arrivals == [
        f"2025-10-05 02:{minute}:00" for minute in minutes
    ]


def test_single_route_predictions_match_full_network_results(spark, rough_feed):
    expected = [
        row
        for row in fetch_sql_records("route_predictions", rough_feed)
        if row["route_id"] == "R-1"
    ]
    assert_matches_records(
        predictions.route_predictions(spark, rough_feed, "R-1"), expected
    )


def test_single_stop_preserves_delay_and_as_of_defaults_to_now(
    spark, worked_feed, tmp_path
):
    (stop,) = predictions.stop_arrivals(
        spark, worked_feed, "R", "3", model_dir=f"{tmp_path}/no model"
    ).collect()
    assert (stop.avg_delay_formatted, stop.scheduled_arrival_times) == (
        "-2.0 minutes",
        ["08:20:00"],
    )
    assert abs(
        stop.as_of - datetime.now(LOCAL_TIMEZONE).replace(tzinfo=None)
    ) < timedelta(minutes=5)


def test_unknown_route_or_stop_raises(spark, worked_feed):
    with pytest.raises(ValueError, match="route_id 'r'"):
        predictions.route_summary(spark, worked_feed, "r")
    with pytest.raises(ValueError, match="stop_id '404'"):
        predictions.stop_arrivals(spark, worked_feed, "R", "404")


def test_route_summary_is_equal_for_double_and_integer_delays(worked):
    double_delays_df = worked.withColumn(
        "predicted_delay_seconds", col("predicted_delay_seconds").cast("double")
    )
    assert_rows_equal(
        route_reports.summarize_routes(double_delays_df),
        route_reports.summarize_routes(worked).collect(),
    )
