"""Test the iterative and approximate jobs against brute-force results or their documented error bounds."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import count, permutations
from statistics import fmean, mean, pstdev, pvariance

import pytest

from stopclock.operators import recovery
from stopclock.operators.clipping import clip_histogram
from stopclock.plans import exploration, matching, operations, predictions, sql
from tests import feeds
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_records
from tests.costs import count_shuffled_rows


def group_values(records, key_fn, value_field):
    groups = defaultdict(list)
    for record in records:
        if record[value_field] is not None:
            groups[key_fn(record)].append(record[value_field])
    return groups


def get_delays_by_route(feed):
    return group_values(
        fetch_sql_records("route_predictions", feed),
        lambda row: row["route_id"],
        "predicted_delay_minutes",
    )


def assert_near_quantile(estimate, values, quantile):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.001) * len(values) - 1
    )


def test_sigma_clipping_matches_iterative_filtering(spark, rough_feed):
    expected = []
    for route, delays in get_delays_by_route(rough_feed).items():
        retained_delays = [Fraction(round(minutes * 60), 60) for minutes in delays]
        for num_passes in count():
            mean_delay, variance = mean(retained_delays), pvariance(retained_delays)
            inliers = [
                delay
                for delay in retained_delays
                if (delay - mean_delay) ** 2 <= 9 * variance
            ]
            if inliers == retained_delays:
                break
            retained_delays = inliers
        stats = map(
            float,
            (
                mean_delay,
                pstdev(retained_delays),
                min(retained_delays),
                max(retained_delays),
            ),
        )
        expected.append((route, len(delays), len(retained_delays), num_passes, *stats))
    assert max(row[3] for row in expected) > 1
    assert_rows_equal(predictions.clipped_route_delay(spark, rough_feed), expected)


def test_sigma_clipping_keeps_delay_at_exactly_three_sigma():
    assert clip_histogram([(0, 9), (7, 1)])["kept_delays"] == 10
    assert clip_histogram([(0, 10), (7, 1)])["kept_delays"] == 10


@pytest.mark.parametrize(("origin", "start"), [(None, 28800), ("007", 0)])
def test_earliest_arrivals_match_brute_force_search(spark, rough_feed, origin, start):
    stop_times = fetch_sql_records("timetable_prepare", rough_feed)
    stop_times = [
        row
        for row in stop_times
        if None not in (row["trip_id"], row["stop_id"], row["stop_sequence"])
    ]
    legs = [
        (
            boarding["stop_id"],
            boarding["departure_time_seconds"],
            alighting["stop_id"],
            alighting["arrival_time_seconds"],
        )
        for boarding, alighting in permutations(stop_times, 2)
        if boarding["trip_id"] == alighting["trip_id"]
        and boarding["stop_sequence"] < alighting["stop_sequence"]
    ]
    legs = [leg for leg in legs if None not in leg]
    line_nos_by_stop = group_values(stop_times, lambda row: row["stop_id"], "line_no")
    best_arrivals = {
        origin
        or min(
            line_nos_by_stop, key=lambda stop: (-len(line_nos_by_stop[stop]), stop)
        ): (start, 0)
    }
    for num_legs in count(1):
        previous_arrivals = dict(best_arrivals)
        for source, departure, target, arrival in legs:
            if (
                source in previous_arrivals
                and previous_arrivals[source][0]
                <= departure
                <= arrival
                < best_arrivals.get(target, (math.inf,))[0]
            ):
                best_arrivals[target] = (arrival, num_legs)
        if best_arrivals == previous_arrivals:
            break
    assert num_legs > 2
    expected = [
        (stop, arrival, (arrival - start) / 60, num_legs)
        for stop, (arrival, num_legs) in best_arrivals.items()
    ]
    assert_rows_equal(
        operations.earliest_arrival(spark, rough_feed, origin, start), expected
    )


def test_trip_recovery_is_exact_with_skewed_hub_stop(spark, tmp_path):
    rng = random.Random(5)
    stop_patterns = [
        rng.sample(["hub"] * 3 + [f"{route}-{stop}" for stop in range(6)], 9)
        for route in range(10)
    ]
    timetable, pings = [], []
    for trip in range(150):
        start = 300 * rng.randrange(60, 200)
        stop_times = [
            (stop, start + 120 * sequence)
            for sequence, stop in enumerate(rng.choice(stop_patterns))
        ]
        timetable += [
            (f"t{trip}", stop, seconds, feeds.format_gtfs_time(seconds))
            for stop, seconds in stop_times
        ]
        # Some runs are observed only at the hub, and some have so much jitter that no trip matches well.
        jitter_minutes = rng.choice([1, 3, 120])
        for stop, seconds in rng.sample(stop_times, rng.choice([1, 2, 9])):
            timestamp = (
                feeds.to_epoch_seconds("00:00")
                + seconds
                + 60 * rng.randrange(jitter_minutes)
            )
            pings.append(
                feeds.make_ping(
                    len(pings), f"unknown {trip}", stop, None, timestamp=timestamp
                )
            )
    feed = feeds.write_feed(
        tmp_path, vehicle_positions=pings, stop_times=feeds.visits(*timetable)
    )
    assert_matches_sql(
        matching.run_trip_recovery(spark, feed),
        sql.load_statement("run_trip_recovery"),
        feed,
    )


def test_trip_recovery_candidate_pairs_scale_linearly_with_duplicate_departures(
    spark, tmp_path_factory, monkeypatch
):
    original_visits_around = recovery._visits_around
    pair_counts = []

    def spy_visits_around(*args):
        pair_counts.append(original_visits_around(*args).count())
        return original_visits_around(*args)

    monkeypatch.setattr(recovery, "_visits_around", spy_visits_around)
    for num_trips in (60, 480):
        rng, timetable, pings = random.Random(6), [], []
        for trip in range(num_trips):
            start = 21_600 + 60 * (trip % 20)
            for sequence, stop in enumerate(
                [f"{trip % 3}-first", "hub", f"{trip % 3}-last"]
            ):
                seconds = start + 120 * sequence
                timetable.append(
                    (f"t{trip}", stop, sequence, feeds.format_gtfs_time(seconds))
                )
                timestamp = (
                    feeds.to_epoch_seconds("00:00") + seconds + rng.randrange(180)
                )
                pings.append(
                    feeds.make_ping(
                        len(pings), f"unknown {trip}", stop, None, timestamp=timestamp
                    )
                )
        feed_dir = tmp_path_factory.mktemp("repeats")
        feed = feeds.write_feed(
            feed_dir, vehicle_positions=pings, stop_times=feeds.visits(*timetable)
        )
        assert_matches_sql(
            matching.run_trip_recovery(spark, feed),
            sql.load_statement("run_trip_recovery"),
            feed,
        )
    assert 0 < pair_counts[1] < 10 * pair_counts[0]


def test_trip_recovery_does_not_shuffle_run_trip_pairs_with_distinct_departures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recovery, "_VISITS_PER_SHARD", 500, raising=False)
    monkeypatch.setattr(recovery, "_PAIRS_AT_ONCE", 100, raising=False)
    num_trips = 500
    rng = random.Random(7)
    timetable = []
    pings = []
    for trip in range(num_trips):
        for sequence, stop in enumerate(["first", "last"]):
            seconds = 30_000 + trip + 120 * sequence
            timetable.append(
                (f"t{trip}", stop, sequence, feeds.format_gtfs_time(seconds))
            )
            timestamp = (
                feeds.to_epoch_seconds("00:00")
                + 30_000
                + 600 * sequence
                + rng.randrange(60)
            )
            pings.append(
                feeds.make_ping(
                    len(pings), f"unknown {trip}", stop, None, timestamp=timestamp
                )
            )
    feed = feeds.write_feed(
        tmp_path, vehicle_positions=pings, stop_times=feeds.visits(*timetable)
    )
    get_recovered_trips = cache(lambda: matching.run_trip_recovery(spark, feed))
    assert count_shuffled_rows(spark, get_recovered_trips) < num_trips * num_trips / 4
    assert_matches_sql(
        get_recovered_trips(), sql.load_statement("run_trip_recovery"), feed
    )


def test_delay_attribution_satisfies_ridge_normal_equations(spark, rough_feed):
    fitted_effects = {
        (row.factor, row.level): row
        for row in operations.delay_attribution(spark, rough_feed).collect()
    }
    pings = fetch_sql_records("service_day_delay", rough_feed)
    pings = [row for row in pings if None not in (row["route_id"], row["stop_id"])]
    global_mean = fmean(row["relative_delay_seconds"] / 60 for row in pings)
    delays = defaultdict(list)
    partial_residual_sums = defaultdict(float)
    for row in pings:
        hour = str(row["arrival_time_seconds"] // 3600)
        levels = [("route", row["route_id"]), ("stop", row["stop_id"]), ("hour", hour)]
        delay = row["relative_delay_seconds"] / 60
        for level in levels:
            delays[level].append(delay)
            other_effects = sum(
                fitted_effects[other].effect_minutes
                for other in levels
                if other != level
            )
            partial_residual_sums[level] += delay - global_mean - other_effects
    assert fitted_effects.keys() == delays.keys()
    for level, row in fitted_effects.items():
        expected = (
            len(delays[level]),
            fmean(delays[level]),
            partial_residual_sums[level] / (len(delays[level]) + 10),
        )
        assert row[2:] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    "job",
    [
        operations.earliest_arrival,
        operations.delay_attribution,
        exploration.approx_daily_profile,
    ],
)
def test_empty_feed_returns_no_rows(spark, empty_feed, job):
    assert job(spark, empty_feed).collect() == []


def test_approx_route_quantiles_are_within_error_bounds(spark, rough_feed):
    delays = get_delays_by_route(rough_feed)
    routes = predictions.approx_route_quantiles(spark, rough_feed).collect()
    assert {route.route_id for route in routes} == delays.keys()
    for route in routes:
        values = delays[route.route_id]
        assert route.known_delays == len(values)
        assert (route.min_delay_minutes, route.max_delay_minutes) == (
            min(values),
            max(values),
        )
        for column, quantile in predictions.TAIL_QUANTILES.items():
            assert_near_quantile(route[column], values, quantile)


def test_approx_feature_quartiles_are_within_error_bounds(spark, rough_feed):
    dated_records = [
        row
        for row in fetch_sql_records("numeric_feature_values", rough_feed)
        if row["datetime"]
    ]
    groups = group_values(
        dated_records, lambda row: (row["datetime"].date(), row["feature"]), "value"
    )
    rows = exploration.approx_feature_quartiles(spark, rough_feed).collect()
    assert {row[:2] for row in rows} == groups.keys()
    for row in rows:
        values = groups[row[:2]]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_near_quantile(estimate, values, quantile)


def test_approx_distinct_counts_are_within_five_percent(spark, medium_feed):
    pings_by_period = defaultdict(list)
    for row in fetch_sql_records("positions_clean", medium_feed):
        if row["datetime"]:
            pings_by_period["all"].append(row)
            pings_by_period[str(row["datetime"].date())].append(row)
    profile = exploration.approx_daily_profile(spark, medium_feed).collect()
    assert {row.local_date: row.row_count for row in profile} == {
        period: len(rows) for period, rows in pings_by_period.items()
    }
    for row in profile:
        id_columns = ("id", "trip_id", "vehicle_id", "stop_id", "route_id")
        exact_counts = [
            len({ping[column] for ping in pings_by_period[row.local_date]} - {None})
            for column in id_columns
        ]
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)
