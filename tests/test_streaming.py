"""Streaming tests: each query reads three shuffled batches, restarts after each, and replays one micro-batch."""

import random
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from stopclock import Feed
from stopclock.models.forest import Forest
from stopclock.operators.arrivals import project_arrivals
from stopclock.operators.cleaning import clean_pings
from stopclock.operators.features import add_all_features
from stopclock.plans.inputs import load_model_inputs
from stopclock.plans.training import delay_model_publish
from stopclock.schemas import PING_COLUMNS, SNAPSHOT_SCHEMA
from stopclock.streaming import delays, ingest, matching, sources, vehicles
from stopclock.streaming.sinks import run_until_caught_up
from tests import feeds, plain
from tests.compare import assert_matches_records, assert_rows_equal, fetch_sql_records


class StreamHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = folder / "landing"
        self.output = folder / "output"
        self.landing.mkdir()

    def run(self, batches, write_batch, job):
        for batch_index, rows in enumerate(batches):
            write_batch(batch_index, rows)
            run_until_caught_up(job(str(self.output)))
            if batch_index == 1:
                self.forget_last_commit()
        return str(self.output)

    def run_table(self, table_name, batches, job):
        def write_batch(batch_index, rows):
            pq.write_table(
                feeds.make_arrow_table(table_name, rows),
                self.landing / f"{batch_index}.parquet",
            )

        return self.run(batches, write_batch, job)

    def run_pings(self, batches, job, *static_inputs, **options):
        pings_df = clean_pings(sources.read_ping_stream(self.spark, str(self.landing)))
        return self.run_table(
            "vehicle_positions",
            batches,
            lambda path: job(pings_df, *static_inputs, path, **options),
        )

    def forget_last_commit(self):
        """Delete the checkpoint commit for batch 1 to simulate a crash between writing and committing it."""
        for commit_file in (self.output / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def split_into_shuffled_batches(feed, table_name="vehicle_positions"):
    rows = feeds.read_rows(feed, table_name)
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def group_records(records, *key_columns):
    groups = defaultdict(list)
    for record in records:
        key = tuple(record[column] for column in key_columns)
        if None not in key:
            groups[key].append(record)
    return groups


def get_non_null_values(records, column):
    return [record[column] for record in records if record[column] is not None]


def group_timed_pings_by_vehicle(feed):
    pings_by_id = {
        ping["id"]: ping
        for ping in fetch_sql_records("positions_clean", feed)
        if ping["datetime"]
    }
    return group_records(
        sorted(pings_by_id.values(), key=lambda ping: (ping["timestamp"], ping["id"])),
        "vehicle_id",
    )


def test_dumps_are_ingested_exactly_once(spark, rough_feed, stream):
    def write_batch(_, files):
        for file in files:
            (stream.landing / file["file_name"]).write_bytes(file["content"].encode())

    dumps_df = sources.read_dump_stream(spark, str(stream.landing))
    batches = split_into_shuffled_batches(rough_feed, "position_files")
    output = stream.run(
        batches, write_batch, lambda path: ingest.ingest_dumps(dumps_df, path)
    )

    files = feeds.read_rows(rough_feed, "position_files")
    records = [
        {"file_name": file["file_name"], "ping": ping}
        for file, ping in plain.dump_records(files)
    ]
    ingested_df = spark.read.parquet(f"{output}/pings").select(
        "file_name", *PING_COLUMNS
    )
    assert_matches_records(
        ingested_df,
        [{**record, **record["ping"]} for record in records if record["ping"]],
    )
    expected = []
    for (file_name,), file_records in group_records(records, "file_name").items():
        pings = get_non_null_values(file_records, "ping")
        speeds = get_non_null_values(pings, "speed")
        times = get_non_null_values(pings, "datetime")
        min_max_stats = (
            max(speeds, default=None),
            min(times, default=None),
            max(times, default=None),
        )
        expected.append(
            (
                file_name,
                len(pings),
                len(file_records) - len(pings),
                len(speeds),
                *min_max_stats,
            )
        )
    assert_rows_equal(ingest.read_ingest_report(spark, output), expected)


def test_deduplicates_reports_across_overlapping_snapshots(spark, rough_feed, stream):
    snapshots_df = sources.read_table_stream(
        spark, str(stream.landing), SNAPSHOT_SCHEMA
    )
    batches = split_into_shuffled_batches(rough_feed, "realtime_snapshots")
    output = stream.run_table(
        "realtime_snapshots",
        batches,
        lambda path: ingest.collect_reports(snapshots_df, path),
    )
    reports = plain.extract_vehicle_reports(
        feeds.read_rows(rough_feed, "realtime_snapshots")
    )
    reports = [row for row in reports if row["datetime"]]
    reports.sort(key=lambda row: (row["snapshot_id"], row["entity_index"]))
    report_groups = group_records(reports, "vehicle_id", "timestamp").values()
    expected = [{**group[0], "times_seen": len(group)} for group in report_groups]
    assert_matches_records(ingest.read_reports(spark, output), expected)


def test_streaming_schedule_matches_equal_batch_results(spark, rough_feed, stream):
    output = stream.run_pings(
        split_into_shuffled_batches(rough_feed),
        matching.match_pings,
        Feed(rough_feed).timetable(spark),
    )
    expected = fetch_sql_records("schedule_match", rough_feed)
    assert_matches_records(
        spark.read.parquet(f"{output}/matched").select(*expected[0]), expected
    )


def test_streaming_scores_equal_batch_results(spark, rough_feed, stream, tmp_path):
    model_dir = f"{tmp_path}/model"
    delay_model_publish(spark, rough_feed, model_dir)
    timetable = Feed(rough_feed).timetable(spark)
    output = stream.run_pings(
        split_into_shuffled_batches(rough_feed),
        matching.score_pings,
        timetable,
        model_dir=model_dir,
    )
    streamed_df = spark.read.parquet(f"{output}/scored").drop("batch_no")
    features_df = add_all_features(load_model_inputs(spark, rough_feed, "stop_id"))
    batch_df = project_arrivals(Forest.load(spark, model_dir).score(features_df))
    assert_rows_equal(streamed_df, batch_df.select(*streamed_df.columns).collect())


def test_trip_delay_stats_update_when_trip_start_changes(spark, rough_feed, stream):
    output = stream.run_pings(
        split_into_shuffled_batches(rough_feed),
        delays.track_trip_delays,
        Feed(rough_feed).timetable(spark),
    )
    expected = []
    for (trip_id,), rows in group_records(
        fetch_sql_records("delay_features", rough_feed), "trip_id"
    ).items():
        delay_minutes = get_non_null_values(rows, "arrival_delay_minutes")
        start_times = (
            rows[0]["trip_start_scheduled_seconds"],
            rows[0]["trip_start_actual_seconds"],
        )
        delay_stats = (
            agg_func(delay_minutes) if delay_minutes else None
            for agg_func in (fmean, min, max)
        )
        expected.append(
            (trip_id, len(rows), len(delay_minutes), *start_times, *delay_stats)
        )
    assert_rows_equal(delays.read_trip_delays(spark, output), expected)


def test_route_windows_count_each_ping_once(spark, rough_feed, stream):
    timetable = Feed(rough_feed).timetable(spark)
    output = stream.run_pings(
        split_into_shuffled_batches(rough_feed), delays.track_route_windows, timetable
    )
    pings = [
        {**row, "window": row["timestamp"] // 900 * 900}
        for row in fetch_sql_records("service_day_delay", rough_feed)
    ]
    expected = []
    for group_key, rows in group_records(pings, "route_id", "window").items():
        delay_seconds = get_non_null_values(rows, "delay_seconds")
        on_time_pct = 100 * fmean(abs(delay) <= 60 for delay in delay_seconds)
        expected.append(
            (
                *group_key,
                len(rows),
                fmean(delay_seconds) / 60,
                max(delay_seconds) / 60,
                on_time_pct,
            )
        )
    assert_rows_equal(delays.read_route_windows(spark, output), expected)


def test_out_of_order_ping_does_not_overwrite_latest_report(spark, rough_feed, stream):
    output = stream.run_pings(
        split_into_shuffled_batches(rough_feed), vehicles.track_latest_reports
    )
    expected = [
        pings[-1] for pings in group_timed_pings_by_vehicle(rough_feed).values()
    ]
    assert_matches_records(vehicles.read_latest_reports(spark, output), expected)


def test_sessionization_matches_reference_implementation(spark, rough_feed, stream):
    output = stream.run_pings(
        split_into_shuffled_batches(rough_feed), vehicles.track_sessions
    )
    sessions = []
    for pings in group_timed_pings_by_vehicle(rough_feed).values():
        for previous, ping in zip([None, *pings], pings):
            if previous is None or ping["timestamp"] - previous["timestamp"] > 600:
                sessions.append([])
            sessions[-1].append(ping)
    expected = [
        (
            session[0]["vehicle_id"],
            session[0]["timestamp"],
            session[-1]["timestamp"],
            len(session),
            len(set(get_non_null_values(session, "trip_id"))),
        )
        for session in sessions
    ]
    assert_rows_equal(vehicles.read_sessions(spark, output), expected)


def test_late_arriving_ping_merges_sessions_across_utc_midnight(spark, stream):
    midnight = 20400 * 86400

    def make_pings(*offsets):
        return [
            feeds.make_ping(
                offset, f"trip {offset > 0}", "s", None, timestamp=midnight + offset
            )
            for offset in offsets
        ]

    output = stream.run_pings(
        [[], make_pings(-700, 500, 1101), make_pings(-100, 500)],
        vehicles.track_sessions,
    )
    expected = [
        ("V", midnight - 700, midnight + 500, 3, 2),
        ("V", midnight + 1101, midnight + 1101, 1, 1),
    ]
    assert_rows_equal(vehicles.read_sessions(spark, output), expected)
