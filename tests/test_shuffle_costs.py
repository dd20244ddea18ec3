"""Test that pings are shuffled minimally and stored compressed, even if the timetable is too large to broadcast."""

import gzip

import pytest

from stopclock import Feed
from stopclock.operators.cleaning import clean_pings
from stopclock.operators.features import GroupStats
from stopclock.operators.incremental import PingArchive
from stopclock.operators.matching import MatchRules, Schedule
from stopclock.operators.transfers import summarize_transfers
from stopclock.plans import (
    exploration,
    features,
    inputs,
    matching,
    operations,
    training,
)
from stopclock.plans.workflow import run_workflow
from stopclock.storage.tables import materialize
from stopclock.streaming import matching as stream_matching
from stopclock.streaming.sinks import run_until_caught_up
from stopclock.streaming.sources import read_ping_stream
from tests import feeds
from tests.compare import assert_rows_equal
from tests.costs import count_shuffled_rows

PINGS = 3000


@pytest.fixture(scope="module")
def busy_feed(tmp_path_factory):
    """Write a feed with many on-time pings and a small timetable."""
    pings = [
        feeds.make_ping(i, f"t{i % 3}", f"s{i % 5}", "08:01:00") for i in range(PINGS)
    ]
    timetable = feeds.visits(
        *(
            (f"t{trip}", f"s{stop}", stop, "08:00:00")
            for trip in range(3)
            for stop in range(5)
        )
    )
    return feeds.write_feed(
        tmp_path_factory.mktemp("busy"), vehicle_positions=pings, stop_times=timetable
    )


@pytest.fixture(autouse=True)
def scans_fill_all_cores(monkeypatch):
    monkeypatch.setattr(inputs, "fill_cores", lambda df: df)


def stream_clean_pings(spark, feed, base_dir):
    Feed(feed).raw_pings(spark).write.parquet(f"{base_dir}/landing")
    return clean_pings(read_ping_stream(spark, f"{base_dir}/landing"))


def read_csv_headers(csv_dir):
    return {
        gzip.decompress(part_file.read_bytes()).decode().splitlines()[0]
        for part_file in csv_dir.glob("part-*")
    }


@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(by_sequence="fill", one_match_per_ping=True)]
)
def test_materialized_match_equals_lazy_match(spark, rough_feed, rules):
    feed = Feed(rough_feed)
    schedule = Schedule.of(feed.timetable(spark), rules)
    pings_df = feed.pings(spark)
    materialized_df = schedule.match_and_store(pings_df)
    lazy_df = schedule.match(pings_df)
    assert materialized_df.dtypes == lazy_df.dtypes
    assert_rows_equal(materialized_df, lazy_df.collect())


def test_materialized_match_shuffles_on_time_pings_once(spark, busy_feed):
    assert (
        PINGS
        <= count_shuffled_rows(
            spark, lambda: inputs.materialize_checked_matches(spark, busy_feed)
        )
        < 1.5 * PINGS
    )


def test_exploration_writes_features_as_gzipped_csv_with_header(
    spark, worked_feed, tmp_path
):
    exploration.exploration_report(spark, worked_feed, str(tmp_path))
    (header,) = read_csv_headers(tmp_path / "explored_features.csv")
    assert "arrival_delay_minutes" in header.split(",")


def test_small_group_stats_are_joined_without_shuffling_pings(spark, busy_feed):
    matched_df = inputs.load_model_inputs(spark, busy_feed)
    assert (
        count_shuffled_rows(
            spark, lambda: GroupStats.of(matched_df, ["route_id"]).attach(matched_df)
        )
        < PINGS / 10
    )


def test_streaming_scoring_shuffles_on_time_pings_once(spark, busy_feed, tmp_path):
    training.delay_model_publish(spark, busy_feed, f"{tmp_path}/model")
    pings_df = stream_clean_pings(spark, busy_feed, tmp_path)
    timetable_df = Feed(busy_feed).timetable(spark)

    def run_scoring():
        run_until_caught_up(
            stream_matching.score_pings(
                pings_df, timetable_df, str(tmp_path), f"{tmp_path}/model"
            )
        )
        return spark.read.parquet(f"{tmp_path}/scored")

    assert PINGS <= count_shuffled_rows(spark, run_scoring) < 1.5 * PINGS


def test_workflow_shuffles_pings_once_and_writes_gzipped_training_table(
    spark, busy_feed, tmp_path
):
    assert (
        count_shuffled_rows(
            spark, lambda: run_workflow(spark, busy_feed, str(tmp_path), "training")
        )
        < 1.5 * PINGS
    )
    (header,) = read_csv_headers(tmp_path / "training" / "training_data.csv")
    assert header.endswith(",arrival_delay_minutes")


def test_feature_table_uses_zstd_compression(spark, worked_feed):
    files = features.feature_table_build(spark, worked_feed).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_streaming_match_shuffles_on_time_pings_once(spark, busy_feed, tmp_path):
    pings_df = stream_clean_pings(spark, busy_feed, tmp_path)
    timetable_df = Feed(busy_feed).timetable(spark)

    def run_matching():
        run_until_caught_up(
            stream_matching.match_pings(pings_df, timetable_df, str(tmp_path))
        )
        return spark.read.parquet(f"{tmp_path}/matched")

    assert PINGS <= count_shuffled_rows(spark, run_matching) < 1.5 * PINGS


def test_schedule_match_shuffles_on_time_pings_once(spark, busy_feed):
    assert (
        count_shuffled_rows(spark, lambda: matching.schedule_match(spark, busy_feed))
        < 1.5 * PINGS
    )


def test_hub_transfers_are_aggregated_without_shuffling_transfer_pairs(spark):
    num_routes, arrivals_per_route = 40, 50
    events_df = spark.range(
        num_routes * arrivals_per_route, numPartitions=1
    ).selectExpr(
        "'t' AS trip_id",
        "'hub' AS stop_id",
        "DATE '2025-11-04' AS service_date",
        f"string(id % {num_routes}) AS route_id",
        "id AS arrival_time_seconds",
        "id + 5 AS arrived_seconds",
        "0L AS dwell_seconds",
    )
    trips_df = spark.sql("SELECT 't' AS trip_id, 0L AS direction_id")
    assert (
        count_shuffled_rows(spark, lambda: summarize_transfers(events_df, trips_df))
        < num_routes * arrivals_per_route * num_routes / 2
    )
    (row,) = (
        summarize_transfers(events_df, trips_df)
        .filter("from_route_id = '3' AND to_route_id = '1'")
        .collect()
    )
    assert row[4:] == (arrivals_per_route - 1, 0, 0, 38, 38)


def test_training_audit_shuffles_on_time_pings_once(spark, busy_feed, monkeypatch):
    monkeypatch.setattr(training, "fill_cores", inputs.fill_cores)
    assert (
        count_shuffled_rows(spark, lambda: training.training_audit(spark, busy_feed))
        < 1.5 * PINGS
    )


def test_approx_feature_quartiles_shuffles_on_time_pings_once(spark, busy_feed):
    assert (
        count_shuffled_rows(
            spark, lambda: exploration.approx_feature_quartiles(spark, busy_feed)
        )
        < 1.5 * PINGS
    )


def test_service_day_delay_shuffles_pings_once_by_visit_and_once_by_run(
    spark, busy_feed
):
    assert (
        PINGS
        <= count_shuffled_rows(
            spark, lambda: operations.service_day_delay(spark, busy_feed)
        )
        < 2.5 * PINGS
    )


@pytest.mark.parametrize("copies", [1, 1500])
def test_archive_upsert_shuffles_rows_once(spark, busy_feed, tmp_path, copies):
    archive = PingArchive(str(tmp_path))
    pings_df = Feed(busy_feed).pings(spark)
    archive.start_with(pings_df)
    updates_df = pings_df.filter("id = 7").selectExpr(
        "*",
        "datetime AS exported_at",
        "'late.csv' AS file_name",
        f"explode(sequence(1L, {copies})) AS record_no",
    )

    def run_upsert():
        archive.merge(
            materialize(
                updates_df.withColumn("timestamp", updates_df["record_no"]), "dump"
            )
        )
        return archive.read(spark)

    # The limit allows for an extra shuffle of just the ID column, which is needed to count the IDs.
    assert count_shuffled_rows(spark, run_upsert) < 2.5 * PINGS
    assert archive.read(spark).count() == PINGS
    assert_rows_equal(
        archive.read(spark).filter("change_type != 'kept'").select("id", "timestamp"),
        [(7, copies)],
    )
