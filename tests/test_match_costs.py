"""Check that the fallback stages of a materialized match shuffle only the pings and timetable rows they need."""

import pytest
from pyspark.sql.functions import col

from stopclock import Feed, frames
from stopclock.operators.matching import TIME_ONLY_RULES, MatchRules
from stopclock.plans import inputs
from tests import feeds
from tests.compare import assert_rows_equal
from tests.costs import count_shuffled_rows
from tests.settings import spark_settings

ROWS = 2000


@pytest.fixture(autouse=True)
def scans_fill_all_cores(monkeypatch):
    monkeypatch.setattr(inputs, "fill_cores", lambda df: df)


def test_suspect_and_unmatched_pings_each_need_one_extra_shuffle(spark, tmp_path):
    pings = [
        feeds.make_ping(
            ping_id,
            "t",
            "s" if ping_id % 2 else "elsewhere",
            "11:00:00",
            current_stop_sequence="1",
        )
        for ping_id in range(ROWS)
    ]
    feed = feeds.write_feed(
        tmp_path,
        vehicle_positions=pings,
        stop_times=feeds.visits(("t", "s", 1, "08:00:00")),
    )
    assert (
        count_shuffled_rows(spark, lambda: inputs.materialize_matches(spark, feed))
        < 2.1 * ROWS
    )


def test_sequence_fallback_does_not_shuffle_unreferenced_timetable_rows(
    spark, tmp_path
):
    pings = [
        feeds.make_ping(1, "t7", "elsewhere", "08:00:00", current_stop_sequence="1")
    ]
    timetable = feeds.visits(
        *((f"t{trip}", "s", 1, "08:00:00") for trip in range(ROWS))
    )
    feed = feeds.write_feed(tmp_path, vehicle_positions=pings, stop_times=timetable)
    baseline_count = count_shuffled_rows(
        spark, lambda: inputs.materialize_matches(spark, feed, rules=TIME_ONLY_RULES)
    )
    assert (
        count_shuffled_rows(spark, lambda: inputs.materialize_matches(spark, feed))
        - baseline_count
        < ROWS / 10
    )
    assert [
        row.stop_id_seq for row in inputs.materialize_matches(spark, feed).collect()
    ] == ["s"]


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_prefilter_has_no_false_negatives_with_saturated_bitmap_or_different_key_type(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", 3)
    filtered_df = frames.prefilter_by_keys(
        spark.range(ROWS), spark.range(0, ROWS, 10), id=col("id").cast(kind)
    )
    assert {row.id for row in filtered_df.collect()} >= set(range(0, ROWS, 10))


def test_materialized_matches_preserve_local_timestamps(spark, worked_feed):
    feed = Feed(worked_feed, timezone="Europe/Lisbon")
    materialized_df = inputs.materialize_matches(spark, feed)
    lazy_df = inputs.load_matched_pings(spark, feed)
    assert materialized_df.dtypes == lazy_df.dtypes
    assert_rows_equal(materialized_df, lazy_df.collect())


def test_sort_partition_count_scales_with_ping_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_SORT", ROWS // 5)
    pings = [
        feeds.make_ping(ping_id, f"t{ping_id}", "s", "08:00:00")
        for ping_id in range(ROWS)
    ]
    feed = feeds.write_feed(
        tmp_path,
        vehicle_positions=pings,
        stop_times=feeds.visits(("t1", "s", 1, "08:00:00")),
    )
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with spark_settings(spark, settings):
        original_conf = spark.conf.getAll
        files = inputs.materialize_matches(spark, feed, "id").inputFiles()
        assert spark.conf.getAll == original_conf
    assert sum("paired" in file for file in files) == 5


@pytest.mark.parametrize("by_sequence", ["ignore", "report", "fill"])
def test_lean_match_prunes_unrequested_timetable_columns(
    spark, rough_feed, by_sequence
):
    columns = ("id", "arrival_time_seconds")
    rules = MatchRules(by_sequence=by_sequence)
    materialized_df = inputs.materialize_matches(
        spark, rough_feed, *columns, rules=rules, lean=True
    )
    written_columns = spark.read.parquet(
        *materialized_df.inputFiles(), mergeSchema=True
    ).columns
    assert not {
        "arrival_time",
        "departure_time",
        "departure_time_seconds",
        "stop_sequence",
    } & set(written_columns)
    assert_rows_equal(
        materialized_df,
        inputs.load_matched_pings(spark, rough_feed, rules).select(*columns).collect(),
    )
