"""Test that stored pings are scanned only by the steps that need them, without losing edge-case pings."""

import pytest
from pyspark.sql.functions import col, udf

from stopclock import Feed
from stopclock.operators.cleaning import clean_pings
from stopclock.operators.matching import MatchRules, Schedule, match_schedule
from stopclock.plans import training
from stopclock.plans.workflow import Workflow, run_workflow
from stopclock.storage.tables import materialize_parts
from stopclock.streaming.matching import match_pings
from stopclock.streaming.sinks import run_until_caught_up
from stopclock.streaming.sources import read_ping_stream
from tests import feeds
from tests.compare import assert_rows_equal
from tests.costs import count_rows_read

PINGS = 2000

# Synthetic data: an on-time, a suspect and an unmatched ping, plus pings missing a join key or a time.
EDGE_CASE_PINGS = [
    feeds.make_ping(1, "early", "s", "08:01:00", current_stop_sequence="1"),
    feeds.make_ping(2, "early", "s", "11:01:00", current_stop_sequence="1"),
    feeds.make_ping(3, "early", "elsewhere", "08:01:00", current_stop_sequence="1"),
    feeds.make_ping(4, None, "s", "08:01:00", current_stop_sequence="1"),
    feeds.make_ping(5, "early", None, "08:01:00", current_stop_sequence="1"),
    feeds.make_ping(6, "early", "untimed", "08:01:00", current_stop_sequence="n/a"),
    feeds.make_ping(7, "early", "s", "08:01:00") | {"timestamp": None},
]
TIMETABLE = feeds.visits(
    ("early", "s", 1, "08:00:00"),
    ("early", "untimed", 2, None),
    ("late", "s", 1, "11:00:00"),
)


@pytest.fixture(scope="module")
def busy_feed(tmp_path_factory):
    """Write a feed with many on-time pings and a few edge cases."""
    pings = EDGE_CASE_PINGS + [
        feeds.make_ping(10 + i, "early", "s", "08:01:00")
        for i in range(PINGS - len(EDGE_CASE_PINGS))
    ]
    return feeds.write_feed(
        tmp_path_factory.mktemp("busy"), vehicle_positions=pings, stop_times=TIMETABLE
    )


def run_streaming_match(spark, feed, output_dir):
    pings_df = clean_pings(read_ping_stream(spark, f"{feed}/vehicle_positions*"))
    run_until_caught_up(
        match_pings(pings_df, Feed(feed).timetable(spark), str(output_dir))
    )
    return spark.read.parquet(f"{output_dir}/matched").drop("batch_no")


def test_materialize_parts_writes_without_sort_and_prunes_on_read(spark):
    df = spark.range(100, numPartitions=1)
    original_conf = spark.conf.getAll
    parts = materialize_parts(
        df, "rows", {"few": col("id") % 10 == 0, "many": col("id") % 10 > 0}
    )
    assert spark.conf.getAll == original_conf
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert count_rows_read(spark, lambda: parts["few"]) == 10
    assert_rows_equal(parts["few"].union(parts["many"]), df.collect())


def test_training_table_does_not_rescan_on_time_pings_when_rematching(spark, busy_feed):
    # Expected scans: row count, join, check for any match, group statistics, features, CSV export and result.
    assert (
        count_rows_read(spark, lambda: training.training_table_build(spark, busy_feed))
        < 7.5 * PINGS
    )


@pytest.mark.parametrize(
    "pings",
    [[], EDGE_CASE_PINGS[:1], EDGE_CASE_PINGS * 2],
    ids=["none", "punctual", "odd and repeated"],
)
def test_partitioned_materialized_match_equals_lazy_match(spark, tmp_path, pings):
    feed = Feed(
        feeds.write_feed(tmp_path, vehicle_positions=pings, stop_times=TIMETABLE)
    )
    schedule = Schedule.of(feed.timetable(spark), MatchRules(by_sequence="fill"))
    materialized_df = schedule.match_and_store(feed.pings(spark))
    lazy_df = schedule.match(feed.pings(spark))
    assert materialized_df.dtypes == lazy_df.dtypes
    assert_rows_equal(materialized_df, lazy_df.collect())


def test_workflow_does_not_rescan_outputs_for_row_counts(spark, busy_feed, tmp_path):
    # Expected scans: cleaning, ID comparison, join, write, group statistics, features and CSV export.
    assert (
        count_rows_read(
            spark, lambda: run_workflow(spark, busy_feed, str(tmp_path), "training")
        )
        < 7.5 * PINGS
    )


@pytest.mark.filterwarnings("ignore:The timetable knows")
@pytest.mark.parametrize(
    ("pings", "timetable"),
    [([], TIMETABLE), (EDGE_CASE_PINGS, []), (EDGE_CASE_PINGS * 2, TIMETABLE)],
    ids=["no pings", "no timetable", "odd and repeated"],
)
def test_workflow_records_written_row_counts(spark, tmp_path, pings, timetable):
    feed = Feed(
        feeds.write_feed(
            tmp_path / "feed", vehicle_positions=pings, stop_times=timetable
        )
    )
    workflow = Workflow(spark, feed, str(tmp_path / "output"))
    workflow.run(stop_after="features")
    row_counts = {
        record["stage"]: record["row_count"] for record in workflow.finished()
    }
    assert list(row_counts.values()) == [
        len(pings),
        len(timetable),
        len(pings),
        len(pings),
    ]
    assert row_counts == {stage: workflow.output(stage).count() for stage in row_counts}
    lazy_df = match_schedule(feed.pings(spark), feed.timetable(spark))
    assert workflow.output("matched").dtypes == lazy_df.dtypes
    assert_rows_equal(workflow.output("matched"), lazy_df.collect())


def test_streaming_match_does_not_rescan_micro_batch_when_rematching(
    spark, busy_feed, tmp_path
):
    # Expected scans: batch materialization, join key sizing, trip listing, join, write and result.
    assert (
        count_rows_read(spark, lambda: run_streaming_match(spark, busy_feed, tmp_path))
        < 6.5 * PINGS
    )


def test_materialized_schedule_scans_source_once(spark, busy_feed):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row(_):
        rows_scanned.add(1)
        return True

    instrumented_df = (
        Feed(busy_feed)
        .timetable(spark)
        .filter(udf(count_row, "boolean").asNondeterministic()("line_no"))
    )
    Schedule.of(instrumented_df).stored()
    assert rows_scanned.value == len(TIMETABLE)


@pytest.mark.parametrize(
    "pings", [[], EDGE_CASE_PINGS * 2], ids=["none", "odd and repeated"]
)
def test_streaming_match_equals_batch_match_for_edge_cases(spark, tmp_path, pings):
    feed = feeds.write_feed(
        tmp_path / "feed", vehicle_positions=pings, stop_times=TIMETABLE
    )
    streamed_df = run_streaming_match(spark, feed, tmp_path)
    batch_df = match_schedule(Feed(feed).pings(spark), Feed(feed).timetable(spark))
    assert streamed_df.dtypes == batch_df.dtypes
    assert_rows_equal(streamed_df, batch_df.collect())
