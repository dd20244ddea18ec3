"""Check that small batches stay cheap as history grows, and that the cost of a skewed key is linear in its size."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stopclock import Feed
from stopclock.operators import nearest
from stopclock.operators.incremental import DelayTable
from stopclock.operators.matching import Schedule, match_schedule
from stopclock.operators.nearest import MAX_SPANS_PER_PING, TripSpanIndex
from stopclock.plans.features import delay_features
from stopclock.storage.tables import materialize
from stopclock.storage.versions import BatchLog
from stopclock.streaming.sinks import deduplicate_across_batches
from tests.compare import assert_rows_equal
from tests.settings import spark_settings


def list_data_files(directory):
    return {(file, file.stat().st_mtime_ns) for file in directory.rglob("*.parquet")}


def test_batch_log_reads_compacted_runs_and_supports_time_travel(spark, tmp_path):
    log = BatchLog(str(tmp_path), lambda df: df.agg(F.sum("id").alias("id")), fan_in=2)
    with pytest.raises(FileNotFoundError):
        log.read(spark)
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        log.append(batch_id, spark.range(10**batch_id, 10**batch_id + 1))
    assert log.size(spark) == 6
    assert_rows_equal(log.read(spark), [(1111,), (110_000,)])
    assert_rows_equal(log.read(spark, 3), [(11,), (100,)])


def test_new_batch_updates_existing_delays_without_rewriting_files(
    spark, worked_feed, tmp_path
):
    feed = Feed(worked_feed)
    table = DelayTable(str(tmp_path))
    matched = match_schedule(feed.pings(spark), feed.timetable(spark))
    table.update("most", matched.filter("id != 1"))
    files_before = list_data_files(tmp_path)
    table.update("late", matched.filter("id = 1"))
    files_after = list_data_files(tmp_path)
    for batch_name in ("late", "most"):
        table.update(batch_name, matched)
    assert files_before < files_after == list_data_files(tmp_path)
    expected = delay_features(spark, worked_feed)
    assert_rows_equal(table.read(spark).select(*expected.columns), expected.collect())
    # The late ping moves the trip's start from 08:12 (scheduled 08:10) to 08:02 (scheduled 08:00).
    assert table.read(spark).filter("id = 2").select(
        "previous_delay_seconds", "change_type"
    ).first() == (60, "same")


def test_deduplication_prunes_ledger_scan_to_batch_slots(spark, tmp_path, capsys):
    def make_pings(*ids):
        return spark.createDataFrame(
            [(ping_id, 900 * ping_id) for ping_id in ids], "id bigint, timestamp bigint"
        )

    deduplicate_across_batches(make_pings(1, 2, 500), 0, str(tmp_path))
    new_pings = deduplicate_across_batches(make_pings(2, 3), 1, str(tmp_path))
    assert [row.id for row in new_pings.collect()] == [3]
    new_pings.explain("formatted")
    plan = capsys.readouterr().out
    assert "In(ledger_slot, [2,3])" in plan and re.search(
        "PartitionFilters: .*1970-01-01", plan
    )


def test_batch_is_matched_against_pruned_schedule(spark, small_feed):
    feed = Feed(small_feed)
    schedule = Schedule.of(feed.timetable(spark)).stored()
    batch = materialize(feed.pings(spark).orderBy("id").limit(20), "batch")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pruned_schedule = schedule.around(batch)
        for name in ("visits", "by_time", "by_sequence"):
            assert (
                getattr(pruned_schedule, name).count()
                < getattr(schedule, name).count() / 2
            )
            assert (
                "SortMergeJoin"
                not in getattr(pruned_schedule, name)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
        assert_rows_equal(pruned_schedule.match(batch), schedule.match(batch).collect())


@pytest.mark.parametrize("calls", [200, 2000])
def test_span_join_fan_out_is_bounded_on_skewed_key(spark, monkeypatch, calls):
    timetable = spark.range(calls + 2).selectExpr(
        "id AS line_no",
        f"if(id < {calls}, 'hot', 'cold') AS trip_id",
        "'s' AS stop_id",
        "id * 10 AS arrival_time_seconds",
    )
    pings = spark.range(-50, 3 * calls).selectExpr(
        "if(id % 3 = 0, 'cold', 'hot') AS trip", "id * 7 AS seconds"
    )
    span_index = TripSpanIndex.of(timetable, "stop_id")
    join_keys = (col("trip"), lit("s"), col("seconds"))
    for trip, seconds, visit in span_index.add_visit(pings, *join_keys).collect():
        first, last = (0, calls - 1) if trip == "hot" else (calls, calls + 1)
        assert visit.arrival_time_seconds == 10 * min(
            max((seconds + 4) // 10, first), last
        )

    monkeypatch.setattr(nearest, "span_covers", lambda seconds: lit(True))
    assert span_index.add_visit(pings, *join_keys).count() <= pings.count() * (
        MAX_SPANS_PER_PING / 10 + 2
    )
