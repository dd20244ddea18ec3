"""Test sessionization for shuffle volume, deduplication and skew from a placeholder vehicle ID."""

import random

import pytest

from stopclock.operators.cleaning import clean_pings
from stopclock.streaming import vehicles
from stopclock.streaming.sinks import deduplicate_across_batches, run_until_caught_up
from stopclock.streaming.sources import read_ping_stream
from tests import feeds
from tests.compare import assert_rows_equal
from tests.costs import count_shuffled_rows

PINGS = 2000
MIDNIGHT_EPOCH_SECONDS = 20400 * 86400


def test_shuffles_four_rows_per_ping_with_one_ping_per_time_bucket(spark, tmp_path):
    pings = [
        feeds.make_ping(i, "t", "s", None, timestamp=MIDNIGHT_EPOCH_SECONDS + 600 * i)
        for i in range(PINGS)
    ]
    for batch in (pings[: PINGS // 2], pings[PINGS // 2 :]):
        feeds.make_dataframe(spark, "vehicle_positions", batch).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")

    def run_sessionization():
        stream_df = clean_pings(read_ping_stream(spark, f"{tmp_path}/landing", 1))
        run_until_caught_up(vehicles.track_sessions(stream_df, str(tmp_path)))
        return vehicles.read_sessions(spark, str(tmp_path))

    assert count_shuffled_rows(spark, run_sessionization) < 4.5 * PINGS
    assert_rows_equal(
        vehicles.read_sessions(spark, str(tmp_path)),
        [("V", MIDNIGHT_EPOCH_SECONDS, pings[-1]["timestamp"], PINGS, 1)],
    )


def test_removes_duplicates_within_and_across_batches(spark, tmp_path):
    def deduplicate_batch(batch_no, *ping_ids):
        pings_df = spark.createDataFrame(
            [(ping_id, MIDNIGHT_EPOCH_SECONDS) for ping_id in ping_ids],
            "id bigint, timestamp bigint",
        )
        return deduplicate_across_batches(pings_df, batch_no, str(tmp_path)).select(
            "id"
        )

    assert_rows_equal(deduplicate_batch(0, 1, 1, 2, None), [(1,), (2,), (None,)])
    assert_rows_equal(
        deduplicate_batch(1, 1, 2, 2, 3, 4, 4, None, None), [(3,), (4,), (None,)]
    )


@pytest.mark.parametrize("limit", [10, 1000])
def test_session_bounds_are_equal_with_and_without_skew_handling(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(vehicles, "_MAX_PIECES_IN_ORDER", limit)
    rng, expected_sessions = random.Random(1), []
    starts = [100 * rng.randrange(1000) for _ in range(200)]
    intervals = [("V", start, start + 100 * rng.randrange(9)) for start in starts]
    for _, start, end in sorted(intervals):
        if not expected_sessions or start - expected_sessions[-1][1] > 600:
            expected_sessions.append((start, end, 0))
        expected_sessions[-1] = (
            expected_sessions[-1][0],
            max(expected_sessions[-1][1], end),
            expected_sessions[-1][2] + 1,
        )
    intervals_df = spark.createDataFrame(
        intervals, "vehicle_id string, start_timestamp bigint, end_timestamp bigint"
    )
    sessionized_df = vehicles._assign_session_bounds(intervals_df, ["vehicle_id"])
    assert_rows_equal(
        sessionized_df.groupBy("start_timestamp", "end_timestamp").count(),
        expected_sessions,
    )
