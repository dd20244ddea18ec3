"""Check that feature lookups over many trips avoid shuffling every ping."""

from stopclock import frames
from stopclock.operators.features import GroupStats
from tests.compare import assert_rows_equal
from tests.costs import count_shuffled_rows

PINGS, TRIPS = 5000, 200


def test_shuffles_only_pings_of_trips_exceeding_broadcast_limit(spark, monkeypatch):
    pings = spark.range(PINGS).selectExpr(
        f"if(id > 9, string(100 + id % {TRIPS}), NULL) AS trip_id",
        "id AS arrival_time_seconds",
        "id + 5 AS actual_time_seconds",
    )
    expected = GroupStats.of(pings).attach(pings).collect()
    monkeypatch.setattr(
        frames,
        "_MAX_BROADCAST_KEY_BYTES",
        0.9 * TRIPS * (3 + frames._KEY_OVERHEAD_BYTES),
    )
    group_stats = GroupStats.of(pings)
    assert 0 < count_shuffled_rows(spark, lambda: group_stats.attach(pings)) < PINGS / 4
    assert_rows_equal(group_stats.attach(pings), expected)
