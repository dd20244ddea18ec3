"""Test that skewed keys are split across tasks without changing results, and that query plans stay efficient."""

import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stopclock import Feed
from stopclock.frames import join_lookup, clear_partitioning
from stopclock.operators import distributions, ordered
from stopclock.operators.lookahead import top_k_after
from stopclock.operators.matching import match_schedule
from tests.compare import assert_rows_equal
from tests.settings import spark_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_applies_between_aggregations_on_join_key(spark, capsys):
    skewed_df = spark.range(20_000, numPartitions=8).withColumn(
        "key", expr("if(id % 5 > 0, -1, id)")
    )
    with spark_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = join_lookup(
            skewed_df,
            skewed_df.groupBy("key").agg(F.min("id").alias("first_id")),
            ["key"],
        )
        id_ranges_df = (
            clear_partitioning(joined_df)
            .groupBy("key")
            .agg(F.max(col("id") - col("first_id")))
        )
        assert dict(id_ranges_df.collect())[-1] == 19_998
        assert "skew=true" in get_query_plan(id_ranges_df, capsys)


def test_matching_uses_equi_joins_and_single_ping_scan_with_pruning_and_pushdown(
    spark, small_feed, capsys
):
    feed = Feed(small_feed)
    matched_df = match_schedule(feed.pings(spark), feed.timetable(spark)).filter(
        "route_id = '376'"
    )
    plan = get_query_plan(matched_df.select("id", "arrival_time_seconds"), capsys)
    assert not re.search("Cartesian|NestedLoop|Python|SortAggregate", plan)
    assert "EqualTo(route_id,376)" in plan
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "arrival_time:string,stop_id:string",
        "id:bigint,trip_id:string,route_id:string,stop_id:string,timestamp:bigint",
        "trip_id:string,arrival_time:string,stop_id:string",
    ]


def test_running_aggregates_carry_across_blocks_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        ("hot" if step % 5 else "cold", step, rng.choice([None, *range(step + 1)]))
        for step in range(400)
    ]
    expected = []
    for key, step, value in rows:
        preceding_values = [row[2] for row in rows[:step] if row[0] == key]
        expected.append(
            (
                key,
                step,
                value,
                max(set(preceding_values) - {None}, default=None),
                len(preceding_values),
            )
        )
    df = spark.createDataFrame(rows, "key string, step int, value int")
    with spark_settings(spark, NO_COALESCE_CONF):
        assert (
            ordered.assign_range_blocks(df, ["key"], "step")
            .filter("key = 'hot'")
            .select("block")
            .distinct()
            .count()
            > 4
        )
        with_max_df = ordered.add_preceding_max(
            df, ["key"], "step", col("value"), "earlier_max"
        )
        assert_rows_equal(
            ordered.add_row_index(with_max_df, ["key"], "step", "position"), expected
        )


def test_quantiles_are_exact_across_blocks(spark):
    values = np.concatenate(
        [np.random.default_rng(1).normal(size=1000), np.full(500, 0.25)]
    )
    df = spark.createDataFrame(
        [(value, None) for value in values.tolist()], "x double, unknown double"
    )
    expected_stats = (
        values.mean(),
        values.std(ddof=1),
        values.std(),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    with spark_settings(spark, NO_COALESCE_CONF):
        stats_df = distributions.describe_columns(df, df.columns)
        assert_rows_equal(
            stats_df,
            [("x", 1500, *map(float, expected_stats)), ("unknown", 0, *[None] * 8)],
        )


def test_histogram_of_equal_values_is_one_minute_wide(spark):
    delays_df = spark.createDataFrame([(120,), (120,), (None,)], "delay bigint")
    bins = (
        distributions.build_minutes_histogram(delays_df, "delay", 60)
        .orderBy("bin_no")
        .collect()
    )
    assert (bins[0].lower_minutes, bins[-1].upper_minutes) == (1.5, 2.5)
    assert {row.bin_no: row.row_count for row in bins if row.row_count} == {26: 2}


@pytest.mark.parametrize("count", [1, 4])
def test_top_k_after_matches_brute_force_sort(spark, count):
    rng = random.Random(count)

    def sample_stop_and_time():
        stop = rng.choice(["hub", "hub", "hub", "halt"])
        return stop, datetime(2025, 1, 1) + timedelta(minutes=10 * rng.randrange(60))

    events, queries = [
        (*sample_stop_and_time(), rng.randrange(60)) for _ in range(300)
    ], [sample_stop_and_time() for _ in range(150)]
    queries += [
        ("unserved", datetime(2025, 1, 1)),
        ("hub", datetime(1960, 1, 1)),
        ("hub", datetime(2030, 1, 1)),
    ]
    expected = [
        (
            stop,
            query_time,
            sorted(
                entry
                for event_stop, event_time, entry in events
                if event_stop == stop and event_time > query_time
            )[:count],
        )
        for stop, query_time in set(queries)
    ]
    schema = "stop string, at timestamp_ntz"
    input_dfs = spark.createDataFrame(queries, schema), spark.createDataFrame(
        events, f"{schema}, entry int"
    )
    assert_rows_equal(top_k_after(*input_dfs, ["stop"], count), expected)
