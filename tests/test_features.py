import pytest
from pyspark.sql.functions import col, concat, lit, md5, when

from stopclock import Feed
from stopclock.operators import delays, encoding, features
from stopclock.operators.sampling import take_sample
from stopclock.plans.features import category_codes
from tests.compare import assert_rows_equal


def test_time_features_default_to_utc_and_are_skipped_without_timestamp(spark):
    epochs_df = spark.createDataFrame([(1762934400,)], "timestamp bigint")
    assert features.add_time_features(epochs_df).select(
        "hour", "day_of_week", "is_morning_rush"
    ).first() == (8, 2, True)
    assert (
        features.add_time_features(epochs_df, timezone="America/New_York").first().hour
        == 3
    )
    assert features.add_time_features(spark.range(1)).columns == ["id"]


def test_unmatched_pings_get_no_delay_features(spark, worked_feed):
    features_df = features.add_all_features(Feed(worked_feed).pings(spark))
    assert {"is_rush_hour", "speed_category", "trip_date_suffix"} <= set(
        features_df.columns
    )
    assert not {"arrival_delay_minutes", "sequence_match"} & set(features_df.columns)
    assert features_df.select(
        "route_frequency", "vehicle_frequency"
    ).distinct().collect() == [(8, 8)]


def test_delay_falls_back_to_time_of_day_without_trip_id(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-11-13 08:02:00' AS datetime, 28830 AS departure_time_seconds"
    )
    assert features.add_all_features(df).first().departure_delay_minutes == 1.5


def test_relative_delays_can_be_partitioned_by_service_day(spark):
    df = spark.createDataFrame(
        [("t", "mon", 100, 110), ("t", "tue", 100, 400), ("t", "tue", 200, 530)],
        "trip_id string, start_date string, arrival_time_seconds bigint, actual_time_seconds bigint",
    )
    assert_rows_equal(
        delays.add_relative_delays(df).select("arrival_delay_seconds"),
        [(0,), (290,), (320,)],
    )
    by_day_df = delays.add_relative_delays(df, ["trip_id", "start_date"])
    assert_rows_equal(by_day_df.select("arrival_delay_seconds"), [(0,), (0,), (30,)])


def test_group_stats_are_computed_independently_per_route(spark):
    df = spark.createDataFrame(
        [
            ("a", "v", "t", 5, 7),
            ("a", "v", "t", 6, 3),
            ("a", None, None, 1, 1),
            ("b", "v", "t", 2, 9),
        ],
        "route_id string, vehicle_id string, trip_id string, arrival_time_seconds bigint, actual_time_seconds bigint",
    )
    with_stats_df = features.GroupStats.of(df, within=["route_id"]).attach(df)
    assert_rows_equal(
        with_stats_df.select(
            "route_frequency", "vehicle_frequency", *delays.TRIP_START_COLUMNS
        ),
        [(3, 2, 5, 3), (3, 2, 5, 3), (3, None, None, None), (1, 1, 2, 9)],
    )


def test_encoding_imputes_missing_values_and_reports_invalid_columns(spark):
    df = spark.createDataFrame(
        [(None, None, float("nan"), "x"), ("NW", True, 2.5, "y")],
        "bearing_direction string, is_moving boolean, speed double, note string",
    )
    encoded_df = df.select(*encoding.encode_columns(df, df.columns[:3]))
    assert encoded_df.collect() == [(-1.0, 0.0, 0.0), (3.0, 1.0, 2.5)]
    with pytest.raises(ValueError, match="lacks these features: bearing, timepoint"):
        encoding.encode_columns(df, ["speed", "bearing", "timepoint"])
    with pytest.raises(ValueError, match="vocabulary: note"):
        encoding.encode_columns(df, ["note"])


def test_non_finite_values_are_counted(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame(
        [(nan, None, inf), (-inf, 1.0, 2.0)],
        f"a double, b double, {encoding.LABEL} double",
    )
    assert df.agg(*encoding.non_finite_aggregates(["a", "b"])).first() == (
        2,
        2,
        1,
        0,
        1,
    )


def test_saved_vocabularies_encode_new_pings(spark, rough_feed, tmp_path):
    category_codes(spark, rough_feed, output_dir=str(tmp_path))
    new_pings_df = spark.createDataFrame(
        [("",), ("never seen",), (None,)], "route_id string"
    )
    encoded_df = encoding.apply_vocabularies(
        new_pings_df, spark.read.parquet(f"{tmp_path}/vocabularies"), ["route_id"]
    )
    assert dict(encoded_df.collect()) == {"": 0, "never seen": -1, None: -1}


def test_sample_is_exact_with_skewed_ids(spark):
    df = spark.range(3000).select(
        when(col("id") < 40, col("id")).otherwise(7).alias("id")
    )
    ids_by_hash = [row.id for row in df.orderBy(md5(concat(lit("5:"), "id"))).collect()]
    for size in (10, 100):
        assert take_sample(df, size, seed=5).orderBy("sample_rank").collect() == list(
            enumerate(ids_by_hash[:size], 1)
        )


def test_feed_sample_size_limits_ping_count(spark, worked_feed):
    assert Feed(worked_feed, sample_size=3).pings(spark).count() == 3
