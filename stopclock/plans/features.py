"""Jobs that derive features and delays for every ping."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock.functions.measures import null_as_false
from stopclock.operators import delays, features
from stopclock.operators.encoding import ROW_KEYS, apply_vocabularies, fit_vocabularies
from stopclock.operators.incremental import DelayTable
from stopclock.operators.matching import TIME_ONLY_RULES, match_schedule
from stopclock.plans.inputs import (
    DEFAULT_CUTOFF_DATE,
    materialize_checked_matches,
    load_matched_pings,
    load_pings_and_timetable,
    load_relative_delays,
)
from stopclock.sources.feed import Feed, FeedLike
from stopclock.storage.tables import DENSE_CODEC, new_scratch_path, save_table

FREE_TEXT_COLUMNS = ("trip_id", "route_id", "vehicle_label", "current_status")


def time_features(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Derive calendar fields and rush-hour flags from each ping's local time."""
    return features.add_time_features(
        Feed.of(feed).pings(spark).select("id", "datetime")
    )


def route_features(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Parse each ping's route and trip ids into components, and add route and vehicle frequencies."""
    ids_df = (
        Feed.of(feed).raw_pings(spark).select("id", "route_id", "trip_id", "vehicle_id")
    )
    return features.add_route_features(ids_df).select(
        *ids_df.columns,
        "route_prefix",
        "route_suffix",
        "route_frequency",
        "trip_id_numeric",
        "trip_date_suffix",
        "vehicle_frequency",
    )


def traffic_features(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Derive each ping's speed category, compass direction, and location, status and stop flags."""
    return features.add_traffic_features(Feed.of(feed).pings(spark)).select(
        "id",
        "speed",
        "has_speed",
        "is_moving",
        "speed_category",
        "bearing",
        "has_bearing",
        "bearing_direction",
        "latitude",
        "longitude",
        "has_location",
        *features.STATUS_FLAGS,
        "status_INCOMING_AT",
        "status_IN_TRANSIT_TO",
        "status_STOPPED_AT",
        "stop_sequence",
        "is_at_stop",
    )


def delay_features(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute each ping's arrival and departure delay as observed minus scheduled elapsed time within its trip."""
    return load_relative_delays(
        spark, feed, *ROW_KEYS, "departure_time_seconds"
    ).select(
        *ROW_KEYS,
        "trip_id",
        "trip_start_scheduled_seconds",
        "scheduled_elapsed_seconds",
        "trip_start_actual_seconds",
        "actual_elapsed_seconds",
        "arrival_delay_seconds",
        "arrival_delay_minutes",
        "is_delayed",
        "is_early",
        "is_on_time",
        "departure_scheduled_elapsed_seconds",
        "departure_delay_seconds",
        "departure_delay_minutes",
    )


def absolute_delay(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compare each ping with its scheduled time and stop sequence to detect late starts and sequence mismatches."""
    return delays.add_sequence_comparison(
        delays.add_absolute_delays(load_matched_pings(spark, feed))
    ).select(
        *ROW_KEYS,
        "arrival_delay_seconds",
        "departure_delay_seconds",
        "is_on_time",
        "sequence_diff",
        "sequence_match",
    )


def feature_table_build(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Compute time, route, traffic and delay features for every matched ping and write them to ``all_features``."""
    path = f"{output_dir or new_scratch_path(spark, 'features')}/all_features"
    return save_table(
        features.add_all_features(materialize_checked_matches(spark, feed)),
        path,
        codec=DENSE_CODEC,
    )


def category_codes(
    spark: SparkSession,
    feed: FeedLike,
    first_day: date = DEFAULT_CUTOFF_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Label-encode the free-text columns of all pings, using vocabularies fitted on pings before ``first_day``.

    Writes ``vocabularies`` so that future pings can be encoded consistently.
    """
    pings = Feed.of(feed).pings(spark)
    fitted_vocabularies = fit_vocabularies(
        pings.filter(col("datetime").cast("date") < first_day), FREE_TEXT_COLUMNS
    )
    vocabularies = save_table(
        fitted_vocabularies,
        f"{output_dir or new_scratch_path(spark, 'codes')}/vocabularies",
    )
    encoded_df = apply_vocabularies(pings, vocabularies, FREE_TEXT_COLUMNS)
    return encoded_df.select("id", *(f"{name}_code" for name in FREE_TEXT_COLUMNS))


def incremental_delay_refresh(
    spark: SparkSession,
    feed: FeedLike,
    first_day: date = DEFAULT_CUTOFF_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build ``delays`` from pings before ``first_day``, then load the rest incrementally and flag changed rows."""
    pings, timetable = load_pings_and_timetable(spark, feed)
    delay_table = DelayTable(
        f"{output_dir or new_scratch_path(spark, 'refresh')}/delays"
    )
    is_historical = null_as_false(col("datetime").cast("date") < first_day)
    delay_table.update(
        f"before-{first_day}",
        match_schedule(pings.filter(is_historical), timetable, TIME_ONLY_RULES),
    )
    delay_table.update(
        f"from-{first_day}",
        match_schedule(pings.filter(~is_historical), timetable, TIME_ONLY_RULES),
    )
    return delay_table.read(spark).select(
        *ROW_KEYS,
        "trip_id",
        *delays.TRIP_START_COLUMNS,
        "arrival_delay_seconds",
        "previous_delay_seconds",
        "change_type",
    )
