"""Jobs that match pings to the timetable and report match diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock.operators import matching
from stopclock.operators.matching import (
    DEFAULT_RULES,
    SCHEDULED_TIME_COLUMNS,
    MatchRules,
)
from stopclock.operators.ping_quality import compute_match_rates
from stopclock.operators.recovery import recover_trips
from stopclock.plans.inputs import (
    load_matched_pings,
    load_pings_and_timetable,
    materialize_matches,
)
from stopclock.sources.feed import Feed, FeedLike


def schedule_match(
    spark: SparkSession, feed: FeedLike, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Match pings by trip and stop, then by stop sequence, then by nearest time. Unmatched pings are retained."""
    columns = (
        "id",
        "trip_id",
        "route_id",
        "vehicle_id",
        "stop_id",
        "current_stop_sequence",
        "current_status",
        "datetime",
        "actual_time_seconds",
        "line_no",
        "stop_sequence",
        *SCHEDULED_TIME_COLUMNS,
        "route_code",
        "timepoint",
        "arrival_time_seq",
        "match_method",
    )
    return materialize_matches(spark, feed, *columns, rules=rules, check=True).select(
        *columns
    )


def timetable_by_sequence(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Deduplicate the timetable by trip and stop sequence, keeping the first non-null value of each column."""
    return matching.deduplicate_by_sequence(Feed.of(feed).timetable(spark)).select(
        "trip_id",
        "stop_sequence",
        "line_count",
        "stop_id",
        *SCHEDULED_TIME_COLUMNS,
        "stop_headsign",
        "pickup_type",
        "drop_off_type",
        "route_code",
        "timepoint",
    )


def sequence_fallback_match(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Return unmatched pings with the stop and scheduled times looked up by trip and reported stop sequence."""
    return (
        load_matched_pings(spark, feed)
        .filter(col("match_method") == "none")
        .select(
            "id",
            "line_no",
            "trip_id",
            "stop_id",
            "current_stop_sequence",
            *(f"{name}_seq" for name in ("stop_id", *SCHEDULED_TIME_COLUMNS)),
            col("arrival_time_seq").isNotNull().alias("recovered"),
        )
    )


def suspect_match_review(
    spark: SparkSession, feed: FeedLike, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return pings over an hour from their scheduled arrival, with the nearest visit to that stop on any trip."""
    pings, timetable = load_pings_and_timetable(spark, feed)
    return matching.Schedule.of(timetable, rules).review_suspects(pings)


def key_overlap(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Summarize the overlap of trip and stop join keys between the pings and timetable, as a pre-match check."""
    feed = Feed.of(feed)
    return matching.summarize_key_overlap(
        feed.raw_pings(spark), feed.raw_timetable(spark)
    )


def match_rate_by_route(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute match rates per route, with a breakdown of unmatched pings by reason."""
    pings, timetable = load_pings_and_timetable(spark, feed)
    return compute_match_rates(
        pings, matching.match_schedule(pings, timetable), timetable
    )


def run_trip_recovery(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Infer a vehicle's most likely scheduled trip when its reported trip is unknown or hours off schedule."""
    return recover_trips(*load_pings_and_timetable(spark, feed))
