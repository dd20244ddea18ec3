"""Intermediate tables shared by multiple jobs.

Values that depend on other rows, such as a trip's start time, require two scans of the matched pings. The
matches are therefore materialized once, with only the columns that the job needs.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopclock.frames import fill_cores, partitions_for
from stopclock.functions.clock import local_datetime
from stopclock.operators.cleaning import clean_pings, prepare_timetable
from stopclock.operators.delays import DELAY_INPUT_COLUMNS, add_relative_delays
from stopclock.operators.encoding import ROW_KEYS
from stopclock.operators.features import add_all_features
from stopclock.operators.matching import (
    DEFAULT_RULES,
    TIME_ONLY_RULES,
    MatchRules,
    Schedule,
    match_schedule,
    warn_if_unrelated,
)
from stopclock.operators.service_days import match_service_days
from stopclock.schemas import MEASUREMENT_COLUMNS
from stopclock.sources.feed import Feed, FeedLike

# Default cutoff date and as-of time for jobs that compare historical and current data.
DEFAULT_CUTOFF_DATE = date(2025, 11, 4)
DEFAULT_AS_OF = datetime(2025, 11, 4, 8)

# Matched-ping columns required to derive the model features.
MODEL_INPUTS = (
    *ROW_KEYS,
    *DELAY_INPUT_COLUMNS,
    *MEASUREMENT_COLUMNS,
    "route_id",
    "vehicle_id",
    "datetime",
    "current_stop_sequence",
    "current_status",
    "departure_time_seconds",
    "route_code",
    "timepoint",
)


def load_prepared_timetable(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Load and prepare the timetable, parsing it on all cores even if the file is small."""
    return prepare_timetable(fill_cores(Feed.of(feed).raw_timetable(spark)))


def load_pings_and_timetable(
    spark: SparkSession, feed: FeedLike, check: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load the cleaned pings and prepared timetable. With ``check``, warn if they share no trip ids or no stop ids."""
    feed = Feed.of(feed)
    pings = feed.raw_pings(spark)
    stop_times = feed.raw_timetable(spark)
    if check:
        warn_if_unrelated(pings, stop_times)
    return clean_pings(fill_cores(pings), feed.timezone), prepare_timetable(
        fill_cores(stop_times)
    )


def load_matched_pings(
    spark: SparkSession,
    feed: FeedLike,
    rules: MatchRules = DEFAULT_RULES,
    check: bool = False,
) -> DataFrame:
    """Load all pings and match them to the timetable."""
    return match_schedule(*load_pings_and_timetable(spark, feed, check), rules)


def materialize_matches(
    spark: SparkSession,
    feed: FeedLike,
    *columns: str,
    rules: MatchRules = DEFAULT_RULES,
    check: bool = False,
    lean: bool = False,
) -> DataFrame:
    """Match all pings to the timetable and materialize the given columns, or all columns by default.

    When all columns are kept, ``datetime`` is recomputed from ``timestamp`` instead of being shuffled and stored.
    For ``lean``, see ``Schedule.match_and_store``.
    """
    feed = Feed.of(feed)
    pings, timetable = load_pings_and_timetable(spark, feed, check)
    schedule = Schedule.of(timetable, rules)
    with partitions_for(pings):
        if columns or "timestamp" not in pings.columns:
            return schedule.match_and_store(pings, *columns, lean=lean)
        matched = schedule.match_and_store(
            pings.withColumn("datetime", lit(None).cast("timestamp_ntz"))
        )
    return matched.withColumn(
        "datetime", local_datetime(col("timestamp"), feed.timezone)
    )


def materialize_checked_matches(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Materialize all matched pings, and warn if the pings and timetable share no trip ids or no stop ids.

    Any match implies that the join keys overlap, so the overlap check runs only if nothing matched.
    """
    feed = Feed.of(feed)
    matched = materialize_matches(spark, feed)
    # ``first`` stops at the first file with a match, whereas ``isEmpty`` would launch a task per file here.
    if not matched.select("match_method").filter(col("match_method") != "none").first():
        warn_if_unrelated(feed.raw_pings(spark), feed.raw_timetable(spark))
    return matched


def load_relative_delays(
    spark: SparkSession, feed: FeedLike, *columns: str
) -> DataFrame:
    """Return the relative delay of every matched ping, along with the given columns."""
    return add_relative_delays(
        materialize_matches(
            spark, feed, *DELAY_INPUT_COLUMNS, *columns, rules=TIME_ONLY_RULES
        )
    )


def load_model_inputs(
    spark: SparkSession, feed: FeedLike, *columns: str, lean: bool = True
) -> DataFrame:
    """Materialize the matched pings with the model input columns and any additional ``columns``."""
    return materialize_matches(
        spark, feed, *MODEL_INPUTS, *columns, rules=TIME_ONLY_RULES, lean=lean
    )


def load_model_features(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Return the feature table without its pass-through columns."""
    return add_all_features(load_model_inputs(spark, feed))


def service_day_delays(spark: SparkSession, feed: FeedLike, *columns: str) -> DataFrame:
    """Return each distinct ping's visit and service-day delay, with all columns or only ``id`` and ``columns``."""
    return match_service_days(*load_pings_and_timetable(spark, feed), *columns)
