"""Jobs for exploratory analysis and data profiling of a feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from stopclock.frames import combine_single_rows
from stopclock.functions.draws import DEFAULT_SEED
from stopclock.operators import distributions, features, profiling, sketches
from stopclock.operators.encoding import LABEL, NUMERIC_FEATURES
from stopclock.operators.matching import pair_with_visits
from stopclock.operators.sampling import take_sample
from stopclock.plans.inputs import (
    materialize_checked_matches,
    load_model_features,
    load_model_inputs,
    load_relative_delays,
)
from stopclock.sources.csv_tables import write_csv
from stopclock.sources.feed import Feed, FeedLike
from stopclock.storage.files import write_json
from stopclock.storage.tables import new_scratch_path, save_table

EXPLORATION_SAMPLE_SIZE = 10_000

_log = logging.getLogger(__name__)


def exploration_report(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Return a single-row profile of the pings, timetable, match rates and delays.

    Writes ``explored_features.csv`` as gzipped part files, and column names and first rows to ``previews.json``.
    """
    feed = Feed.of(feed)
    output_dir = output_dir or new_scratch_path(spark, "exploration")
    pings = feed.pings(spark)
    timetable = feed.timetable(spark)
    matched = materialize_checked_matches(spark, feed)
    features_df = features.add_all_features(matched)
    write_csv(features_df, f"{output_dir}/explored_features.csv", gzip=True)

    tables = {"pings": pings, "timetable": timetable, "matched": matched}
    previews = {name: profiling.preview_table(table) for name, table in tables.items()}
    write_json(spark, f"{output_dir}/previews.json", previews)
    _log.info("Columns and first rows: %s", previews)
    return combine_single_rows(
        profiling.profile_pings(pings),
        profiling.profile_timetable(timetable),
        matched.agg(*profiling.match_rate_aggregates()),
        profiling.profile_delays(features_df),
    )


def top_routes(
    spark: SparkSession, feed: FeedLike, count: int = profiling.TOP_ROUTES
) -> DataFrame:
    """Return the top routes by ping count."""
    return profiling.rank_busiest_routes(Feed.of(feed).raw_pings(spark), count)


def status_breakdown(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Count matched pings by vehicle status, in descending order of count.

    Only the first matching stage affects the row count, so the later stages are skipped.
    """
    feed = Feed.of(feed)
    return profiling.count_statuses(
        pair_with_visits(feed.raw_pings(spark), feed.raw_timetable(spark))
    )


def hourly_delay(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute the network-wide mean observed delay by local hour of day."""
    return profiling.summarize_delay_by_hour(
        load_relative_delays(spark, feed, "datetime")
    )


def delay_histogram(
    spark: SparkSession, feed: FeedLike, bins: int = distributions.HISTOGRAM_BINS
) -> DataFrame:
    """Build a histogram of arrival delays with equal-width bins."""
    delays = load_relative_delays(spark, feed)
    return distributions.build_minutes_histogram(
        delays, "arrival_delay_seconds", 60, bins
    ).drop("total_rows")


def rush_speed_delay(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Aggregate delay by weekend flag, rush period and speed category, including all subtotals."""
    delays = load_relative_delays(spark, feed, "datetime", "speed")
    return profiling.summarize_delay_by_conditions(
        features.add_traffic_features(features.add_time_features(delays))
    )


def feature_describe(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute the exact count, mean, deviations, min, max and quartiles of each numeric feature and the label."""
    return distributions.describe_columns(
        load_model_features(spark, feed), [*NUMERIC_FEATURES, LABEL]
    )


def approx_feature_quartiles(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute approximate daily quartiles of each numeric feature, to detect drift between training and scoring."""
    # The estimates depend on file read order, and therefore on file sizes, so lean=True would change them.
    features_df = features.add_all_features(load_model_inputs(spark, feed, lean=False))
    dated_df = features_df.dropna(subset="datetime").withColumn(
        "local_date", to_date("datetime")
    )
    return sketches.estimate_quantiles(
        dated_df, "local_date", [*NUMERIC_FEATURES, LABEL], distributions.QUARTILES
    )


def approx_daily_profile(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate distinct counts of pings, trips, vehicles, stops and routes, per day and overall.

    Writes ``day_sketches``, which can be merged to estimate any date range without rescanning the pings.
    """
    path = f"{output_dir or new_scratch_path(spark, 'profile')}/day_sketches"
    return sketches.estimate_distinct(
        save_table(sketches.build_daily_sketches(Feed.of(feed).pings(spark)), path)
    )


def seeded_sample(
    spark: SparkSession,
    feed: FeedLike,
    size: int = EXPLORATION_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` pings, without replacement."""
    pings = (
        Feed.of(feed)
        .raw_pings(spark)
        .select("id", "trip_id", "route_id", "vehicle_id", "stop_id", "timestamp")
    )
    return take_sample(pings, size, seed)
