"""Data quality jobs for a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, size

from stopclock.frames import fill_cores
from stopclock.operators import feed_quality, ping_quality
from stopclock.operators.cleaning import clean_pings
from stopclock.schemas import GTFS_SCHEMAS
from stopclock.operators.locating import locate_pings
from stopclock.sources.feed import Feed, FeedLike
from stopclock.storage.tables import new_scratch_path, save_table


def positions_quarantine(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Validate pings against their schema and the timetable, and return the invalid ones with their failed checks.

    Every row is saved in exactly one table: raw in ``quarantine``, or cleaned in ``accepted``.
    """
    feed = Feed.of(feed)
    output_dir = output_dir or new_scratch_path(spark, "validation")
    checked = ping_quality.add_failed_checks(
        feed.raw_pings(spark), feed.raw_timetable(spark)
    )
    is_invalid = size("faults") > 0
    quarantine = save_table(checked.filter(is_invalid), f"{output_dir}/quarantine")
    save_table(
        clean_pings(checked.filter(~is_invalid).drop("faults"), feed.timezone),
        f"{output_dir}/accepted",
    )
    return quarantine.groupBy("id", "trip_id", "stop_id", "timestamp", "faults").agg(
        count("*").alias("copies")
    )


def vehicle_feed_health(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Summarize duplicate, stale, late and missing-timestamp pings per vehicle."""
    return ping_quality.summarize_vehicle_health(Feed.of(feed).raw_pings(spark))


def feed_integrity_check(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Validate a static feed's keys, referential integrity and times, and save the failing rows as ``violations``."""
    tables = {name: Feed.of(feed).gtfs_table(spark, name) for name in GTFS_SCHEMAS}
    violations = feed_quality.find_violations(
        {**tables, "stop_times": fill_cores(tables["stop_times"])}
    )
    path = f"{output_dir or new_scratch_path(spark, 'integrity')}/violations"
    return feed_quality.count_violations(tables, save_table(violations, path))


def nearest_stop_locate(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Find each ping's nearest stop by coordinates, to suggest missing stop ids and detect incorrect ones."""
    feed = Feed.of(feed)
    return locate_pings(feed.pings(spark), feed.gtfs_table(spark, "stops"))
