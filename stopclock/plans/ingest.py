"""Jobs that load and clean a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stopclock.frames import fill_cores
from stopclock.operators.cleaning import add_service_seconds, clean_pings
from stopclock.operators.gap_filling import fill_untimed_visits
from stopclock.operators.incremental import PingArchive
from stopclock.operators.json_shapes import profile_json_paths
from stopclock.operators.profiling import profile_columns
from stopclock.plans.inputs import load_prepared_timetable
from stopclock.schemas import PING_COLUMNS
from stopclock.sources import dumps, realtime
from stopclock.sources.csv_tables import read_csv, write_csv_tables
from stopclock.sources.feed import Feed, FeedLike
from stopclock.storage.tables import new_scratch_path, save_table


def positions_clean(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Return typed pings with local wall-clock time, which are the input to all other jobs."""
    return Feed.of(feed).pings(spark).select(*PING_COLUMNS, "actual_time_seconds")


def timetable_prepare(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Return the timetable with time strings parsed to service-day seconds, including times past 24:00."""
    return (
        Feed.of(feed)
        .timetable(spark)
        .select(
            "line_no",
            "trip_id",
            "stop_id",
            "stop_sequence",
            "arrival_time",
            "departure_time",
            "arrival_time_seconds",
            "departure_time_seconds",
            "stop_headsign",
            "pickup_type",
            "drop_off_type",
            "route_code",
            "timepoint",
        )
    )


def timetable_gap_fill(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Impute missing stop times so that delays can be computed at those stops. Writes ``completed_timetable``."""
    filled_timetable = fill_untimed_visits(load_prepared_timetable(spark, feed))
    return save_table(
        filled_timetable,
        f"{output_dir or new_scratch_path(spark, 'timetable')}/completed_timetable",
    )


def position_files_ingest(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Union position dumps with different headers into one typed table.

    Writes ``pings``, with unknown columns in the ``extra_columns`` map, and ``rejected_records``.
    """
    feed = Feed.of(feed)
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    records = feed.dump_records(spark)
    save_table(dumps.select_rejected_records(records), f"{output_dir}/rejected_records")
    pings = save_table(
        clean_pings(dumps.select_accepted_records(records), feed.timezone),
        f"{output_dir}/pings",
    )
    return pings.select("file_name", *PING_COLUMNS)


def positions_upsert(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Upsert the position dumps into the ping archive by id, deduplicating overlaps and applying corrections.

    Maintains ``archive``, and writes ``records_without_id`` and ``rejected_records``. The job is idempotent.
    """
    feed = Feed.of(feed)
    output_dir = output_dir or new_scratch_path(spark, "upsert")
    records = feed.dump_records(spark)
    accepted_records = dumps.select_accepted_records(records)
    save_table(dumps.select_rejected_records(records), f"{output_dir}/rejected_records")
    save_table(
        accepted_records.filter(col("id").isNull()), f"{output_dir}/records_without_id"
    )
    archive = PingArchive(f"{output_dir}/archive")
    archive.start_with(feed.pings(spark).filter(col("id").isNotNull()))
    archive.merge(clean_pings(accepted_records, feed.timezone))
    return archive.read(spark)


def gtfs_feed_load(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Write each static GTFS table to ``<table>.csv``, with timetable seconds added, and profile the output columns."""
    feed = Feed.of(feed)
    tables = feed.gtfs_tables(spark)
    if not tables:
        raise FileNotFoundError(f"No GTFS table in {feed.folder}")
    if "stop_times" in tables:
        tables["stop_times"] = add_service_seconds(
            fill_cores(tables["stop_times"].drop("line_no"))
        )
    paths = write_csv_tables(
        spark, tables, output_dir or new_scratch_path(spark, "processed")
    )
    saved_tables = {
        name: read_csv(spark, path, dict(tables[name].dtypes), multiline=True)
        for name, path in paths.items()
    }
    return profile_columns(saved_tables)


def realtime_json_load(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Load realtime JSON documents with any schema and classify them as valid or malformed.

    Writes each raw body to the ``documents/verdict=valid`` or ``documents/verdict=invalid`` partition.
    """
    documents = realtime.describe_documents(_load_documents(spark, feed))
    classified_df = documents.withColumn(
        "verdict", when(col("is_valid"), "valid").otherwise("invalid")
    )
    saved_df = save_table(
        classified_df,
        f"{output_dir or new_scratch_path(spark, 'realtime')}/documents",
        "verdict",
    )
    return saved_df.drop("body", "verdict")


def realtime_reports(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Extract vehicle entities from realtime documents as typed pings that can be matched like the position dumps."""
    reports = clean_pings(
        realtime.extract_vehicle_reports(_load_documents(spark, feed)),
        Feed.of(feed).timezone,
    )
    return reports.select(*realtime.REPORT_COLUMNS)


def realtime_shape_profile(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Profile the JSON paths and value types in the realtime documents to detect schema drift."""
    return profile_json_paths(_load_documents(spark, feed))


def _load_documents(spark: SparkSession, feed: FeedLike) -> DataFrame:
    return realtime.parse_documents(fill_cores(Feed.of(feed).snapshots(spark)))
