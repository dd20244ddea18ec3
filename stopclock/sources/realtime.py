"""Read saved GTFS Realtime JSON responses without assuming a fixed schema.

Documents are parsed into Spark's ``variant`` type, which preserves unknown fields and the type of
every value, so one malformed field does not invalidate the rest of its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    md5,
    posexplode,
    regexp_replace,
    schema_of_variant,
    shiftleft,
    shiftrightunsigned,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from stopclock.functions.clock import local_datetime
from stopclock.functions.json_limits import shrink_json_column
from stopclock.functions.parsing import whole_number
from stopclock.schemas import MEASUREMENT_COLUMNS
from stopclock.sources.dumps import COLON_SAFE_OPTIONS
from stopclock.storage.files import list_empty_files

REPORT_COLUMNS = (
    "snapshot_id",
    "entity_index",
    "vehicle_id",
    "timestamp",
    "trip_id",
    "route_id",
    "start_date",
    *MEASUREMENT_COLUMNS,
    "current_stop_sequence",
    "current_status",
    "stop_id",
    "datetime",
)

_NAME_HASH_BITS = 32
# Counting seconds from the year 2000 keeps snapshot ids ordered until 2068.
_ID_EPOCH = 946_684_800

# JSON path of each ping column within a vehicle entity.
_TEXT_PATHS = {
    "vehicle_id": "$.vehicle.id",
    "vehicle_label": "$.vehicle.label",
    "trip_id": "$.trip.trip_id",
    "route_id": "$.trip.route_id",
    "start_date": "$.trip.start_date",
    "schedule_relationship": "$.trip.schedule_relationship",
    "current_status": "$.current_status",
    "stop_id": "$.stop_id",
}
_NUMBER_PATHS = {
    **{name: f"$.position.{name}" for name in MEASUREMENT_COLUMNS},
    "current_stop_sequence": "$.current_stop_sequence",
}


def scan_snapshots(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read one snapshot per non-empty JSON file in a directory, in batch or streaming mode."""
    files_df = (
        reader.format("text")
        .options(**COLON_SAFE_OPTIONS, pathGlobFilter="*.json", wholetext=True)
        .load(folder)
    )
    modified = unix_seconds("_metadata.file_modification_time")
    return _files_to_snapshots(
        files_df.select("_metadata.file_name", modified.alias("modified"), "value")
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read one snapshot per JSON file in a directory, including the empty files left by failed polls."""
    failed_polls = [
        (name, modified, "")
        for name, modified in list_empty_files(spark, folder)
        if name.endswith(".json")
    ]
    empty_files_df = spark.createDataFrame(
        failed_polls, "file_name string, modified bigint, value string"
    )
    return scan_snapshots(spark.read, folder).union(_files_to_snapshots(empty_files_df))


def _files_to_snapshots(files_df: DataFrame) -> DataFrame:
    """Convert files to snapshots with time-ordered ids: the modification second followed by a file name hash."""
    name_hash = shiftrightunsigned(xxhash64("file_name"), 64 - _NAME_HASH_BITS)
    return files_df.select(
        (shiftleft(col("modified") - _ID_EPOCH, _NAME_HASH_BITS) + name_hash).alias(
            "snapshot_id"
        ),
        local_datetime(col("modified"), "UTC").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_documents(snapshots: DataFrame) -> DataFrame:
    """Add a ``document`` column with the body as a variant, or null unless it is exactly one standard JSON value.

    JSON allows duplicate keys, and the last value wins. Spark accepts them only with a session config,
    which ``build_session`` sets and this function permanently enables in any other session.
    A body that Spark rejects is retried after shrinking any fields that exceed the parser's limits.
    """
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_df = _add_parsed_json(snapshots, "body", "document")
    parsed_df = parsed_df.withColumn(
        "stand_in", shrink_json_column(when(col("document").isNull(), col("body")))
    )
    retried_df = _add_parsed_json(parsed_df, "stand_in", "second_try")
    return retried_df.withColumn("document", coalesce("document", "second_try")).drop(
        "stand_in", "second_try"
    )


def _add_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    # Spark ignores text after the first JSON value, so wrap the input in an array with a sentinel it cannot
    # contain. The input is one complete value if and only if the sentinel parses as the second element.
    sentinel = md5(input_col)
    wrapped = try_parse_json(
        concat(lit("["), input_col, lit(',"'), sentinel, lit('"]'))
    )
    is_single_value = try_variant_get("sealed", "$[1]", "string") == sentinel
    return (
        df.withColumn("sealed", wrapped)
        .withColumn(
            output_col,
            when(is_single_value, try_variant_get("sealed", "$[0]", "variant")),
        )
        .drop("sealed")
    )


def _extract_text(value: Column, path: str, *allowed_types: str) -> Column:
    """Return the scalar at a JSON path as a string, or null unless it has one of the allowed variant types."""
    has_allowed_type = schema_of_variant(try_variant_get(value, path, "variant")).isin(
        *allowed_types
    )
    return when(has_allowed_type, try_variant_get(value, path, "string"))


def _extract_entities(document: Column) -> Column:
    return try_variant_get(document, "$.entity", "array<variant>")


def _is_vehicle(entity: Column) -> Column:
    return try_variant_get(entity, "$.vehicle", "struct<timestamp:variant>").isNotNull()


def _header_timestamp() -> Column:
    """Return the header timestamp as text if it is a string or an integer other than ``-0``, otherwise null."""
    path = "$.header.timestamp"
    allowed_types = ("STRING", "BIGINT")
    timestamp = _extract_text(col("document"), path, *allowed_types)
    # Variants drop the sign of zero, so detect it by reparsing the body with every -0 replaced by -0.0.
    reparsed = try_parse_json(regexp_replace("body", r"(:\s*+-0)(?=\s*+[,}])", "$1.0"))
    is_negative_zero = (
        (timestamp == "0")
        & reparsed.isNotNull()
        & _extract_text(reparsed, path, *allowed_types).isNull()
    )
    return when(~is_negative_zero, timestamp)


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return one row per snapshot with its validity flag, header fields, and entity and vehicle counts."""
    document = col("document")
    timestamp = _header_timestamp()
    return documents.select(
        "snapshot_id",
        "fetched_at",
        "body",
        document.isNotNull().alias("is_valid"),
        _extract_text(document, "$.header.gtfs_realtime_version", "STRING").alias(
            "feed_version"
        ),
        when(timestamp.rlike(r"\A[0-9]{1,18}\z"), timestamp.try_cast("bigint")).alias(
            "feed_timestamp"
        ),
        array_size(_extract_entities(document)).cast("bigint").alias("entity_count"),
        array_size(F.filter(_extract_entities(document), _is_vehicle))
        .cast("bigint")
        .alias("vehicle_count"),
    )


def extract_vehicle_reports(documents: DataFrame) -> DataFrame:
    """Return one raw ping per vehicle entity, keyed by ``snapshot_id`` and ``entity_index``."""
    vehicle = col("vehicle")
    return (
        documents.select(
            "snapshot_id",
            posexplode(_extract_entities(col("document"))).alias(
                "entity_index", "entity"
            ),
        )
        .filter(_is_vehicle(col("entity")))
        .withColumn("vehicle", try_variant_get("entity", "$.vehicle", "variant"))
        .select(
            "snapshot_id",
            "entity_index",
            *(
                _extract_text(vehicle, path, "STRING").alias(name)
                for name, path in _TEXT_PATHS.items()
            ),
            *(
                try_variant_get(vehicle, path, "string").alias(name)
                for name, path in _NUMBER_PATHS.items()
            ),
            whole_number(try_variant_get(vehicle, "$.timestamp", "string")).alias(
                "timestamp"
            ),
        )
    )
