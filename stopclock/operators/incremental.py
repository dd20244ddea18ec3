"""Incrementally updated tables: the ping archive and the delay table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from stopclock.frames import join_lookup
from stopclock.operators.delays import (
    DELAY_INPUT_COLUMNS,
    TRIP_START_COLUMNS,
    add_delays_from_trip_starts,
    compute_trip_starts,
)
from stopclock.schemas import PING_COLUMNS
from stopclock.storage.files import read_marker, write_json
from stopclock.storage.merged_table import UpsertTable
from stopclock.storage.tables import materialize, save_table
from stopclock.storage.versions import BatchLog

# Ids increase over time, so partitioning by id range means a new dump touches few partitions.
_IDS_PER_RUN = 1 << 26
_ARCHIVE_PARTITIONS = 1024
_MAX_VERSIONS_PER_TASK = 1000


class PingArchive:
    """Cleaned pings deduplicated by id, keeping the version from the latest dump.

    Each row records its source dump, so merges are idempotent and order-independent.
    """

    _PRECEDENCE = ("exported_at", "file_name", "record_no")

    def __init__(self, folder: str):
        self._table = UpsertTable(folder, ["id"], "id_range")

    def start_with(self, pings: DataFrame) -> None:
        """Seed the archive with the pings that predate all dumps. Only the first call has an effect."""
        lineage_types = {
            "exported_at": "timestamp_ntz",
            "file_name": "string",
            "record_no": "bigint",
        }
        seed_pings = pings.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in lineage_types.items()}
        )
        self._table.rewrite(
            "start", self._stored_form(seed_pings, was_archived=True), self._latest
        )

    def merge(self, dumped_pings: DataFrame) -> None:
        """Upsert whole rows by id. Pings with a null id are ignored."""
        updates = self._stored_form(
            dumped_pings.filter(col("id").isNotNull()), was_archived=False
        )
        self._table.rewrite(uuid.uuid4().hex, updates, self._latest)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the pings with their source file, marked ``kept``, ``replaced`` or ``inserted`` since seeding."""
        change_type = when(col("file_name").isNull(), "kept")
        change_type = change_type.when(col("was_archived"), "replaced").otherwise(
            "inserted"
        )
        return self._table.read(spark).select(
            *PING_COLUMNS, change_type.alias("change_type"), "file_name"
        )

    def _stored_form(self, pings: DataFrame, was_archived: bool) -> DataFrame:
        id_range = pmod(
            floor(col("id") / _IDS_PER_RUN), lit(_ARCHIVE_PARTITIONS)
        ).alias("id_range")
        return pings.select(
            *PING_COLUMNS,
            *self._PRECEDENCE,
            lit(was_archived).alias("was_archived"),
            id_range,
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each id.

        A single range shuffle both co-locates an id's versions and partitions the rows for writing.
        Ids with very many versions would skew one task, so they are deduplicated first.
        """
        skewed_ids = (
            versions.groupBy("id").count().filter(col("count") > _MAX_VERSIONS_PER_TASK)
        )
        skewed_ids = broadcast(materialize(skewed_ids, "crowded-ids"))
        if not skewed_ids.isEmpty():
            deduplicated = self._winners(
                join_lookup(versions, skewed_ids, ["id"], "left_semi")
            )
            versions = join_lookup(
                versions, skewed_ids, ["id"], "left_anti"
            ).unionByName(deduplicated)
        return self._winners(versions.repartitionByRange("id_range", "id"))

    def _winners(self, versions: DataFrame) -> DataFrame:
        payload = struct(
            *(name for name in PING_COLUMNS if name != "id"), *self._PRECEDENCE
        )
        return (
            versions.groupBy("id_range", "id")
            .agg(
                max_by(payload, struct(*self._PRECEDENCE)).alias("winner"),
                bool_or("was_archived").alias("was_archived"),
            )
            .select("id", "winner.*", "was_archived", "id_range")
        )


class DelayTable:
    """Relative delays of all ingested pings. A new ping can change its trip's start times and revise older rows.

    The table therefore stores only immutable data: each batch's matched times and their minimum per trip.
    Delays are derived on read. Updates are append-only, and their cost depends only on the batch size.
    """

    _INPUTS = ("id", "line_no", *DELAY_INPUT_COLUMNS, "departure_time_seconds")

    def __init__(self, folder: str):
        self._folder = folder
        self._starts = BatchLog(f"{folder}/trip_starts", _merge_trip_starts)

    def update(self, batch_name: str, matched_pings: DataFrame) -> None:
        """Append a batch of matched pings. Idempotent for a given ``batch_name``."""
        spark = matched_pings.sparkSession
        marker_path = f"{self._folder}/batch_numbers/{batch_name}.json"
        recorded_batch_no = read_marker(spark, marker_path)
        if (
            recorded_batch_no is not None
            and self._starts.name_of(spark, recorded_batch_no) == batch_name
        ):
            return
        batch_no = self._starts.size(spark)
        write_json(spark, marker_path, batch_no)
        batch_df = save_table(
            matched_pings.select(*self._INPUTS),
            f"{self._folder}/rows/batch_no={batch_no}",
        )
        self._starts.append(batch_no, compute_trip_starts(batch_df), batch_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows, marked ``new``, ``revised`` or ``same`` by the last batch, with their previous delay."""
        last_batch_no = self._starts.size(spark) - 1
        starts = _merge_trip_starts(self._starts.read(spark, last_batch_no + 1))
        previous_starts = (
            _merge_trip_starts(self._starts.read(spark, last_batch_no))
            if last_batch_no
            else starts
        )
        scheduled_start, actual_start = map(col, TRIP_START_COLUMNS)
        previous_starts = previous_starts.select(
            "trip_id", (actual_start - scheduled_start).alias("late_start")
        )
        df = spark.read.parquet(f"{self._folder}/rows").filter(
            col("batch_no") <= last_batch_no
        )
        df = add_delays_from_trip_starts(
            join_lookup(
                df, starts.join(previous_starts, "trip_id", "left"), ["trip_id"]
            )
        )

        is_new = col("batch_no") == last_batch_no
        absolute_delay = col("actual_time_seconds") - col("arrival_time_seconds")
        previous_delay = when(~is_new, absolute_delay - col("late_start"))
        change_type = when(is_new, "new").when(
            previous_delay.eqNullSafe(col("arrival_delay_seconds")), "same"
        )
        df = df.withColumns(
            {
                "previous_delay_seconds": previous_delay,
                "change_type": change_type.otherwise("revised"),
            }
        )
        return df.drop("batch_no", "late_start")


def _merge_trip_starts(starts: DataFrame) -> DataFrame:
    return starts.groupBy("trip_id").agg(
        *(F.min(name).alias(name) for name in TRIP_START_COLUMNS)
    )
